"""Language-model scores of documents by a probabilistic suffix tree over words.

A context is a run of up to ``DEPTH`` words.  It joins the tree if the corpus
holds it ``LEAST`` times and the words after it diverge from those after its
shorter suffix by more than chance.  A state's distribution is smoothed with
its suffix's, and a word is scored in the longest state that ends before it.
Contexts are counted depth by depth into stored tables, so their number grows
with the corpus.

Words stand for themselves in the tree if they, too, occur ``LEAST`` times;
all others are one symbol there, within which each has its share of the corpus.
At the root a word has its count less a discount, and the discounts are the
chance of a word that the corpus lacks.

Tasks get two things of fixed size: a bit table that tells which hashes are
worth looking up, and the values of the most frequent keys, up to ``FREQUENT``
and ``FREQUENT_STEPS`` of them.  All other values are joined.

``base_score`` is a model of single words with add-one smoothing, over the
same vocabulary, to compare with.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faretap.llm.arrow_text import hashed_words, mix, utf8
from faretap.llm.tables import broadcast_if_small, fold, saved, text_or_empty
from faretap.sources.tables import read_table

#: Words of the longest context, and how often the corpus must hold a context or a word of its own.
DEPTH = 3
LEAST = 400
#: What follows a context less often than this is left to the context's suffix.
RARE = 10
#: Gain in log-likelihood that a longer context must bring for each distinct next symbol.
DIVERGENCE = 2.0
SMOOTHING = 4.0
#: Taken from the count of each word, for unseen words.
DISCOUNT = 0.75
#: Words whose counts tasks get, at most.
FREQUENT = 1_000_000
#: Contexts and steps of the tree whose values tasks get, at most.
FREQUENT_STEPS = 4_000_000
#: A hash's place in a bit table is given by this many of its bits.
BITS = 24
#: Places whose bits one row of an aggregation holds.
BLOCK = 1 << 15
#: Bytes of text that a task works on at a time; a longer text stands alone.
PIECE = 1 << 21
#: Steps whose counts a task holds before it passes them on.
HELD = 1 << 21
#: Steps from contexts that make up a WIDE-th of the corpus are counted in 16 places.
WIDE = 4096
#: Symbols that are no words.  As with all symbols, the upper halves differ.
END, OTHER = np.uint64(1 << 32), np.uint64(0)
#: In place of the next symbol: all that follow the context too rarely.
POOLED = 2
LOWER = 0xFFFFFFFF
_LOWER, _HALF = np.uint64(LOWER), np.uint64(32)


def _place(key: str) -> Column:
    return F.shiftrightunsigned(F.col(key), 64 - BITS)


def bit_table(keys: DataFrame) -> np.ndarray:
    """One bit for each place, set where a hash of the column ``key`` falls; 2 MB, however many there are."""
    blocks = keys.select(_place("key").alias("place")).groupBy(F.floor(F.col("place") / BLOCK).alias("block"))
    out = np.zeros((1 << BITS) // 8, dtype=np.uint8)
    for row in blocks.agg(F.bitmap_construct_agg(F.col("place") % BLOCK).alias("bits")).collect():
        out[row["block"] * BLOCK // 8 :][: BLOCK // 8] = np.frombuffer(row["bits"], np.uint8)
    return out


def marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes >> np.uint64(64 - BITS)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0


@dataclass
class Values:
    """Values of sorted keys."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame) -> Values:
        """From columns ``key`` and ``value``."""
        table = rows.select("key", "value").toArrow()
        keys, values = table.column("key").to_numpy().view(np.uint64), table.column("value").to_numpy()
        order = np.argsort(keys)
        return cls(keys[order], values[order])

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are among the keys, and the values of those."""
        if not len(self.keys):
            return np.zeros(len(hashes), dtype=bool), np.zeros(0)
        # In order, neighbours are found in the same part of the memory.
        order = np.argsort(hashes)
        place = np.empty(len(hashes), dtype=np.int64)
        place[order] = np.minimum(np.searchsorted(self.keys, hashes[order]), len(self.keys) - 1)
        known = self.keys[place] == hashes
        return known, self.values[place[known]]


def most_frequent(rows: DataFrame, most: int) -> Column:
    """Whether a row is among those with the largest ``n``, of which there are up to ``most``."""
    # At most ``most`` rows can each have this share of the sum.
    enough = (rows.agg(F.sum("n")).first()[0] or 0) // most + 1
    sizes = {r["n"]: r["count"] for r in rows.groupBy(F.least("n", F.lit(enough)).alias("n")).count().collect()}
    least, total = enough, sizes.pop(enough, 0)
    for n in sorted(sizes, reverse=True):
        total += sizes[n]
        if total > most:
            break
        least = n
    return F.col("n") >= least


@dataclass
class Corpus:
    """What scoring needs of the training texts, all of bounded size."""

    tokens: int
    distinct: int
    documents: int
    words: Values
    #: For each depth, where the contexts of that many words are.
    contexts: list[np.ndarray] = field(default_factory=list)
    gains: Values | None = None
    #: Where the keys of all other gains are, by their first bits and by those after them.
    other_gains: tuple[np.ndarray, ...] = ()


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, with up to ``PIECE`` bytes of text at a time."""
    for batch in batches:
        _, ends = utf8(batch.column("text"))
        at = 0
        while at < len(batch):
            stop = max(at + 1, int(np.searchsorted(ends, ends[at] + PIECE, "right")) - 1)
            yield batch.slice(at, stop - at)
            at = stop


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _pieces(batches):
        words, n = np.unique(hashed_words(*utf8(batch.column("text")))[1], return_counts=True)
        yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(n)], names=["key", "n"])


def _summed(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys and their counts, from several such pairs."""
    keys, n = map(np.concatenate, zip(*counts))
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return keys[first], np.add.reduceat(n[order], first) if len(first) else n


def _bundles(steps: np.ndarray, n: np.ndarray, wide: np.ndarray) -> pa.RecordBatch:
    """Sorted steps and their counts in up to 4096 rows; a step's row is told by its context, and by its symbol if that is wide."""
    context, following = (steps >> _HALF).astype(np.uint32), steps.astype(np.uint32)
    part = np.where(np.isin(context, wide), following >> np.uint32(28), np.uint32(0))
    bundle = ((context >> np.uint32(20)) ^ (part << np.uint32(8))).astype(np.uint16)
    order = np.argsort(bundle, kind="stable")
    sizes = np.bincount(bundle, minlength=4096)
    used = np.flatnonzero(sizes).astype(np.int32)
    ends = pa.array(np.append(0, np.cumsum(sizes[used])).astype(np.int32))
    lists = [pa.ListArray.from_arrays(ends, pa.array(x[order].astype(np.int32))) for x in (context.view(np.int32), following.view(np.int32), n)]
    return pa.record_batch([pa.array(used), *lists], names=["bundle", "context", "next", "n"])


def symbols(owners: np.ndarray, hashes: np.ndarray, texts: int, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all texts in a line, with an end before and after each, and the text that each belongs to."""
    line = np.full(len(hashes) + texts + 1, END)
    line[np.arange(len(hashes)) + owners + 1] = np.where(marked(own, hashes), hashes, OTHER)
    return line, np.concatenate([[-1], np.repeat(np.arange(texts), np.bincount(owners, minlength=texts) + 1)])


def run_hashes(steps: np.ndarray, depth: int) -> np.ndarray:
    """Hashes of the runs that steps of contexts of ``depth`` symbols make up; at depth 0 a step is a symbol's upper half."""
    return mix(steps + np.uint64(depth)) if depth else steps << _HALF


def steps(line: np.ndarray, contexts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, ...]]:
    """For each depth: places of the line that follow a known context, that context's key in the tree, the step
    from it to the place's symbol (the upper halves of both hashes), and the step's key in the tree."""
    run, at = line, np.arange(1, len(line))
    for depth, known in enumerate(contexts, 1):
        # ``run`` has the hash of the ``depth`` symbols that end at each place.
        step = np.zeros(len(line), dtype=np.uint64)
        step[1:] = (run[:-1] & ~_LOWER) | (line[1:] >> _HALF)
        longer = run_hashes(step, depth)
        fits = marked(known, run[at - 1]) & (line[at - 1] != OTHER)
        if depth > 1:
            # An end can only be the first symbol of a context.
            fits &= line[at - 1] != END
        at = at[fits]
        yield at, ~((run[at - 1] & ~_LOWER) | np.uint64(depth)), step[at], longer[at]
        at, run = at[at < len(line) - 1] + 1, longer


def learn(texts: DataFrame, depth: int = DEPTH, least: int = LEAST, rare: int = RARE) -> tuple[Corpus, DataFrame, DataFrame]:
    """The model of a column ``text`` without nulls, the stored counts (key, n) of its words, and the tree (key, value).

    The tree has what a context (key: half of its hash and its depth, with all
    bits turned) and a context with a next symbol (key: their hash) add to a
    token's log10 chance.  Steps are counted by one number each; what else the
    tree needs of them is found for those that are not rare.  On their way to be
summed, many steps in order of their contexts share a row, so that each takes few bytes.
    """
    texts = texts.select("text")
    words = saved(texts.mapInArrow(_word_counts, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "word-counts")
    documents = texts.count()
    totals = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("distinct")).first()
    tokens, distinct = totals["n"] + documents, totals["distinct"] + (documents > 0)
    corpus = Corpus(tokens, distinct, documents, Values.of(words.where(most_frequent(words, FREQUENT)).withColumn("value", F.col("n"))))

    end = words.sparkSession.range(1).select(F.lit(int(END)).cast("long").alias("key"), F.lit(documents).cast("long").alias("n"))
    frequent = words.union(end).where(F.col("n") >= least)
    own = bit_table(frequent)
    corpus.contexts.append(own)
    # Words that fall on the same place as a frequent one are symbols too.
    places = frequent.select(_place("key").alias("place")).distinct()
    single = words.join(broadcast_if_small(places), _place("key") == F.col("place"), "left_semi").union(end)
    chances = single.select(F.shiftrightunsigned("key", 32).alias("step"), ((F.col("n") - DISCOUNT) / (tokens + 1)).alias("chance"))
    rest = 1 - (chances.agg(F.sum("chance")).first()[0] or 0.0)
    chances = chances.union(words.sparkSession.range(1).select(F.lit(int(OTHER)).cast("long"), F.lit(rest)))
    before = chances.groupBy(F.col("step").alias("shorter")).agg(F.sum("chance").alias("before"))
    tree = suffixes = None
    longer = frequent
    for level in range(1, depth + 1):
        wide = longer.where(F.col("n") * WIDE >= tokens).select(F.shiftrightunsigned("key", 32).alias("context")).toArrow()
        known = texts.sparkSession.sparkContext.broadcast((own, corpus.contexts, wide.column("context").to_numpy().astype(np.uint32)))

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, contexts, wide = known.value
            held = []
            for batch in _pieces(batches):
                line, _ = symbols(*hashed_words(*utf8(batch.column("text"))), len(batch), own)
                for _, _, found, _ in steps(line, contexts):
                    pass
                held.append(np.unique(found, return_counts=True))
                if sum(len(keys) for keys, _ in held) > HELD:
                    yield _bundles(*_summed(held), wide)
                    held = []
            if held:
                yield _bundles(*_summed(held), wide)

        def hashed(batches: Iterator[pa.RecordBatch], level: int = level) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                step, shorter = (batch.column(name).to_numpy().view(np.uint64) for name in ("step", "shorter"))
                suffix = run_hashes(shorter, level - 1).view(np.int64) >> 32
                columns = [*batch.columns, pa.array(run_hashes(step, level).view(np.int64)), pa.array(suffix)]
                yield pa.record_batch(columns, names=[*batch.schema.names, "key", "suffix"])

        context = F.shiftright("step", 32)
        # Both sums stay where the bundles have been sent.
        counted = texts.mapInArrow(count, "bundle int, context array<int>, next array<int>, n array<int>").repartition("bundle")
        counted = counted.select("bundle", F.explode(F.arrays_zip("context", "next", "n")).alias("step")).select("bundle", "step.*")
        counted = counted.groupBy("bundle", "context", "next").agg(F.sum("n").alias("n"))
        counted = counted.withColumn("next", F.when(F.col("n") < rare, POOLED).otherwise(F.col("next")))
        counted = counted.groupBy("bundle", "context", "next").agg(F.sum("n").alias("n"))
        step = F.shiftleft(F.col("context").cast("long"), 32).bitwiseOR(F.col("next").cast("long").bitwiseAND(F.lit(LOWER)))
        seen = saved(counted.select(step.alias("step"), "n"), "tree-steps")
        pooled = F.col("step").bitwiseAND(F.lit(LOWER)) == POOLED
        left = F.sum(F.when(pooled, F.col("n")).otherwise(0)) + SMOOTHING
        sizes = saved(seen.groupBy(context.alias("context")).agg((F.sum("n") + SMOOTHING).alias("whole"), left.alias("left")), "tree-sizes")
        often, shorter = seen.where(~pooled), F.col("step").bitwiseAND(F.lit(LOWER))
        if suffixes is not None:
            often = often.join(broadcast_if_small(suffixes), context == F.col("context")).drop("context")
            shorter = shorter.bitwiseOR(F.shiftleft("suffix", 32))
        often = saved(often.select("step", "n", shorter.alias("shorter")).join(before, "shorter").withColumn("context", context), "tree-often")
        sized = often.join(broadcast_if_small(sizes), "context")
        blended = (F.col("n") + F.col("left") * F.col("before")) / F.col("whole")
        unseen = F.col("left") / F.col("whole")
        states = sized.groupBy("context", "whole", "left").agg(F.count("*").alias("kinds"), F.sum(F.col("n") * F.ln(blended / F.col("before"))).alias("fit"))
        gain = F.col("fit") + (F.col("left") - SMOOTHING) * F.ln(unseen)
        states = saved(states.where(gain > DIVERGENCE * F.col("kinds")).select("context", "whole", "left"), "tree-states")
        placed = often.join(broadcast_if_small(states), "context", "left").withColumn("chance", F.coalesce(blended, F.col("before")))
        placed = placed.select("step", "shorter", "chance", "n", F.log10(F.col("chance") / F.col("before") / unseen).alias("value"))
        chances = saved(placed.mapInArrow(hashed, "step long, shorter long, chance double, n long, value double, key long, suffix long"), "tree-chances")
        state = F.bitwise_not(F.shiftleft("context", 32).bitwiseOR(F.lit(level)))
        added = chances.where("value is not null").select("key", "value", "n").union(states.select(state, F.log10(unseen), F.col("whole").cast("long")))
        tree = added if tree is None else tree.union(added)
        before = chances.select(F.col("step").alias("shorter"), F.col("chance").alias("before"))
        longer = chances.where(F.col("n") >= least)
        suffixes = longer.groupBy(F.shiftright("key", 32).alias("context")).agg(F.max("suffix").alias("suffix"))
        corpus.contexts.append(bit_table(longer))
    corpus.contexts.pop()
    common = most_frequent(tree, FREQUENT_STEPS)
    others = tree.where(~common).select("key", "value")
    corpus.gains = Values.of(tree.where(common))
    corpus.other_gains = bit_table(others), bit_table(others.select(F.shiftleft("key", BITS).alias("key")))
    return corpus, words, others


def score_texts(docs: DataFrame, corpus: Corpus, words: DataFrame, tree: DataFrame) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of each row.

    Tokens are words with A to Z lower-cased and one end per text.  ``score``
    is the model's log10 probability of the tokens, in which all words that
    the corpus lacks are one.  A null text counts as empty and has just its
    end.  Rows that repeat score alike; only doc_id and text are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(corpus)
    whole = corpus.tokens + 1.0
    unseen = float(np.log10((DISCOUNT * corpus.distinct + 1) / whole))
    last = float(np.log10((corpus.documents - DISCOUNT) / whole)) if corpus.documents else unseen

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in _pieces(batches):
            owners, hashes = hashed_words(*utf8(batch.column("text")))
            n = len(batch)
            known, counts = model.words.look_up(hashes)
            line, holders = symbols(owners, hashes, n, model.contexts[0])
            logs = np.bincount(owners[known], np.log10((counts - DISCOUNT) / whole), minlength=n).astype(float)
            open_keys, open_owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for at, context, _, key in steps(line, model.contexts):
                for wanted in (context, key):
                    found, values = model.gains.look_up(wanted)
                    logs += np.bincount(holders[at[found]], values, minlength=n)
                    first, second = model.other_gains
                    left = np.flatnonzero(~found)
                    left = left[marked(first, wanted[left])]
                    left = left[marked(second, wanted[left] << np.uint64(BITS))]
                    open_keys.append(wanted[left])
                    open_owners.append(holders[at[left]])
            open_keys, open_owners = np.concatenate(open_keys), np.concatenate(open_owners)
            open_keys = open_keys[np.argsort(open_owners, kind="stable")]

            def lists(keys: np.ndarray, owners: np.ndarray) -> pa.Array:
                ends = np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=n))]).astype(np.int32)
                return pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.view(np.int64)))

            columns = [
                batch.column("row"), batch.column("doc_id"),
                pa.array(np.bincount(owners, minlength=n) + 1), pa.array(np.bincount(owners[known], minlength=n)),
                pa.array(np.bincount(owners[known], np.log10(counts + 1.0), minlength=n).astype(float)), pa.array(logs),
                lists(hashes[~known], owners[~known]), lists(open_keys, open_owners),
            ]
            yield pa.record_batch(columns, names=["row", "doc_id", "n_tokens", "known", "base", "logs", "rare", "steps"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"row long, doc_id {kind}, n_tokens long, known long, base double, logs double, rare array<long>, steps array<long>"
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text_or_empty().alias("text"))
    scored = saved(rows.mapInArrow(score, schema), "text-scores")
    rare = scored.select("row", F.explode("rare").alias("key")).join(words, "key")
    rare = rare.groupBy("row").agg(
        F.count("*").alias("rare_known"),
        F.sum(F.log10(F.col("n") + 1.0)).alias("rare_base"),
        F.sum(F.log10((F.col("n") - DISCOUNT) / whole)).alias("rare_logs"),
    )
    more = scored.select("row", F.explode("steps").alias("key")).join(tree, "key").groupBy("row").agg(F.sum("value").alias("more_logs"))
    end = float(np.log10(corpus.documents + 1.0))
    each = float(np.log10(corpus.tokens + corpus.distinct + 1.0))
    nothing = F.lit(0.0)
    rare_known = F.coalesce("rare_known", F.lit(0))
    # The lists of keys stay where they are stored.
    scored = scored.withColumn("n_rare", F.size("rare")).drop("rare", "steps")
    return scored.join(rare, "row", "left").join(more, "row", "left").select(
        "doc_id", "n_tokens",
        (F.col("known") + rare_known + F.lit(int(corpus.documents > 0))).alias("n_known"),
        F.lit(corpus.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", nothing) + end - F.col("n_tokens") * each).alias("base_score"),
        (F.col("logs") + F.coalesce("rare_logs", nothing) + F.coalesce("more_logs", nothing) + (F.col("n_rare") - rare_known) * unseen + last).alias("score"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of the documents is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 7) == 2
    model = learn(docs.where(~held_out).select(text_or_empty().alias("text")))
    return score_texts(docs, *model).withColumn("held_out", held_out)
