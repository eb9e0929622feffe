"""Which tokens of two tokenizers cover the same text.

The tokens of a side must decode to the bytes of the text.  A token's limits
then follow from the bytes of those before it, also for parts of a multibyte
character.  Places where tokens of both sides end cut the text into groups, and
tokens whose bytes overlap are linked.

Neither tokenizer ever joins a blank between visible ASCII characters with what
stands before it.  Texts are cut there into words, and each distinct word is
aligned once, many words at a time.  A task keeps the results of words for the
texts that follow, up to a number of characters.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from faretap.llm.tables import saved, text_or_empty
from faretap.llm.token_counts import load_encoding
from faretap.sources.tables import read_table

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Characters that are encoded at a time.
PIECE = 100_000
#: Texts that are aligned at a time, and their characters; a longer text is aligned alone.
TEXTS = 500
CHARACTERS = 2_000_000
#: Characters of words whose results are kept for later texts.
KEPT = 2_000_000
CUT = re.compile(r"(?<=[!-~]) (?=[!-~])")
#: No more pairs than this can each make up a COMMON-th of all links.
COMMON = 200_000
FOUND = "row long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"


class Aligner:
    def __init__(self, byte_level: str, pieces: bytes, piece: int = PIECE):
        self.byte_level, self.b = byte_level, sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.encoding, _ = load_encoding(byte_level)
        self.piece = piece
        self._forget()
        self.a_bytes = [self.encoding.decode_single_token_bytes(i) for i in range(self.encoding.n_vocab)]
        ids = range(self.b.get_piece_size())
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i in ids for p in [self.b.id_to_piece(i)]]
        self.sizes = [np.array([len(t) for t in side]) for side in (self.a_bytes, self.b_bytes)]
        #: Each id as text, followed by each separator.
        self.written = [f"{i}{mark}" for i in range(max(len(self.a_bytes), len(self.b_bytes))) for mark in ",|;"]

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.byte_level)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def _byte_level_ids(self, text: str) -> list[int]:
        try:
            return self.encoding.encode(text, disallowed_special=())
        except ValueError:
            # The split pattern's matcher keeps a stack that long runs of blanks exceed.
            return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _encode(self, part: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """(ids, byte ends) of both sides for a blank and ``part``; null if a side changes the text."""
        data = (" " + part).encode()
        found = []
        for ids, known, sizes in zip((self._byte_level_ids(" " + part), self.b.encode(part)), (self.a_bytes, self.b_bytes), self.sizes):
            if b"".join(map(known.__getitem__, ids)) != data:
                return None
            ids = np.array(ids, dtype=np.int64)
            found += [ids, np.cumsum(sizes[ids])]
        return tuple(found)

    def _groups(self, a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray, common: np.ndarray) -> list[str]:
        """The ids of each group in order: side a with commas, a bar, side b with commas, and a semicolon."""
        marks = [np.where(np.isin(ends, common), last, 0) for ends, last in ((a_ends, 1), (b_ends, 2))]
        group = np.concatenate([np.searchsorted(common, a_ends) * 2, np.searchsorted(common, b_ends) * 2 + 1])
        written = np.concatenate([a * 3 + marks[0], b * 3 + marks[1]])[np.argsort(group, kind="stable")]
        return list(map(self.written.__getitem__, written.tolist()))

    def _align(self, words: list[str]) -> tuple[np.ndarray, list[str], np.ndarray]:
        """For words that follow each other: tokens a, tokens b, groups and links of each (-1 if a side
        changes the word), the ids of its groups, and the id pairs of all links."""
        encoded = self._encode(" ".join(words))
        if encoded is None:
            if len(words) == 1:
                return np.array([[-1, 0, 0, 0]]), [""], np.zeros(0, np.int64)
            parts = [self._align([word]) for word in words]
            return np.concatenate([p[0] for p in parts]), [p[1][0] for p in parts], np.concatenate([p[2] for p in parts])
        a, a_ends, b, b_ends = encoded
        common, every = np.intersect1d(a_ends, b_ends, assume_unique=True), np.union1d(a_ends, b_ends)
        ends = np.cumsum([len(word.encode()) + 1 for word in words])
        counts = np.stack([np.diff(np.searchsorted(x, ends, "right"), prepend=0) for x in (a_ends, b_ends, common, every)], axis=1)
        written, stops = self._groups(a, a_ends, b, b_ends, common), np.cumsum(counts[:, 0] + counts[:, 1]).tolist()
        groups = ["".join(written[i:j]) for i, j in zip([0, *stops], stops)]
        return counts, groups, (a[np.searchsorted(a_ends, every)] << 32) + b[np.searchsorted(b_ends, every)]

    def _runs(self, words: Iterator[str]) -> Iterator[list[str]]:
        """Words that may follow each other, ``piece`` characters at a time; others alone."""
        run, size = [], 0
        for word in words:
            if not ("!" <= word[:1] <= "~" and "!" <= word[-1:] <= "~"):
                yield [word]
                continue
            run.append(word)
            size += len(word) + 1
            if size > self.piece:
                yield run
                run, size = [], 0
        if run:
            yield run

    def _forget(self) -> None:
        """Start without known words."""
        #: Each known word's number, by which the figures of ``_align``, the ids of its groups and its first link are held.
        self.known: dict[str, int] = {}
        self.characters = 0
        self.counts, self.groups = np.zeros((0, 4), np.int32), []
        self.first, self.pairs = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, words: list[str]) -> None:
        """Align the words that were numbered last."""
        order, found, start = [], [], len(self.known) - len(words)
        for run in self._runs(iter(words)):
            order += [self.known[word] - start for word in run]
            found.append(self._align(run))
        if not found:
            return
        rank = np.argsort(order)
        counts, groups = np.concatenate([f[0] for f in found]).astype(np.int32), [g for f in found for g in f[1]]
        ends = np.cumsum(counts[:, 3], dtype=np.int64)
        self.first = np.concatenate([self.first, (len(self.pairs) + ends - counts[:, 3])[rank]])
        self.counts = np.concatenate([self.counts, counts[rank]])
        self.groups += [groups[i] for i in rank]
        self.pairs = np.concatenate([self.pairs, *[f[2] for f in found]])
        self.characters += sum(map(len, words))

    def align(self, texts: list[str]) -> list:
        """Columns n_a, n_b, n_groups, n_links, groups_sha256, pairs and times of ``texts``.

        A pair is a's id * 2^32 + b's, and ``times`` says how many links of the text hold it.
        """
        if self.characters > KEPT:
            self._forget()
        known, before = self.known, len(self.known)
        held = [np.array([known.setdefault(word, len(known)) for word in CUT.split(text)] if text else [], dtype=np.int64) for text in texts]
        self._learn(list(islice(known, before, None)))
        held = [words[:0] if (self.counts[words, 0] < 0).any() else words for words in held]
        words, ends = np.concatenate([np.zeros(0, np.int64), *held]), np.cumsum([len(text) for text in held], dtype=np.int64)
        none = np.zeros((1, 4), np.int64)
        sums = np.diff(np.concatenate([none, np.cumsum(self.counts[words], axis=0, dtype=np.int64)])[ends], axis=0, prepend=none)
        links = self.counts[words, 3].astype(np.int64)
        pairs = self.pairs[np.arange(links.sum()) + np.repeat(self.first[words] - np.cumsum(links) + links, links)]
        # A text's number and a pair fit into 64 bits if the pair is written by the sizes of the vocabularies.
        size = len(self.b_bytes)
        every = len(self.a_bytes) * size
        codes = np.repeat(np.arange(len(held)) * every, sums[:, 3]) + (pairs >> 32) * size + (pairs & 0xFFFFFFFF)
        codes, times = np.unique(codes, return_counts=True)
        stops = np.searchsorted(codes, np.arange(1, len(held)) * every)
        a, b = np.divmod(codes % every, size)
        hashes = [hashlib.sha256("".join([self.groups[w] for w in text.tolist()])[:-1].encode()).hexdigest() if len(text) else "" for text in held]
        return [*sums.T, hashes, np.split((a << 32) + b, stops), np.split(times.astype(np.int32), stops)]


def few_texts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in order, at most ``TEXTS`` and, unless one text has more, ``CHARACTERS`` at a time."""
    ends = np.cumsum(pc.utf8_length(batch.column("text")).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(batch):
        most = np.searchsorted(ends, (ends[at - 1] if at else 0) + CHARACTERS, "right")
        stop = min(at + TEXTS, max(at + 1, int(most)))
        yield batch.slice(at, stop - at)
        at = stop


def pair_counts(found: DataFrame) -> DataFrame:
    """(pair, count, best): links that hold each id pair, and whether no pair with the same b id has more."""
    pairs = found.select(F.explode(F.arrays_zip("pairs", "times")).alias("link")).groupBy(F.col("link.pairs").alias("pair"))
    counts = saved(pairs.agg(F.sum("link.times").alias("count")), "pair-counts")
    b = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    # One row for each id of a vocabulary.
    highest = F.broadcast(counts.groupBy(b.alias("b")).agg(F.max("count").alias("highest")))
    return saved(counts.join(highest, b == F.col("b")).select("pair", "count", (F.col("count") == F.col("highest")).alias("best")), "pair-ranks")


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, piece: int = PIECE) -> DataFrame:
    """Alignment figures of each row's text under two tokenizers, given as paths on the driver.

    doc_id, n_a, n_b (tokens), n_groups, n_links, n_best (links whose id pair
    is the corpus's most frequent one for its b id), count_sum (the corpus's
    number of links with the same id pair, summed over the links) and
    groups_sha256.  A text that is null or empty, or that a tokenizer does not
    give back byte by byte, has no tokens: zeros and an empty hash.  Rows that
    repeat count each.  Only doc_id and text are read.
    """
    spark = docs.sparkSession
    with open(byte_level, encoding="utf-8") as a, open(pieces, "rb") as b:
        files = spark.sparkContext.broadcast((a.read(), b.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*files.value, piece)
        names = [field.split()[0] for field in FOUND.split(", ")][1:]
        kinds = [*[pa.int64()] * 4, pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32())]
        for part in (p for batch in batches for p in few_texts(batch)):
            found = [pa.array(c, kind) for c, kind in zip(aligner.align(part.column("text").to_pylist()), kinds)]
            yield pa.record_batch([part.column("row"), part.column("doc_id"), *found], names=["row", "doc_id", *names])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text_or_empty().alias("text"))
    schema = FOUND.replace("row long", f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}")
    found = saved(rows.mapInArrow(align, schema), "token-links")
    counts = pair_counts(found)
    total = found.agg(F.coalesce(F.sum("n_links"), F.lit(0))).first()[0]
    frequent = F.broadcast(counts.where(F.col("count") * COMMON >= total))
    links = found.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), "link.times")
    ranked = links.join(frequent, "pair").unionByName(links.join(frequent, "pair", "left_anti").join(counts, "pair"))
    sums = ranked.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum")
    )
    figures = found.join(sums, "row", "left").fillna(0, ["n_best", "count_sum"])
    return figures.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alignment of all documents; the tokenizer files lie in ``TOKENIZER_DIR``."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokens(read_table(spark, tables_dir, "documents"), os.path.join(folder, BYTE_LEVEL), os.path.join(folder, PIECES))
