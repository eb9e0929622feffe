import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from faretap.llm import arrow_text, suffix_tree
from faretap.llm.suffix_tree import DISCOUNT, DIVERGENCE, SMOOTHING, _bundles, bit_table, document_scores, learn, marked, most_frequent, score_texts

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)), None]


@pytest.mark.parametrize("frequent", [1_000_000, 50])
def test_word_model_and_held_out_gain(spark, odd, texts, monkeypatch, frequent):
    monkeypatch.setattr(suffix_tree, "FREQUENT", frequent)
    counts = Counter(t for i, text in texts.items() if zlib.crc32(str(i).encode()) % 7 != 2 for t in tokens(text))
    n, v = sum(counts.values()), len(counts)
    gain = 0
    for r in document_scores(spark, odd).collect():
        words = tokens(texts[r["doc_id"]])
        assert (r["n_tokens"], r["train_tokens"], r["n_known"]) == (len(words), n, sum(w in counts for w in words))
        assert math.isclose(r["base_score"], sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words), rel_tol=1e-9)
        if r["held_out"]:
            gain += r["score"] - r["base_score"]
    assert gain > 0


def plain_tree(train, depth, least, rare):
    """A function from a text to its log10 probability, from dictionaries of all contexts."""
    lines = [tokens(t) for t in train]
    counts = Counter(w for line in lines for w in line)
    total = sum(counts.values()) + 1
    known = {w for w, n in counts.items() if n >= least} | {None}

    def line_of(words):
        return [None, *[w if w in known else "other" for w in words]]

    def root(symbol):
        if symbol != "other":
            return (counts[symbol] - DISCOUNT) / total
        return 1 - sum(counts[w] - DISCOUNT for w in known) / total

    runs = Counter(tuple(line[i : i + k]) for line in map(line_of, lines) for k in range(1, depth + 2) for i in range(len(line) - k + 1))
    runs[(None,)] = len(lines)
    following = {}
    for run, n in runs.items():
        if len(run) > 1 and "other" not in run[:-1] and runs[run[:-1]] >= least:
            following.setdefault(run[:-1], {})[run[-1]] = n
    kept = {}

    def chance(context, symbol):
        if not context:
            return root(symbol)
        shorter = chance(context[1:], symbol)
        if context not in kept:
            return shorter
        return blend(kept[context], symbol, shorter)

    def blend(seen, symbol, shorter):
        left = SMOOTHING + sum(n for n in seen.values() if n < rare)
        n = seen.get(symbol, 0)
        return ((n if n >= rare else 0) + left * shorter) / (sum(seen.values()) + SMOOTHING)

    for context, seen in sorted(following.items(), key=lambda c: len(c[0])):
        gain = sum(n * math.log(blend(seen, s, p) / p) for s, n in seen.items() for p in [chance(context[1:], s)])
        if gain > DIVERGENCE * sum(n >= rare for n in seen.values()) and max(seen.values()) >= rare:
            kept[context] = seen

    def score(text):
        words = tokens(text)
        line, out = line_of(words), 0.0
        for i, word in enumerate(words, 1):
            own = (counts[word] - DISCOUNT) / total if word in counts else (DISCOUNT * len(counts) + 1) / total
            out += math.log10(own * chance(tuple(line[max(0, i - depth) : i]), line[i]) / root(line[i]))
        return out

    return score, kept


@pytest.mark.parametrize("frequent", [1_000_000, 20])
def test_scores_equal_a_plain_tree(spark, monkeypatch, frequent):
    """The texts are made up, with words that depend on the two before."""
    monkeypatch.setattr(suffix_tree, "FREQUENT", frequent)
    monkeypatch.setattr(suffix_tree, "FREQUENT_STEPS", frequent)
    if frequent == 20:
        monkeypatch.setattr(suffix_tree, "HELD", 30)
        monkeypatch.setattr(suffix_tree, "WIDE", 10)
    rng = random.Random(2)

    def made_up():
        words = ["a", "b"]
        for _ in range(rng.randrange(30)):
            words.append(rng.choice("abcdefgh") if rng.random() < 0.3 else "abcdefgh"[(ord(words[-1][0]) + 3 * ord(words[-2][0])) % 8])
        return " ".join(words + ([f"rare{rng.randrange(40)}"] if rng.random() < 0.5 else []))

    train, other = [made_up() for _ in range(300)], [made_up() for _ in range(60)] + ["", "zz a b", "rare1 rare99 a"]
    score, kept = plain_tree(train, 3, 12, 3)
    assert {len(c) for c in kept} == {1, 2, 3}
    model = learn(spark.createDataFrame([(t,) for t in train], "text string"), depth=3, least=12, rare=3)
    found = score_texts(spark.createDataFrame(list(enumerate(other)), "doc_id long, text string"), *model).collect()
    for r in found:
        assert math.isclose(r["score"], score(other[r["doc_id"]]), rel_tol=1e-9), other[r["doc_id"]]
    swapped = spark.createDataFrame([(1, "a b c d e f g h"), (2, "h f b d a g c e")], "doc_id long, text string")
    assert len({r["score"] for r in score_texts(swapped, *model).collect()}) == 2


def test_bit_table(spark):
    keys = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 3000)
    bits = bit_table(spark.createDataFrame([(int(k),) for k in keys[:2000]], "key long"))
    assert marked(bits, keys[:2000].view(np.uint64)).all() and marked(bits, keys[2000:].view(np.uint64)).mean() < 0.01


def test_a_step_is_counted_by_one_number(spark, tmp_path, monkeypatch):
    """What the counts of steps take on disk and network is one key and one count each."""
    stored = {}

    def saved(df, purpose):
        stored.setdefault(purpose, df.columns)
        df.write.parquet(f"{tmp_path}/{purpose}-{len(list(tmp_path.iterdir()))}")
        return df

    monkeypatch.setattr(suffix_tree, "saved", saved)
    learn(spark.createDataFrame([("a b a b",)] * 20, "text string"), depth=1, least=5, rare=3)
    assert stored["tree-steps"] == ["step", "n"]


def test_words_are_counted_in_pieces(monkeypatch):
    """However many texts a batch has, a task holds the words of a few."""
    sizes = []

    def hashed_words(data, offsets):
        sizes.append(len(data))
        return arrow_text.hashed_words(data, offsets)

    monkeypatch.setattr(suffix_tree, "hashed_words", hashed_words)
    monkeypatch.setattr(suffix_tree, "PIECE", 100, raising=False)
    texts = ["a b c d e"] * 50 + [""] * 3 + ["a " * 200, "b"]
    counts = Counter()
    for rows in suffix_tree._word_counts(iter([pa.record_batch([pa.array(texts)], names=["text"])])):
        counts.update(dict(zip(*(column.to_pylist() for column in rows.columns))))
    assert sorted(counts.values()) == [50, 50, 50, 51, 250] and sorted(sizes)[-2:] == [99, 400]


def test_tasks_get_as_many_of_the_most_frequent_as_fit(spark):
    rows = spark.createDataFrame([(n,) for n in [1] * 50 + [2] * 5 + [3, 4, 900]], "n long")
    assert [rows.where(most_frequent(rows, most)).count() for most in (1, 2, 7, 8, 57, 58, 1000)] == [1, 2, 3, 8, 8, 58, 58]
    assert rows.limit(0).where(most_frequent(rows.limit(0), 5)).count() == 0


def test_bundles_keep_each_step_together():
    rng = np.random.default_rng(3)
    steps = np.unique(rng.integers(0, 50, 5000).astype(np.uint64) * np.uint64(0x5000001 << 32) + rng.integers(0, 1 << 32, 5000).astype(np.uint64))
    context, wide = steps >> np.uint64(32), np.array([0x5000001 * 7], dtype=np.uint32)
    places = {}
    for part in (steps, steps[::3]):
        rows = _bundles(part, np.ones(len(part), dtype=np.int64), wide).to_pylist()
        found = {(c % 2**32 << 32) + s % 2**32: r["bundle"] for r in rows for c, s in zip(r["context"], r["next"])}
        assert set(found) == set(part.tolist()) and all(places.setdefault(step, at) == at for step, at in found.items())
    spread = [len({places[int(s)] for s in steps[context == c]}) for c in np.unique(context)]
    assert sorted(spread) == [1] * 49 + [16]


def test_odd_texts(spark):
    train = spark.createDataFrame([("a b a",), ("",), ("é A",)], "text string")
    rows = [(1, None), (2, ""), (3, "a"), (3, "a"), (None, "\U0001F600 zz"), (4, "a " * 50_000)]
    docs = spark.createDataFrame([(*r, "x", 1.0) for r in rows], "doc_id long, text string, row string, score double")
    got = score_texts(docs, *learn(train)).collect()
    assert len(got) == len(rows) and all(math.isfinite(r["score"]) and r["score"] < 0 for r in got)
    assert {(r["doc_id"], r["n_tokens"], r["n_known"]) for r in got} == {(1, 1, 1), (2, 1, 1), (3, 2, 2), (None, 3, 1), (4, 50_001, 50_001)}
    assert [r["n_known"] for r in score_texts(docs.limit(1), *learn(train.limit(0))).collect()] == [0]
    assert score_texts(docs.limit(0), *learn(train)).collect() == []
