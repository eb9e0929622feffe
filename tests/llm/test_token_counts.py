import os
import random

import pytest
from tokenizers import Tokenizer

from faretap.llm.token_counts import TokenCounter, count_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def lengths(library, texts):
    return [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def test_equals_the_library(spark, documents, texts, library):
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in count_tokens(documents, PATH).collect()}
    plain = [t or "" for t in texts.values()]
    assert got == {i: (len(t.encode()), n, n > 512) for i, t, n in zip(texts, plain, lengths(library, plain))}


def test_small_chunks_splice_exactly(library):
    """Made-up texts with blanks of all kinds, special tokens and stretches without any boundary."""
    rng = random.Random(5)
    parts = [" ", "  ", "\n", "\n\n ", "　", "don't", "word", "é", "\U0001F600", "12345", "...", "<|endoftext|>", "x" * 70, "\t", "'s"]
    for _ in range(150):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(200)))
        assert TokenCounter(open(PATH).read(), chunk=40, overlap=8).count(text) == lengths(library, [text])[0]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 9), (2, "", 9), (None, "a", 9), (3, "b", 9), (3, "b", 9)], "doc_id long, text string, n_tokens long")
    got = sorted([(r["doc_id"] or 0, r["n_tokens"]) for r in count_tokens(docs, PATH).collect()])
    assert got == [(0, 1), (1, 0), (2, 0), (3, 1), (3, 1)]
    assert count_tokens(docs.limit(0), PATH).collect() == []


def test_long_runs_of_blanks(library):
    counter = TokenCounter(open(PATH, encoding="utf-8").read())
    for text in (" " * 2_000_000, "a" + "\n" * 2_000_000 + "b", "word " * 20_000 + " \t\n" * 500_000 + "end"):
        assert counter.count(text) == lengths(library, [text])[0]
