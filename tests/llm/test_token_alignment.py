"""Token alignment against a plain version that decodes every token.  The odd texts are made up."""

import hashlib
import os
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from faretap.llm import token_alignment
from faretap.llm.token_alignment import BYTE_LEVEL, PIECES, Aligner, align_tokens, few_texts
from faretap.llm.token_counts import _byte_letters

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, BYTE_LEVEL), os.path.join(FOLDER, PIECES)
ODD = [
    None, "", " ", "  ", "\n", "a", " a", "a  b\n\nc", "é", "漢字 漢 x", "🎉🎉 a🎉", "a ▁ b", "<|endoftext|> x<|endoftext|>", "<s>a</s> <unk> <0x41>",
    "\x00\x01 tab\t\r\n", "ﬁ ½   ‍ ﻿", "don't  stop", "1234567 a1b2", "word " * 3000, "x" * 5000, " " * 5000, "👩‍👩‍👧‍👦 é", "!a !b ! c " * 500,
]


def brute_force(texts):
    a, b = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    letters = _byte_letters()
    documents = []
    for text in texts:
        data = (" " + (text or "")).encode()
        left = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + (text or ""), add_special_tokens=False).ids]
        right = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text or "")]
        if not text or any(b"".join(t for _, t in side) != data for side in (left, right)):
            documents.append(None)
            continue
        links, groups, i, j, ends = [], [([], [])], 0, 0, [0, 0]
        while i < len(left) and j < len(right):
            links.append((left[i][0], right[j][0]))
            x, y = ends[0] + len(left[i][1]), ends[1] + len(right[j][1])
            if x <= y:
                groups[-1][0].append(str(left[i][0]))
            if y <= x:
                groups[-1][1].append(str(right[j][0]))
            if x <= y:
                i, ends[0] = i + 1, x
            if y <= x:
                j, ends[1] = j + 1, y
            if x == y:
                groups.append(([], []))
        written = ";".join("|".join(map(",".join, g)) for g in groups[:-1])
        documents.append((len(left), len(right), len(groups) - 1, links, hashlib.sha256(written.encode()).hexdigest()))
    counts = Counter(link for d in documents if d for link in d[3])
    best = Counter()
    for (_, right_id), n in counts.items():
        best[right_id] = max(best[right_id], n)
    return [
        (d[0], d[1], d[2], len(d[3]), sum(counts[p] == best[p[1]] for p in d[3]), sum(counts[p] for p in d[3]), d[4]) if d else (0, 0, 0, 0, 0, 0, "")
        for d in documents
    ]


def check(spark, texts, piece):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    found = {r.doc_id: tuple(r)[1:] for r in align_tokens(docs, *FILES, piece=piece).collect()}
    for i, expected in enumerate(brute_force(texts)):
        assert found[i] == expected, repr(texts[i])[:200]


@pytest.mark.parametrize("piece", [7, 100_000])
def test_odd_texts_equal_a_plain_version(spark, piece):
    check(spark, ODD + ODD[:9], piece)


def test_documents_equal_a_plain_version(spark, texts):
    check(spark, list(texts.values())[:300], 2000)


def test_empty_table(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *FILES).count() == 0


def test_results_of_words_are_held_up_to_a_number_of_characters(monkeypatch):
    with open(FILES[0], encoding="utf-8") as a, open(FILES[1], "rb") as b:
        files = a.read(), b.read()
    texts = [" ".join(f"w{i * 50 + k}" for k in range(100)) for i in range(60)] + ODD
    expected = [list(map(str, column)) for column in Aligner(*files).align(texts)]
    monkeypatch.setattr(token_alignment, "KEPT", 2000)
    aligner, found = Aligner(*files), [[] for _ in expected]
    for text in texts:
        for column, values in zip(found, aligner.align([text])):
            column += map(str, values)
        assert sum(map(len, aligner.known)) <= 2000 + len(text or "")
    assert found == expected


def test_only_long_runs_of_blanks_need_the_slower_tokenizer():
    with open(FILES[0], encoding="utf-8") as a, open(FILES[1], "rb") as b:
        aligner = Aligner(a.read(), b.read())
    aligner.align([text for text in ODD if text and "  " not in text])
    assert "tokenizer" not in vars(aligner)
    blanks = "a" + " " * 1_000_000
    found = aligner.align([blanks])
    assert "tokenizer" in vars(aligner)
    assert found[0][0] == len(aligner.tokenizer.encode(" " + blanks, add_special_tokens=False).ids)


def test_long_texts_are_aligned_alone(monkeypatch):
    monkeypatch.setattr(token_alignment, "CHARACTERS", 10)
    monkeypatch.setattr(token_alignment, "TEXTS", 3)
    batch = pa.record_batch({"text": ["a" * 6, "b" * 4, "c", "d" * 50, "", "e", "f", "g"]})
    assert [len(part) for part in few_texts(batch)] == [2, 1, 1, 3, 1]
    assert list(few_texts(batch.slice(0, 0))) == []
