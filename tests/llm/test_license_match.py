"""License matches against plain searches.  All texts are made up for the tests."""

import random
import re

from faretap.llm.license_match import NAMES, TEMPLATES, Template, document_licenses, find_templates, needed

BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return [w for w in re.split(BREAK, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]


def places(text, phrase):
    held, wanted = words(text), phrase.split()
    return [i for i in range(len(held)) if held[i : i + len(wanted)] == wanted]


def check_names(texts, found):
    assert len(found) == len(texts)
    for row in found:
        text = texts[row.doc_id]
        starts = {t.label: places(text, t.text) for t in NAMES}
        every = sorted(s for each in starts.values() for s in each)
        assert (row.n_words, row.n_base) == (len(words(text)), len(every)), row
        assert (row.first_word, row.last_word) == ((every[0], every[-1]) if every else (None, None))
        assert row.base_labels == ",".join(sorted(label for label, s in starts.items() if s))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_names_equal_a_plain_search_on_the_tables(spark, odd, texts):
    check_names(texts, document_licenses(spark, odd).collect())


def test_names_in_made_up_texts(spark, tmp_path):
    rng = random.Random(4)
    vocabulary = ["mit", "license", "general", "public", "apache", "License,", "x", "é", "the"]
    texts = {i: " ".join(rng.choices(vocabulary, k=rng.randrange(200))) for i in range(150)}
    texts |= {1000: None, 1001: "", 1002: "...", 1003: "MIT\nLicense", 1004: "mit license " * 50_000, 1005: "licenseé mit", 1006: "MİT license"}
    rows = [(i, t, "clash", 0) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, words string, row int").write.parquet(f"{tmp_path}/documents.parquet")
    check_names(texts, document_licenses(spark, str(tmp_path)).collect())


def test_every_block_with_enough_of_a_notice_is_found(spark):
    rng = random.Random(5)
    notice = next(t for t in TEMPLATES if t.label == "bsd")
    half = 40
    templates = [notice, Template("long", " ".join(f"w{i}" for i in range(32)))]
    texts = []
    for i in range(120):
        kept = [w for w in rng.choice(templates).text.split() if rng.random() < rng.choice([0.75, 0.9, 1])]
        rng.shuffle(kept)
        around = [f"o{rng.randrange(50)}" for _ in range(rng.randrange(150))]
        cut = rng.randrange(len(around) + 1)
        texts.append(" ".join(around[:cut] + kept + around[cut:]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows, matches = find_templates(docs, templates)
    found = {(r.doc_id, r.template, r.start) for r in matches.join(rows, "row").collect()}
    expected = set()
    for i, text in enumerate(texts):
        held = text.split()
        for begin in range(0, len(held), half):
            for k, t in enumerate(templates):
                if len(set(held[begin : begin + 2 * half]) & set(t.text.split())) >= needed(t, 0.8):
                    expected.add((i, k, begin))
    assert found == expected and len(expected) > 40


def test_empty_table(spark):
    rows, matches = find_templates(spark.createDataFrame([], "doc_id long, text string"))
    assert rows.count() == matches.count() == 0
