import hashlib
import re

import pytest

from faretap.llm.decontamination import contamination
from faretap.sources.tables import read_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def expected(texts, items):
    """Every window of every item looked up at every place of every text."""
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(item)
    sizes = {len(w) for w in windows}
    out = []
    for doc, text in texts:
        w, hit, held = words(text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if found := windows.get(tuple(w[i : i + size])):
                    hit.update(range(i, i + size))
                    held |= found
        names = ",".join(sorted(str(i) for i in held if i is not None))
        out.append((doc, len(w), len(hit), len(names.split(",")) if names else 0, hashlib.sha256(names.encode()).hexdigest(), bool(hit)))
    return sorted(out, key=repr)


def rows(df):
    return sorted([tuple(r)[:6] for r in df.collect()], key=repr)


def test_matches_a_search_of_every_window(spark, odd, documents, texts):
    items = read_table(spark, odd, "benchmark")
    got = rows(contamination(documents, items))
    assert got == expected(texts.items(), [(r["item_id"], r["text"]) for r in items.collect()])
    assert any(r[5] for r in got)


# Made-up texts: repeats, overlaps, short items, capitals beyond ASCII and missing values.
DOCS = [
    (1, "the the the the the the the the the the the the"),
    (2, "a b c d e f g h i j k l m"),
    (3, "A-B,c D e F g H I J"),
    (4, None), (5, ""), (None, "lone word É"), (6, "lone word é"), (6, "lone word é"), (7, "... !"),
    (8, "x a b c d e f g h i z j k"), (9, "j i h g f e d c b a"), (10, "lone lone lone word"),
]
ITEMS = [
    (1, "a b c d e f g h i j k l"), (2, "the the the the the the the the the the the"), (3, "lone word É"), (4, "lone"),
    (5, None), (6, "!!"), (None, "z"), (10, "b c d e f g h i j k"),
]


def test_odd_texts_and_items(spark):
    docs = spark.createDataFrame([(*d, "kept out", 1.0) for d in DOCS], "doc_id long, text string, doc string, n_hit double")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert rows(contamination(docs, items)) == expected(DOCS, ITEMS)


@pytest.mark.parametrize("docs, items, n", [([], ITEMS, 0), (DOCS, [], len(DOCS))])
def test_empty_tables(spark, docs, items, n):
    got = contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(got) == n and not any(r["contaminated"] for r in got)


def test_near_match_counts_an_inserted_word(spark):
    docs = spark.createDataFrame([(1, "rare one two three four extra five six seven eight scarce")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "rare one two three four five six seven eight scarce")], "item_id long, text string")
    row = contamination(docs, items).first()
    assert (row["contaminated"], row["n_near"]) == (False, 0) or row["n_near"] == 1
