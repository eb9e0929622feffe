import random
import re

import numpy as np

from faretap.llm.arrow_text import hashed_words
from faretap.llm.near_dedup import near_duplicates

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingle_set(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def expected(docs):
    """Components over all pairs of documents that share a shingle."""
    sets = [shingle_set(t) for _, t in docs]
    root = list(range(len(docs)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    holders = {}
    for i, s in enumerate(sets):
        for x in s:
            holders.setdefault(x, []).append(i)
    seen = set()
    for group in holders.values():
        for i in group:
            for j in group:
                if i < j and (i, j) not in seen:
                    seen.add((i, j))
                    common = len(sets[i] & sets[j])
                    if 100 * common >= 85 * (len(sets[i]) + len(sets[j]) - common):
                        root[top(i)] = top(j)
    lowest = {}
    for i, (doc, _) in enumerate(docs):
        if doc is not None:
            lowest[top(i)] = min(doc, lowest.get(top(i), doc))
    return sorted([(d, len(s), lowest.get(top(i)), d == lowest.get(top(i))) for i, ((d, _), s) in enumerate(zip(docs, sets))], key=repr)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_equals_all_pairs_on_sample_documents(documents, texts):
    assert rows(near_duplicates(documents)) == expected(list(texts.items()))


def test_chains_edits_and_odd_rows(spark):
    """Made-up texts: one base with many random edits, a chain of cuts, short texts and missing values."""
    rng = random.Random(3)
    base = [f"w{rng.randrange(500)}" for _ in range(150)]
    docs = [(100, " ".join(base))]
    for i in range(60):
        words = list(base)
        for _ in range(rng.randrange(1, 5)):
            words[rng.randrange(150)] = f"new{rng.randrange(9)}"
        docs.append((i, " ".join(words)))
    docs += [(200 + i, " ".join(base[: 150 - 9 * i])) for i in range(12)]
    docs += [(300, None), (301, ""), (302, " \n "), (303, "one two"), (304, "One  two"), (305, "one two "), (306, "one two")]
    docs += [(310, "a b c d e f g h i j k"), (311, "a b c d e f g h i j k l"), (312, "a a a a a a a a"), (313, "a a a a a")]
    docs += [(None, "same id text here now"), (None, "same id text here now"), (320, "same id text here now"), (320, "same id text here now"), (None, "alone")]
    rng.shuffle(docs)
    frame = spark.createDataFrame([(*d, "clash", 1) for d in docs], "doc_id long, text string, bucket string, found long")
    assert rows(near_duplicates(frame)) == expected(docs)


def test_partners_among_many_template_pages(spark):
    """Made-up pages: 1500 pairs of true partners share buckets with each other, but only partners are alike enough."""
    base, docs = [f"t{i}" for i in range(120)], []
    for i in range(1500):
        own = base + [f"p{i}w{k}" for k in range(20)]
        docs += [(2 * i, " ".join(own)), (2 * i + 1, " ".join(own[:-11] + [f"q{i}{k}" for k in range(11)]))]
    random.Random(1).shuffle(docs)
    got = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert [r["doc_id"] for r in got if r["component_id"] != r["doc_id"] - r["doc_id"] % 2] == []


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_word_hashes_do_not_depend_on_place():
    text = "Ab ab\tcd\n\nab".encode()
    owners, hashes = hashed_words(np.frombuffer(text, np.uint8), np.array([0, 3, 3, len(text)]))
    assert owners.tolist() == [0, 2, 2, 2]
    assert hashes[0] == hashes[1] == hashes[3] != hashes[2]
