from collections import defaultdict

from faretap.llm.line_dedup import drop_boilerplate


def expected(docs, least):
    sites, pages = defaultdict(set), defaultdict(set)
    for _, text, site in docs:
        pages[text].add(site)
        for line in (text or "").split("\n"):
            sites[line.strip(" ")].add(site)
    shared = {line for line, on in sites.items() if line and len(on - {None}) >= least}
    out = []
    for doc, text, site in docs:
        lines = (text or "").split("\n")
        kept = [line for line in lines if line.strip(" ") not in shared]
        whole = text is None or len(kept) == len(lines) or len(pages[text] - {None}) >= least
        out.append((doc, text if whole else "\n".join(kept), 0 if whole else len(lines) - len(kept)))
    return sorted(out, key=repr)


def rows(df):
    return sorted([(r["doc_id"], r["text"], r["n_dropped_lines"]) for r in df.collect()], key=repr)


def test_sample_documents(documents):
    docs = [(r["doc_id"], r["text"], r["source"]) for r in documents.collect()]
    got = drop_boilerplate(documents)
    assert got.columns == [*documents.columns, "n_dropped_lines"]
    assert rows(got) == expected(docs, 10)
    assert all(r["n_chars"] == len(r["text"]) for r in got.where("n_dropped_lines > 0").collect())


def test_odd_rows(spark):
    """Made-up pages around the threshold of three sites."""
    own = "a line that only this page has and that is long enough to stay"
    docs = [(i, f"Terms of use\n{own} {i}\n\n Terms of use \nlast {i}", f"s{i % 4}") for i in range(8)]
    docs += [(20 + i, f"two sites\n{own} x{i}", f"s{i}") for i in range(2)] + [(30, f"two sites\n{own} y", None)]
    docs += [(40, None, "s1"), (41, "", "s2"), (42, "Terms of use", "s3"), (None, f"Terms of use\n{own}", "s9"), (0, docs[0][1], "s0")]
    frame = spark.createDataFrame([(*d, 5, "x", 1) for d in docs], "doc_id long, text string, source string, n_dropped_lines int, line string, row int")
    got = drop_boilerplate(frame, min_sites=3)
    assert rows(got) == expected(docs, 3)
    assert sum(r[2] > 0 for r in rows(got)) == 11


def test_mostly_boilerplate_is_cut_and_copied_pages_stay(spark):
    """Made-up pages: a long menu with a short text of its own, and one page that three sites copy."""
    menu = "Home and news and weather and sports and much more\nTerms of use and privacy and contact"
    docs = [(i, f"{menu}\nown {i}", f"s{i}") for i in range(3)] + [(10 + i, "first copied line\nsecond copied line", f"s{i}") for i in range(3)]
    got = rows(drop_boilerplate(spark.createDataFrame(docs, "doc_id long, text string, source string"), min_sites=3))
    assert sorted(got) == [(0, "own 0", 2), (1, "own 1", 2), (2, "own 2", 2), *[(*d[:2], 0) for d in docs[3:]]]


def test_empty_table(spark):
    assert drop_boilerplate(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []
