from corpus_pipeline import STAGES, keep_one_of_near_duplicates


def test_stages_on_sample_documents(spark, odd, documents):
    sizes, docs = [documents.count()], documents
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, odd)
        assert docs.columns == documents.columns, name
        docs = spark.createDataFrame(docs.collect(), documents.schema)
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] == sizes[2] > sizes[3] > sizes[4] > 600


def test_one_row_of_each_near_duplicate_group_stays(spark):
    """Made-up rows: different texts with the same id or none stay, and copies go whatever their id."""
    text = {name: " ".join(f"{name}{i}" for i in range(40)) for name in "abcdef"}
    rows = [(None, text["a"]), (None, text["b"]), (None, text["b"]), (1, text["c"]), (5, text["d"]), (5, text["c"]), (5, text["e"]), (7, text["f"]), (7, text["f"] + " end")]
    kept = keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(r["text"].removesuffix(" end") for r in kept) == sorted(text.values())
    assert {r["doc_id"] for r in kept if r["text"] == text["c"]} == {1}


def test_texts_four_fifths_alike_are_near_duplicates(spark):
    """Made-up texts that share 32 of 40 shingles, and 31 of 41."""
    words = [f"w{i}" for i in range(40)]
    rows = [(i, " ".join(words[: 40 - n] + [f"new{i}{k}" for k in range(n)])) for i, n in ((1, 0), (2, 4), (3, 5))]
    kept = keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(r["doc_id"] for r in kept) == [1, 3]


def test_odd_rows(spark, odd):
    """Made-up rows: missing values, repeats and a column that no stage knows."""
    line = "the words of a plain english line that goes on for a while"
    rows = [(i, f"{line} {i} {i * 7} {i * 13}", "en", f"s{i}", 9, "x") for i in range(30)]
    rows += [(1, None, None, None, None, None), (None, line, "en", "s1", 1, "y"), (None, line, "en", "s1", 1, "y"), rows[3], rows[3]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row string")
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, odd)
    kept = [r["doc_id"] for r in docs.collect()]
    assert len(kept) == len(set(kept)) == 31
    assert all(stage(spark, docs.limit(0), odd).collect() == [] for _, stage in STAGES)
