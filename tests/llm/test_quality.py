import pandas as pd
from pyspark.sql import functions as F

from faretap.llm.quality import LABELLERS, document_quality, fitting_texts, label_posteriors, measures, votes


def test_agrees_with_labels(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    judged = document_quality(spark.read.parquet(f"{sf001}/documents.parquet")).join(labels, "doc_id")
    good = judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()
    shares = {r["quality"]: r["kept"] for r in good}
    assert shares[1] > 0.98 and shares[0] < 0.1


def test_posteriors_learn_who_is_right():
    """Made-up votes: two labellers agree, the third is noise."""
    patterns = {"+++": 400, "++-": 380, "--+": 45, "---": 55, "+..": 10, "..-": 5}
    good, _ = label_posteriors(patterns)
    assert good["+++"] > 0.9 and good["++-"] > 0.9 and good["--+"] < 0.1 and good["---"] < 0.1 and good["..-"] > 0.3
    assert label_posteriors({})[0] == {}


def test_estimated_votes_are_near_those_against_labels(sf001):
    """Votes of real texts disagree, and the estimate comes close to what the labels say about each labeller."""
    texts = pd.read_parquet(f"{sf001}/documents.parquet", columns=["doc_id", "text"]).merge(pd.read_parquet(f"{sf001}/labels.parquet"), on="doc_id")
    texts = texts[texts.text.fillna("").str.strip() != ""]
    cast = texts.text.map(lambda text: votes(measures(text)))
    assert cast.map(lambda v: "+" in v and "-" in v).mean() > 0.05
    _, says_good = label_posteriors(cast.value_counts().to_dict())
    for row, quality in enumerate((1, 0)):
        for i, estimate in enumerate(says_good[row]):
            real = cast[texts.quality == quality].str[i]
            assert abs((real == "+").sum() / (real != ".").sum() - estimate) < 0.1


def test_one_text_cannot_fill_the_sample(spark):
    """Made-up texts: three hundred lines, and one that stands in three thousand rows."""
    rows = [(f"An ordinary line about topic {i}.",) for i in range(300)] + [("One line that is everywhere.",)] * 3000
    texts = spark.createDataFrame(rows, "text string")
    assert fitting_texts(texts, len(rows), 10_000).count() == 301
    assert fitting_texts(texts, len(rows), 250).count() < 100


def test_repeats_count_wherever_they_stand():
    """Made-up texts: varied words, then one phrase over and over, at the start, in the middle or at the end."""
    varied, phrase = [f"word{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10 % 10]}{'uvwxyz'[i // 100]}" for i in range(600)], "buy this now here".split() * 100
    place = list(LABELLERS).index("sameness")
    for words in (varied + phrase, varied[:250] + phrase + varied[250:], phrase + varied, varied[:90] + phrase):
        assert votes(measures(" ".join(words)))[place] == "-"
    assert measures(" ".join(varied))["sameness"] == measures(" ".join(varied[:200]))["sameness"] == 0
    assert measures(" ".join(varied[:150] * 2))["sameness"] == 0.25


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (None, "A plain line of words."), (4, "A plain line of words."), (4, "A plain line of words.")]
    docs = spark.createDataFrame([(*r, "v", 2.0) for r in rows], "doc_id long, text string, votes string, score double")
    got = {(r["doc_id"], r["kept"]) for r in document_quality(docs).collect()}
    assert got == {(1, False), (2, False), (3, False), (None, True), (4, True)}
    assert document_quality(docs.limit(0)).collect() == []
