from pyspark.sql import functions as F

from faretap.llm.language_id import document_languages, predict, train


def test_held_out_accuracy(spark, sf001):
    got = document_languages(spark, sf001)
    langs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    held = got.join(langs, "doc_id").where("held_out and lang_pred != 'und'")
    figures = held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg("score"), F.count("*")).first()
    assert figures[2] > 200 and figures[0] > 0.97
    assert abs(figures[0] - figures[1]) < 0.05


def test_odd_texts(spark):
    """Made-up texts of two languages."""
    rows = [("en", "the cat and the dog with this thing"), ("de", "der hund und die katze mit dem ding")] * 20
    labelled = spark.createDataFrame([*rows, (None, "x"), ("en", None)], "lang string, text string")
    model = train(labelled)
    texts = [(1, "the thing and the cat"), (2, "die katze und der hund"), (3, None), (4, ""), (5, "123 !?"), (None, "the dog"), (1, "the dog")]
    docs = spark.createDataFrame([(*t, "fr", 3.0) for t in texts], "doc_id long, text string, lang_pred string, score double")
    got = sorted(map(tuple, predict(docs, model).select("doc_id", "lang_pred").collect()), key=repr)
    assert got == sorted([(1, "en"), (1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), (None, "en")], key=repr)
    assert train(labelled.where("lang is null")) is None
    assert {r["lang_pred"] for r in predict(docs, None).collect()} == {"und"}


def test_copies_of_one_text_count_once(spark):
    """Made-up texts: a frequent line does not push others out of a small sample."""
    rows = [("en", f"the weather in town number {i} was fine and the people were out") for i in range(60)]
    rows += [("de", f"das wetter in der stadt nummer {i} war gut und die leute waren draussen") for i in range(60)]
    rows += [("en", "the same line again and again")] * 4000
    model = train(spark.createDataFrame(rows, "lang string, text string"), sample=400)
    for name, text in (("en", "the people in the town were fine"), ("de", "die leute in der stadt waren gut")):
        assert model.languages[int(model.probabilities(text).argmax())] == name
