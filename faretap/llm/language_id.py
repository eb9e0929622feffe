"""Language identification by sparse multinomial logistic regression.

Features are TF-IDF weights of hashed character n-grams.  The weights are
trained with follow-the-regularised-leader steps under an elastic-net
penalty, which keeps most of them at exactly zero.  A temperature fitted on
rows kept out of training then turns scores into honest probabilities.

Document frequencies and the counts per language cover the whole training
corpus; the weights are fitted on about ``SAMPLE`` rows, spread evenly over
the languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretap.llm.char_features import SIZE, document_frequencies, tfidf
from faretap.llm.tables import fold, text_or_empty
from faretap.sources.tables import read_table

#: Rows that the weights are fitted on, over all languages.
SAMPLE = 8_000
#: Every this many-th row of the sample fits the temperature instead.
CALIBRATION = 5
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def probabilities(self, text: str) -> np.ndarray:
        found, values = tfidf(text, self.idf)
        return softmax(values @ self.weights[found] / self.temperature)


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max())
    return raised / raised.sum()


def fit_weights(
    rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, rate: float = 1.0, smooth: float = 1.0,
    l1: float = 0.02, l2: float = 0.01, passes: int = 3,
) -> np.ndarray:
    """Per-coordinate follow-the-regularised-leader; rows are (features, values, class)."""
    pull, squares = np.zeros((SIZE, classes)), np.zeros((SIZE, classes))

    def leader(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - l1, 0)
        return -shrunk / ((smooth + np.sqrt(n)) / rate + l2)

    for _ in range(passes):
        for found, values, label in rows:
            z, n = pull[found], squares[found]
            weights = leader(z, n)
            error = softmax(values @ weights)
            error[label] -= 1
            slope = values[:, None] * error
            step = (np.sqrt(n + slope**2) - np.sqrt(n)) / rate
            pull[found] = z + slope - step * weights
            squares[found] = n + slope**2
    return leader(pull, squares)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the labels are most probable."""
    if not len(scores):
        return 1.0
    choices = np.geomspace(0.05, 20, 121)

    def loss(t: float) -> float:
        scaled = scores / t
        scaled = scaled - scaled.max(axis=1, keepdims=True)
        return float((np.log(np.exp(scaled).sum(axis=1)) - scaled[np.arange(len(labels)), labels]).mean())

    return float(min(choices, key=loss))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[str]]:
    for batch in batches:
        yield batch.column("text").to_pylist()


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = document_frequencies(_texts(batches))
    found = np.flatnonzero(seen)
    yield pa.record_batch([pa.array(found, pa.int32()), pa.array(seen[found], pa.int64())], names=["feature", "documents"])


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency of each hashed feature, over all ``texts``."""
    counted = texts.select("text").mapInArrow(_frequencies, "feature int, documents long").groupBy("feature").agg(F.sum("documents").alias("n"))
    seen = np.zeros(SIZE + 1)
    table = counted.toArrow()
    seen[table.column("feature").to_numpy()] = table.column("n").to_numpy()
    return np.log((1 + seen[SIZE]) / (1 + seen[:SIZE])) + 1


def train(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel | None:
    """A model from rows of ``text`` and ``lang``; null if no row has a language."""
    labelled = labelled.where("lang is not null").select("lang", text_or_empty().alias("text"))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    languages = sorted(counts)
    idf = inverse_frequencies(labelled)
    share = F.lit(0.0)
    for name in languages:
        share = F.when(F.col("lang") == name, F.lit(sample / len(languages) / counts[name])).otherwise(share)
    # From 0 to 1 for about ``sample`` rows, equally many of each language.
    place = (F.xxhash64("text", "lang") / 2.0**64 + 0.5) / share
    number = {name: i for i, name in enumerate(languages)}

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [tfidf(text, idf) for text in batch.column("text").to_pylist()]
            yield pa.record_batch(
                [batch.column("lang"), batch.column("place"), pa.array([f.astype(np.int32) for f, _ in rows], pa.list_(pa.int32())), pa.array([v.astype(np.float32) for _, v in rows], pa.list_(pa.float32()))],
                names=["lang", "place", "found", "value"],
            )

    # Copies of a text share its place and count once, so no text can fill the sample.
    chosen = labelled.withColumn("place", place).where("place < 1").dropDuplicates(["lang", "place"])
    table = chosen.mapInArrow(featured, "lang string, place double, found array<int>, value array<float>").toArrow().sort_by("place")
    rows = [
        (f.values.to_numpy(), v.values.to_numpy(), number[name.as_py()])
        for name, f, v in zip(table.column("lang"), table.column("found"), table.column("value"))
    ]
    weights = fit_weights([r for i, r in enumerate(rows) if i % CALIBRATION], len(languages))
    aside = rows[::CALIBRATION]
    scores = np.array([v @ weights[f] for f, v, _ in aside]).reshape(len(aside), len(languages))
    return LanguageModel(languages, idf, weights, fit_temperature(scores, np.array([r[2] for r in aside], dtype=int)))


def language_guesser(spark: SparkSession, model: LanguageModel | None):
    """A column function from a text without nulls to (lang_pred, score), score being the probability.

    A text without letters is ``und`` with score 0, as is every text if there is no model.
    """
    known = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def guess(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = known.value
        for batch in batches:
            names, scores = [], []
            for text in batch:
                chances = model.probabilities(text) if model and any(map(str.isalpha, text)) else np.zeros(0)
                names.append(model.languages[int(chances.argmax())] if len(chances) else UNKNOWN)
                scores.append(float(chances.max()) if len(chances) else 0.0)
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    return guess


def predict(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, lang_pred and score for each row; a null text counts as empty, and nothing else is read."""
    guess = language_guesser(docs.sparkSession, model)
    return docs.select("doc_id", guess(text_or_empty()).alias("guess")).select("doc_id", "guess.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out of training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 3) == 1
    model = train(docs.where(~held_out))
    return predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
