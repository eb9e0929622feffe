"""Document quality from heuristics that vote and a linear scorer that learns from them.

Simple labellers each call a text good, bad, or abstain, and often disagree.
How reliable they are is not known, so expectation-maximisation estimates it
from their votes over the whole corpus; it needs only the number of documents per
pattern of votes.  The posterior of each pattern labels a bounded sample, on
which a hashed linear scorer is trained.  The scorer then judges every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretap.llm.char_features import SIZE, ngram_counts
from faretap.llm.tables import text_or_empty
from faretap.sources.tables import read_table

#: The scorer is fitted on about this many different texts, or fewer.
SAMPLE = 8_000
GOOD, BAD, NONE = "+", "-", "."
#: Words among which repeats are counted.
WINDOW = 200
#: Hashed n-grams, then the text's measures in steps.
STEPS = 8


def sameness(words: list[str]) -> float:
    """The largest share of repeated words in any ``WINDOW`` words, so that length alone does not raise it.

    Windows follow each other; the last one ends with the text and is as long as the others.
    """
    if len(words) < 20:
        return 0.0
    starts = [*range(0, len(words) - WINDOW, WINDOW), max(0, len(words) - WINDOW)]
    return 1 - min(len(set(words[i : i + WINDOW])) for i in starts) / min(len(words), WINDOW)


def measures(text: str) -> dict[str, float]:
    """Shares between 0 and 1 that tell prose from junk."""
    words = text.split()
    points, lower = (np.frombuffer(t.encode("utf-32-le", "replace"), np.uint32) for t in (text, text.lower()))
    letters = int(((points >= 65) & (points <= 90) | (points >= 97) & (points <= 122) | (points >= 192)).sum()) or 1
    capitals = int((points != lower).sum()) if len(points) == len(lower) else sum(map(str.isupper, text))
    n = len(words) or 1
    visible = sum(map(len, words)) or 1
    return {
        "symbols": sum(text.count(c) for c in "#$%&*+<=>@\\^_{|}~") / visible,
        "capitals": capitals / letters,
        "separators": sum(w in ("|", "-", "*", "/", ">", "·") for w in words) / n,
        "repeats": sum(a == b for a, b in zip(words, words[1:])) / n,
        "shouts": (text.count("!") + text.count("?")) / n,
        "marks": max(0.0, 1 - letters / visible),
        "sameness": sameness(words),
        "longest": min(1.0, max(map(len, words), default=0) / 100),
    }


#: Each labeller judges one measure, and calls a text bad from this value.
LABELLERS = {
    "symbols": 0.06, "capitals": 0.4, "separators": 0.15, "repeats": 0.2,
    "shouts": 0.3, "longest": 0.6, "sameness": 0.75, "marks": 0.15,
}
#: Up to this share of that value it calls the text good; in between it abstains.
CLEAR = 0.25


def votes(shares: dict[str, float]) -> str:
    """One letter per labeller."""
    return "".join(BAD if shares[n] >= limit else GOOD if shares[n] <= CLEAR * limit else NONE for n, limit in LABELLERS.items())


def label_posteriors(patterns: dict[str, int], rounds: int = 100) -> tuple[dict[str, float], np.ndarray]:
    """P(good) of each pattern of votes, and how labellers vote, by expectation-maximisation.

    The second result has P(vote is good) of each labeller that votes, for good
    texts in its first row and for bad texts in its second.  Labellers count as
    independent, and abstaining says nothing.  At the start they rarely call a
    good text bad and miss most of the bad ones, as each knows one kind of junk.
    """
    names = sorted(patterns)
    start = np.tile([[0.99], [0.8]], (1, len(names[0]) if names else 0))
    if not names:
        return {}, start
    counts = np.array([patterns[p] for p in names], dtype=float)
    plus, minus = (np.array([[c == vote for c in p] for p in names], dtype=float) for vote in (GOOD, BAD))
    says_good, share = start, 0.5
    for _ in range(rounds):
        fits = plus @ np.log(says_good).T + minus @ np.log(1 - says_good).T
        good = 1 / (1 + np.exp(np.clip(fits[:, 1] - fits[:, 0], -500, 500)) * (1 - share) / share)
        weights = np.stack([counts * good, counts * (1 - good)])
        says_good = np.clip((weights @ plus + 2 * start) / (weights @ (plus + minus) + 2), 0.001, 0.999)
        share = (weights[0].sum() + 1) / (counts.sum() + 2)
    return dict(zip(names, good.tolist())), says_good


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams scaled to length 1, and the measures, each as one of a few steps."""
    found, counts = ngram_counts(text)
    values = np.sqrt(counts)
    shares = np.array(list(measures(text).values()))
    steps = np.minimum(np.ceil(np.sqrt(shares) * STEPS).astype(int), STEPS)
    extra = SIZE + np.arange(len(shares)) * (STEPS + 1) + steps
    norm = np.sqrt((values**2).sum()) or 1.0
    return np.concatenate([found, extra]), np.concatenate([values / norm, np.full(len(extra), 0.5)])


def fit_scorer(rows: list[tuple[np.ndarray, np.ndarray, float]], passes: int = 4) -> np.ndarray:
    """Logistic regression on soft labels with adaptive steps; the last weight is the bias."""
    size = SIZE + len(measures("")) * (STEPS + 1) + 1
    weights, squares = np.zeros(size), np.full(size, 1e-6)
    for _ in range(passes):
        for found, values, good in rows:
            found, values = np.append(found, size - 1), np.append(values, 0.5)
            slope = values * (1 / (1 + np.exp(-values @ weights[found])) - good) + 1e-5 * weights[found]
            squares[found] += slope**2
            weights[found] -= 0.3 * slope / np.sqrt(squares[found])
    return weights


def fitting_texts(texts: DataFrame, total: int, sample: int) -> DataFrame:
    """Different texts out of ``total`` rows with ``place``, their hash as a share; on average no more than ``sample``.

    Copies of a text share its place and count once, so no text can fill the sample.
    """
    placed = texts.where(F.btrim("text") != "").select("text", (F.xxhash64("text") / 2.0**64 + 0.5).alias("place"))
    return placed.where(F.col("place") < sample / total).dropDuplicates(["place"])


def document_quality(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """doc_id, votes, posterior, score (0 to 1) and kept (score of 0.5 or more) for each row.

    A null or empty text has nothing to judge: no posterior, score 0, not kept.  Repeated
    rows score alike.  Only doc_id and text are read.
    """
    spark = docs.sparkSession

    @F.pandas_udf("string")
    def vote(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: votes(measures(text)))

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    voted = texts.where(F.btrim("text") != "").select(vote("text").alias("votes"))
    counts = {r["votes"]: r["count"] for r in voted.groupBy("votes").count().collect()}
    posteriors, _ = label_posteriors(counts)
    total = max(1, sum(counts.values()))
    chosen = fitting_texts(texts, total, sample)

    @F.pandas_udf("struct<found:array<long>,value:array<double>,votes:string>")
    def featured(texts: pd.Series) -> pd.DataFrame:
        rows = [(*features(text), votes(measures(text))) for text in texts]
        return pd.DataFrame(rows, columns=["found", "value", "votes"])

    table = chosen.select("place", featured("text").alias("row")).select("place", "row.*").toArrow().sort_by("place")
    rows = [
        (f.values.to_numpy(), v.values.to_numpy(), posteriors.get(p.as_py(), 0.5))
        for f, v, p in zip(table.column("found"), table.column("value"), table.column("votes"))
    ]
    learned = spark.sparkContext.broadcast((fit_scorer(rows), posteriors))

    @F.pandas_udf("struct<votes:string,posterior:double,score:double>")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known, chances = learned.value
        for batch in batches:
            rows = []
            for text in batch:
                found, values = features(text)
                score = 1 / (1 + np.exp(-(values @ known[found] + 0.5 * known[-1]))) if text.strip() else 0.0
                cast = votes(measures(text))
                rows.append((cast, chances.get(cast) if text.strip() else None, float(score)))
            yield pd.DataFrame(rows, columns=["votes", "posterior", "score"])

    judged = texts.select("doc_id", judge("text").alias("judged"))
    return judged.select("doc_id", "judged.*", (F.col("judged.score") >= 0.5).alias("kept"))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents."""
    return document_quality(read_table(spark, tables_dir, "documents"))
