import math

import pytest
from pyspark.sql import functions as F

from faretap.llm import nearest_vectors
from faretap.llm.nearest_vectors import nearest
from faretap.sources.tables import read_table


def expected(vectors, every, top=5):
    """All scores of all queries, in Python integers."""
    known = [
        (i, [math.floor(256 * float(x)) for x in v]) for i, v in vectors
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for q, v in {i: v for i, v in known if i % every == 0}.items():
        scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in known if i != q)[:top]
        out += [(q, rank, i, max(-(2**63), min(2**63 - 1, -s))) for rank, (s, i) in enumerate(scores, 1)]
    return sorted(out)


def rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("block, part", [(512, 10_000), (3, 40)])
def test_equals_all_scores(spark, odd, monkeypatch, block, part):
    monkeypatch.setattr(nearest_vectors, "BLOCK", block)
    monkeypatch.setattr(nearest_vectors, "SLICE", part)
    vectors = read_table(spark, odd, "embeddings")
    known = [(r["vec_id"], r["embedding"]) for r in vectors.collect()]
    assert rows(nearest(vectors, F.col("vec_id") % 20 == 0)) == expected(known, 20)


def test_odd_vectors(spark):
    data = [
        (0, [1.0, -1.0]), (1, None), (2, [float("nan"), 1.0]), (3, [None, 1.0]), (4, [float("inf"), 0.0]), (10, [0.5, 0.5]),
        (11, [1.0, -1.0]), (12, [1.0, -1.0]), (13, [1.0]), (14, []), (15, [0.0, 0.0]), (None, [9.0, 9.0]), (16, [-0.001, 0.001]),
    ]
    frame = spark.createDataFrame([(*d, 7, 8) for d in data], "vec_id long, embedding array<double>, cell int, label int")
    assert rows(nearest(frame, F.col("vec_id") % 10 == 0)) == expected(data, 10)


def test_repeated_query_rows_take_no_places(spark):
    """Made-up vectors in which the query's own rows score best."""
    data = [(0, [9.0, 1.0])] * 12 + [(i, [1.0 + i / 16, 0.5]) for i in range(1, 30)] + [(40, [1.5, 1.0])] * 3
    frame = spark.createDataFrame(data, "vec_id long, embedding array<double>").coalesce(2)
    assert rows(nearest(frame, F.col("vec_id") % 20 == 0)) == expected(data, 20)


def test_huge_components_and_empty_tables(spark):
    data = [(0, [1e30, 3.0]), (1, [1e30, 0.0]), (2, [-1e30, 1.0])]
    frame = spark.createDataFrame(data, "vec_id long, embedding array<double>")
    assert rows(nearest(frame, F.col("vec_id") == 0)) == [(0, 1, 1, 2**63 - 1), (0, 2, 2, -(2**63))]
    assert nearest(frame.where("vec_id is null"), F.col("vec_id") == 0).collect() == []
    assert nearest(frame.where("vec_id = 0"), F.col("vec_id") == 0).collect() == []
