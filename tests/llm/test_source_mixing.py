import math

import numpy as np
import pytest

from faretap.llm.source_mixing import mix_sources, poisson_steps


@pytest.mark.parametrize("rate", [0.01, 1.0, 7.5, 2000.0])
def test_steps_are_the_poisson_distribution(rate):
    steps = poisson_steps(rate)
    chances = np.diff(steps, prepend=0)
    k = int(rate)
    assert math.isclose(chances[k], math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)), rel_tol=1e-9)
    assert math.isclose(1 - steps[-1], 0, abs_tol=1e-12)


def test_shares_follow_the_targets_and_repeat(spark):
    rows = [(i, "x" * 50, "big" if i % 10 else "small") for i in range(20_000)]
    docs = spark.createDataFrame([(*r, "c", 1) for r in rows], "doc_id long, text string, source string, copy string, rate int")
    mixed = mix_sources(docs, {"big": 1, "small": 1})
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["big"] - 10_000) < 400 and abs(counts["small"] - 10_000) < 600
    first = [(r["doc_id"], r["copy"]) for r in mixed.collect()]
    assert len(set(first)) == len(first) and first != sorted(first)
    assert first == [(r["doc_id"], r["copy"]) for r in mix_sources(docs, {"big": 1, "small": 1}).collect()]


def test_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", "a"), (None, "text", None), (3, "text", "b"), (3, "text", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r["doc_id"] for r in mix_sources(docs).collect()} <= {1, 2, 3, None}
    assert mix_sources(docs, {"unknown": 1}).collect() == []
    assert mix_sources(docs.limit(0)).collect() == []
