"""Per-key time-line scans that stay balanced when one key is hot.

Questions such as "the next tap of this card", "the previous tap within 30
minutes" or "the first shelter entry after this bus tap" are window scans
over each card's taps in time order.  Partitioning a window by card alone
would put a hot card (a shared or faulty card number can hold a large share
of all taps) into a single task.  These helpers cut each key's time line into
buckets as wide as the horizon of the question and partition by
(key, bucket):

* an answer within the horizon lies in the row's own bucket or in the
  neighbouring bucket, so a window inside the bucket plus a join with one
  summary row per neighbouring (key, bucket) answers it exactly;
* a task then holds at most one key's taps of one horizon-long stretch of
  time, however long the history and however hot the key.

Unbounded look-backs (the start of the session a tap belongs to) go one
level up: one summary row per (key, bucket), scanned per key, which has as
many rows as the key has active buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket(t_us: str, width_us: int) -> Column:
    return F.floor(F.col(t_us) / F.lit(width_us)).cast("bigint")


#: Rows of a key beyond which ``neighbour`` cuts its time line into slices.
BUSY_ROWS = 100_000


def neighbour(
    df: DataFrame, key: list[str], t_us: str, tie: list[str], payload: list[str], slice_us: int,
    later: bool = False, name: str = "near", first: str | None = None, busy_rows: int = BUSY_ROWS,
) -> DataFrame:
    """Add ``name``: the row of the same key directly before each row (after it, if ``later``) in
    (t_us, *tie) order, at any distance; a struct of ``t``, ``tie`` and ``payload``, or null.

    Rows are scanned per key; those of a key with more than ``busy_rows`` per
    slice of ``slice_us``.  Each slice's edge row is then handed on to the
    nearest slice of the key that has rows.  With ``first``, a column of that
    name has the key's first row.  Rows with a null in ``key`` are left out.
    """
    b, step = "_slice", F.lead if later else F.lag
    df = df.where(" and ".join(f"{k} is not null" for k in key))
    # At most one key in ``busy_rows`` rows is busy.
    busy = df.groupBy(*[F.col(k).alias(f"_b_{k}") for k in key]).agg(F.count(F.lit(1)).alias("_busy")).where(F.col("_busy") > busy_rows)
    rows = df.join(F.broadcast(busy), [F.col(k) == F.col(f"_b_{k}") for k in key], "left").drop(*[f"_b_{k}" for k in key])
    rows = rows.withColumn(b, F.when(F.col("_busy").isNotNull(), _bucket(t_us, slice_us)).otherwise(0))
    value = F.struct(F.col(t_us).alias("t"), *[F.col(c) for c in tie], *[F.col(c) for c in payload])
    inside = Window.partitionBy(*key, b).orderBy(F.col(t_us), *[F.col(c) for c in tie])
    edge_keys = [F.col(k).alias(f"_e_{k}") for k in key]
    edges = rows.where("_busy is not null").groupBy(*edge_keys, F.col(b).alias("_e_b")).agg(F.min(value).alias("_low"), F.max(value).alias("_high"))
    line = Window.partitionBy(*[f"_e_{k}" for k in key]).orderBy("_e_b")
    edges = edges.withColumn("_beyond", step("_low" if later else "_high").over(line)).withColumn("_first", F.first("_low").over(line))
    cond = [F.col(k) == F.col(f"_e_{k}") for k in key] + [F.col(b) == F.col("_e_b")]
    rows = rows.withColumn("_inside", step(value).over(inside))
    if first:
        rows = rows.withColumn(first, F.first(value).over(inside))
    out = rows.join(edges, cond, "left").withColumn(name, F.coalesce("_inside", "_beyond"))
    if first:
        out = out.withColumn(first, F.coalesce("_first", first))
    return out.drop(b, "_busy", "_inside", "_low", "_high", "_beyond", "_first", "_e_b", *[f"_e_{k}" for k in key])


def next_within(
    df: DataFrame,
    key: list[str],
    t_us: str,
    tie: list[str],
    payload: list[str],
    horizon_us: int,
    name: str = "next",
) -> DataFrame:
    """Add ``name``: the next row of the same key in (t_us, *tie) order, as a
    struct of ``t_us`` and ``payload``, when it lies at most ``horizon_us``
    later; null otherwise.
    """
    b = "_bucket"
    rows = df.withColumn(b, _bucket(t_us, horizon_us))
    value = F.struct(F.col(t_us).alias("t"), *[F.col(c) for c in tie], *[F.col(c) for c in payload])
    w = Window.partitionBy(*key, b).orderBy(F.col(t_us), *[F.col(c) for c in tie])
    rows = rows.withColumn("_lead", F.lead(value).over(w))
    firsts = rows.groupBy(*[F.col(k).alias(f"_f_{k}") for k in key], (F.col(b) - 1).alias("_f_b")).agg(
        F.min(value).alias("_first")
    )
    cond = [F.col(k) == F.col(f"_f_{k}") for k in key] + [F.col(b) == F.col("_f_b")]
    joined = rows.join(firsts, cond, "left")
    nxt = F.coalesce(F.col("_lead"), F.col("_first"))
    within = (nxt["t"] - F.col(t_us)) <= F.lit(horizon_us)
    out = joined.withColumn(name, F.when(within, nxt))
    return out.drop(b, "_lead", "_first", "_f_b", *[f"_f_{k}" for k in key])


def first_candidate_after(
    queries: DataFrame,
    candidates: DataFrame,
    key: list[str],
    t_us: str,
    value_cols: list[str],
    horizon_us: int,
    name: str = "match",
) -> DataFrame:
    """For each query row, the least candidate (by ``t_us`` then
    ``value_cols``) of the same key strictly later and at most
    ``horizon_us`` after it; a struct or null.

    Queries and candidates share one time line per (key, bucket).  Scanning
    it backwards with a running minimum gives, for each query row, the
    earliest later candidate in its own bucket; the first candidate of the
    next bucket covers the rest.  No pairs are formed.
    """
    b = "_bucket"
    value = F.struct(F.col(t_us).alias("t"), *[F.col(c) for c in value_cols])
    cand = candidates.select(*key, t_us, value.alias("_cv"))
    cv_type = cand.schema["_cv"].dataType
    qrows = queries.withColumn("_cv", F.lit(None).cast(cv_type)).withColumn("_q", F.lit(True))
    crows = cand.withColumn("_q", F.lit(False)).select(
        *[
            F.col(c) if c in cand.columns or c == "_q" else F.lit(None).cast(queries.schema[c].dataType).alias(c)
            for c in qrows.columns
        ]
    )
    line = qrows.unionByName(crows).withColumn(b, _bucket(t_us, horizon_us))
    w = (
        Window.partitionBy(*key, b)
        .orderBy(F.col(t_us).desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    line = line.withColumn("_own", F.min("_cv").over(w)).where(F.col("_q"))
    firsts = cand.withColumn(b, _bucket(t_us, horizon_us)).groupBy(
        *[F.col(k).alias(f"_f_{k}") for k in key], (F.col(b) - 1).alias("_f_b")
    ).agg(F.min("_cv").alias("_first"))
    cond = [F.col(k) == F.col(f"_f_{k}") for k in key] + [F.col(b) == F.col("_f_b")]
    joined = line.join(firsts, cond, "left")
    nxt = F.coalesce(F.col("_own"), F.col("_first"))
    within = (nxt["t"] - F.col(t_us)) <= F.lit(horizon_us)
    out = joined.withColumn(name, F.when(within, nxt))
    return out.drop(b, "_cv", "_q", "_own", "_first", "_f_b", *[f"_f_{k}" for k in key])


def sessions(
    df: DataFrame,
    key: list[str],
    t_us: str,
    gap_us: int,
    name: str = "session_start_us",
) -> DataFrame:
    """Add ``name``: the start time of the gap-separated session of each row.

    A session starts at a key's first row and at every row more than
    ``gap_us`` after the previous row; rows at equal times stay together.
    """
    b = "_bucket"
    base = df.withColumn(b, _bucket(t_us, gap_us))
    # The last time of each bucket comes straight from the input rows, so it
    # does not wait for the window below.
    lasts = base.groupBy(*[F.col(k).alias(f"_l_{k}") for k in key], (F.col(b) + 1).alias("_l_b")).agg(
        F.max(t_us).alias("_last")
    )
    in_bucket = Window.partitionBy(*key, b).orderBy(t_us)
    rows = base.withColumn("_prev", F.lag(t_us).over(in_bucket))
    cond = [F.col(k) == F.col(f"_l_{k}") for k in key] + [F.col(b) == F.col("_l_b")]
    rows = rows.join(lasts, cond, "left").drop("_l_b", *[f"_l_{k}" for k in key])
    prev = F.coalesce(F.col("_prev"), F.col("_last"))
    rows = rows.withColumn("_start", F.when(prev.isNull() | ((F.col(t_us) - prev) > gap_us), F.col(t_us)))
    # Latest start up to each row within its bucket (range frame keeps peers together).
    running = Window.partitionBy(*key, b).orderBy(t_us).rangeBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_own", F.max("_start").over(running))
    # Latest start of all earlier buckets of the key, from one row per bucket.
    per_bucket = rows.groupBy(*[F.col(k).alias(f"_p_{k}") for k in key], F.col(b).alias("_p_b")).agg(
        F.max("_start").alias("_bmax")
    )
    earlier = Window.partitionBy(*[f"_p_{k}" for k in key]).orderBy("_p_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_before", F.max("_bmax").over(earlier)).drop("_bmax")
    cond = [F.col(k) == F.col(f"_p_{k}") for k in key] + [F.col(b) == F.col("_p_b")]
    rows = rows.join(per_bucket, cond, "left")
    rows = rows.withColumn(name, F.coalesce(F.col("_own"), F.col("_before")))
    return rows.drop(b, "_prev", "_last", "_start", "_own", "_before", "_p_b", *[f"_p_{k}" for k in key])
