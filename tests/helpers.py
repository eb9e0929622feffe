"""Helpers shared by the tests: comparing result sets and building taps."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretap.schemas import BUS_COLUMNS, SHELTER_COLUMNS, TAP_TYPES


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False):
        out.append(tuple(_cell(x) if not (x is pd.NA or x is pd.NaT) else None for x in rec))
    return sorted(out, key=repr)


def same_rows(spark_df: DataFrame, duck_pdf: pd.DataFrame) -> tuple[bool, list, list]:
    cols = spark_df.columns
    left = spark_df.toPandas()
    a = rows_of(_as_common(left), cols)
    b = rows_of(_as_common(duck_pdf), cols)
    only_a = [r for r in a if r not in b]
    only_b = [r for r in b if r not in a]
    return a == b, only_a[:5], only_b[:5]


def _as_common(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.copy()
    for c in pdf.columns:
        s = pdf[c]
        if pd.api.types.is_bool_dtype(s):
            pdf[c] = s.astype(object)
        elif pd.api.types.is_integer_dtype(s) or pd.api.types.is_float_dtype(s):
            pdf[c] = s.astype("float64").astype(object)
        elif pd.api.types.is_datetime64_any_dtype(s):
            pdf[c] = [None if pd.isna(x) else pd.Timestamp(x).to_pydatetime() for x in s]
        else:
            pdf[c] = [_date_as_datetime(x) for x in s]
    return pdf.where(pdf.notna(), None)


def _date_as_datetime(x):
    import datetime as dt

    if isinstance(x, dt.date) and not isinstance(x, dt.datetime):
        return dt.datetime(x.year, x.month, x.day)
    if isinstance(x, (int,)) and not isinstance(x, bool):
        return float(x)
    return x


def raw_taps(spark: SparkSession, source: str, rows: list[dict]) -> DataFrame:
    """Raw taps of one source in table layout from dicts with a ``pos`` key.

    Columns not given are filled with a constant; flags stay text.
    """
    columns = BUS_COLUMNS if source == "bus" else SHELTER_COLUMNS
    filler = {
        "armada_id_var": "A1",
        "terminal_name_var": "GATE 1",
        "balance_before_int": 50000,
        "balance_after_int": 46500,
        "transcode_txt": "TX",
        "p_latitude_flo": 4.8,
        "p_longitude_flo": 101.9,
        "free_service_boo": "False",
        "insert_on_dtm": "2025-07-01 00:00:00",
    }
    records = []
    for r in rows:
        rec = {c: r.get(c, filler.get(c)) for c in columns}
        rec["pos"] = r["pos"]
        records.append(rec)
    schema = ", ".join(
        f"{c} {'string' if c in ('gate_in_boo', 'free_service_boo', 'waktu_transaksi', 'insert_on_dtm') else TAP_TYPES[c].simpleString()}"
        for c in columns
    )
    df = spark.createDataFrame(records, schema + ", pos bigint")
    df = df.withColumn("waktu_transaksi", F.col("waktu_transaksi").cast("timestamp_ntz"))
    df = df.withColumn("insert_on_dtm", F.col("insert_on_dtm").cast("timestamp_ntz"))
    pos = F.struct(F.lit("f").alias("file"), F.lit(0).cast("bigint").alias("block"), F.col("pos").alias("row"))
    return df.withColumn("_pos", pos).drop("pos")
