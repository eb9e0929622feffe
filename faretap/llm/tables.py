"""Intermediate tables and row helpers shared by the text jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faretap.session import work_dir

BROADCAST_ROWS = 200_000


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps then start from stored rows, so a lost executor costs one
    read instead of the whole lineage.
    """
    path = f"{work_dir(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast a stored table of at most ``rows`` rows; leave a larger one to a shuffled join."""
    return F.broadcast(df) if df.count() <= rows else df


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def row_key(*names: str) -> Column:
    """A 64-bit key of a row from its columns; rows that repeat share it.

    Nulls are marked, so that (null, 'a') and ('a', null) differ.
    """
    return F.xxhash64(*[F.struct(F.col(n).isNull(), F.col(n)) for n in names])


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only.  Pure ASCII takes the fast built-in path."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, letters, letters.lower())
    )


def fold(name: str, parts: int) -> Column:
    """A fixed fold of a row, from the CRC of an id as text; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(name).cast("string"), F.lit("")).cast("binary")) % parts
