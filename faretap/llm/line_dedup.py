"""Boilerplate lines: lines that many sites share.

A HyperLogLog sketch of the sites is kept per line and merged by aggregation.
Lines whose estimate is too near the threshold to decide get an exact count
of their sites.  A boilerplate line then goes from every document, however much
of its text such lines make up.  Only a text that as a whole stands on as many
sites stays: its lines are shared because the page is copied, and cutting them
would delete every copy instead of all but one.

Only DataFrame operations run here; the text itself moves once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretap.llm.tables import row_key, saved, text_or_empty
from faretap.sources.tables import read_table

MIN_SITES = 10
#: Bits of the sketch; its standard error is about 1.6 percent.
SKETCH_BITS = 12
#: Estimates within this share of the threshold are counted exactly.
DOUBT = 0.1


def shared_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The ``line`` keys that stand on at least ``min_sites`` distinct non-null sites."""
    spread = saved(
        lines.groupBy("line")
        .agg(F.count("*").alias("copies"), F.hll_sketch_agg("site", SKETCH_BITS).alias("sites"))
        .where(F.col("copies") >= min_sites)
        .select("line", F.hll_sketch_estimate("sites").alias("sites")),
        "line-spread",
    )
    sure = spread.where(F.col("sites") > min_sites * (1 + DOUBT)).select("line")
    near = spread.where(F.col("sites").between(min_sites * (1 - DOUBT), min_sites * (1 + DOUBT)))
    exact = lines.join(near, "line", "left_semi").distinct().groupBy("line").agg(F.count("site").alias("sites"))
    return saved(sure.union(exact.where(F.col("sites") >= min_sites).select("line")), "shared-lines")


def drop_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES, site: str = "source") -> DataFrame:
    """``docs`` with the lines that ``min_sites`` sites share taken out of ``text``, plus ``n_dropped_lines``.

    Lines are compared without blanks at their ends; blank lines are no
    boilerplate and stay, and so do texts that stand unchanged on
    ``min_sites`` sites.  Every row stays, repeated rows too, with all its
    columns; a null text stays null, and rows with a null site add no site.
    ``n_chars``, if there, follows the new text.
    """
    docs = docs.drop("n_dropped_lines")
    rows = docs.select(F.struct("*").alias("row"), row_key("doc_id", "text").alias("doc"), text_or_empty().alias("text"))
    places = rows.select("doc", F.col(f"row.{site}").cast("string").alias("site"), F.posexplode(F.split("text", "\n")).alias("place", "content"))
    places = places.where(F.btrim("content") != "")
    line = F.xxhash64(F.btrim("content")).alias("line")
    shared = shared_lines(places.select(line, "site"), min_sites)
    texts = rows.where(F.btrim("text") != "").select("doc", F.xxhash64("text").alias("line"), F.col(f"row.{site}").cast("string").alias("site"))
    copies = texts.join(shared_lines(texts.select("line", "site"), min_sites), "line", "left_semi").select("doc")
    dropped = (
        places.select("doc", "place", line).distinct()
        .join(shared, "line")
        .groupBy("doc")
        .agg(F.collect_list("place").alias("places"))
        .join(copies, "doc", "left_anti")
    )
    joined = rows.join(dropped, "doc", "left")
    partly = F.col("places").isNotNull()
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "places")
    joined = joined.withColumn("lines", F.when(partly, lines))
    text = F.when(partly, F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")).otherwise(F.col("row.text"))
    row = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        count = F.when(partly, F.length(text)).otherwise(F.col("row.n_chars"))
        row = row.withField("n_chars", count.cast(docs.schema["n_chars"].dataType))
    removed = F.when(partly, F.size("places")).otherwise(0)
    return joined.select(row.alias("row"), removed.alias("removed")).select("row.*", F.col("removed").alias("n_dropped_lines"))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that many sources share."""
    return drop_boilerplate(read_table(spark, tables_dir, "documents"))
