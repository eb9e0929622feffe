"""Laws that hold between jobs, and independence from partitioning and time zone."""

from pyspark.sql import functions as F

from faretap.plans import quality, reports, ridership
from faretap.plans.common import cleaned


def _totals(df):
    return sorted(
        tuple(r)
        for r in df.groupBy("tanggal", "gate_in_boo").agg(F.sum("jumlah_pelanggan"), F.sum("total_amount")).collect()
    )


def test_card_type_and_fare_totals_agree(spark, odd):
    assert _totals(reports.report_by_card_type(spark, odd)) == _totals(reports.report_by_fare(spark, odd))


def test_loaded_minus_duplicates_is_deduplicated(spark, odd):
    counts = {r.source: r for r in quality.duplicate_count(spark, odd).collect()}
    kept = {r.source: r["count"] for r in quality.dedup_keep_first(spark, odd).groupBy("source").count().collect()}
    for source, row in counts.items():
        assert row.loaded - row.duplicates == kept[source]


def test_rollup_level_zero_is_the_card_type_report(spark, odd):
    level0 = ridership.ridership_rollup(spark, odd).where("level = 0").drop("level")
    report = reports.report_by_card_type(spark, odd)
    assert level0.exceptAll(report).count() == 0 and report.exceptAll(level0).count() == 0


def test_independent_of_partitions_and_time_zone(spark, odd):
    base = sorted(tuple(r) for r in reports.build_reports(spark, odd).collect())
    old = (spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.session.timeZone"))
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        other = sorted(tuple(r) for r in reports.build_reports(spark, odd).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old[0])
        spark.conf.set("spark.sql.session.timeZone", old[1])
    assert base == other


def test_approx_unique_cards_within_bounds(spark, sf001):
    exact = {(r.tanggal, r.card_type): r.cards for r in ridership.daily_unique_cards(spark, sf001).collect()}
    approx = ridership.approx_daily_unique_cards(spark, sf001).collect()
    errors = [abs(r.cards_estimate - exact[(r.tanggal, r.card_type)]) / exact[(r.tanggal, r.card_type)] for r in approx]
    assert len(approx) == len(exact)
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_heavy_hitters_against_exact_counts(spark, sf001):
    taps = cleaned(spark, sf001).pooled(["card_number_var"]).where(F.col("card_number_var").isNotNull())
    counts = {r.card_number_var: r["count"] for r in taps.groupBy("card_number_var").count().collect()}
    n = sum(counts.values())
    got = {r.card_number_var: r.taps_estimate for r in ridership.heavy_hitter_cards(spark, sf001).collect()}
    assert {c for c, k in counts.items() if k > 0.001 * n} <= set(got)
    assert all(counts[c] > 0.0005 * n and abs(k - counts[c]) <= 0.0005 * n for c, k in got.items())


def test_approx_quantiles_within_rank_tolerance(spark, sf001):
    from faretap.plans import trips

    minutes = trips.card_trip_chains(spark, sf001).select("origin", "minutes").toPandas()
    got = trips.approx_trip_duration_quantiles(spark, sf001).toPandas().set_index("origin")
    for origin, values in minutes.groupby("origin")["minutes"]:
        ordered = sorted(values)
        n = len(ordered)
        tol = max(1, int(0.01 * n))
        assert got.loc[origin, "trips"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = -(-n * q // 1)
            ranks = [i + 1 for i, v in enumerate(ordered) if v == got.loc[origin, col]]
            assert any(abs(r - target) <= tol for r in ranks)
