"""Physical plan checks: no Python in the hot path, pruning and pushdown,
bounded dedup shuffles."""

from faretap.plans import reports
from faretap.sources.tables import read_taps, with_table_position


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_run_without_python_udfs(spark, sf0001):
    plan = _plan(reports.build_reports(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_dedup_limits_before_the_shuffle(spark, sf0001):
    plan = _plan(reports.report_by_card_type(spark, sf0001))
    assert "WindowGroupLimit" in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    df = reports.report_by_card_type(spark, sf0001)
    plan = _plan(df)
    assert "ReadSchema" in plan
    assert "balance_after_int" not in plan and "transcode_txt" not in plan and "p_latitude_flo" not in plan


def test_card_time_lines_are_split_by_time_bucket(spark, sf0001):
    """A hot card must not land in one task: every per-card window is also
    partitioned by a time bucket, and only bucket-level rows are scanned per card."""
    from faretap.plans import trips

    for job in (trips.card_sessions, trips.card_trip_chains, trips.bus_to_shelter_transfers):
        plan = _plan(job(spark, sf0001))
        windows = [line for line in plan.splitlines() if "windowspecdefinition(card_number_var" in line]
        assert windows
        for line in windows:
            assert "_bucket" in line.split("windowspecdefinition(")[1].split(",")[1]


def test_table_positions_do_not_shuffle_the_rows(spark, odd):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = with_table_position(read_taps(spark, odd, "bus"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
