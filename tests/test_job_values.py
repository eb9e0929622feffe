"""Jobs run over stored tables of the hand-worked day, against rows worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from faretap.plans import network, quality, steps
from tests.helpers import raw_taps
from tests.test_golden import ASSIGNMENTS, BUS, D1, D2, ROUTES, SHELTER

#: What the day's taps need besides: positions in and out of the area, late loads, low balances.
BUS_EXTRA = {
    1: dict(p_latitude_flo=None),
    2: dict(p_latitude_flo=0.0, p_longitude_flo=0.0),
    3: dict(p_latitude_flo=101.9, p_longitude_flo=4.8, balance_before_int=3499),
    4: dict(p_latitude_flo=4.5, p_longitude_flo=101.6),
    5: dict(p_latitude_flo=5.2, p_longitude_flo=102.3, insert_on_dtm="2025-07-03 00:00:00"),
    6: dict(insert_on_dtm="2025-07-03 00:00:00"),
}
SHELTER_EXTRA = {1: dict(p_latitude_flo=None, p_longitude_flo=0.0)}
EXACT_BALANCE = dict(
    pos=5, uuid="h3", waktu_transaksi="2025-07-02 09:00:00", shelter_name_var="South", card_number_var="2003",
    card_type_var="BankTap", fare_int=3500, balance_before_int=3500, gate_in_boo="True", status_var="F",
)


@pytest.fixture(scope="module")
def day(spark, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("day"))
    taps = {
        "bus": [row | BUS_EXTRA.get(row["pos"], {}) for row in BUS],
        "shelter": [row | SHELTER_EXTRA.get(row["pos"], {}) for row in SHELTER] + [EXACT_BALANCE],
    }
    for source, rows in taps.items():
        stored = raw_taps(spark, source, rows).repartition(1).sortWithinPartitions("_pos").drop("_pos")
        stored.write.parquet(f"{root}/{source}_taps.parquet")
    lookups = {
        "bus_assignments": (ASSIGNMENTS, "tanggal_realisasi string, bus_body_no string, rute_realisasi string"),
        "routes": (ROUTES, "route_code string, route_name string"),
        "shelter_corridors": ([("North", 1, "Main")], "shelter_name_var string, corridor_code int, corridor_name string"),
    }
    for name, (rows, schema) in lookups.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=repr)


def _is(df, expected, *columns):
    assert _rows(df, *columns) == sorted(expected, key=repr)


def test_null_profile(spark, day):
    bus = ["uuid", "waktu_transaksi", "no_body_var", "no_body_var_original", "card_number_var", "card_type_var", "fare_int", "p_latitude_flo"]
    shelter = ["shelter_name_var", "status_var", "p_latitude_flo"]
    _is(quality.null_profile(spark, day), [("bus", c, 1) for c in bus] + [("shelter", c, 1) for c in shelter])


def test_stage_row_counts(spark, day):
    _is(
        quality.stage_row_counts(spark, day),
        [
            ("bus", "loaded", 12), ("bus", "deduplicated", 9), ("bus", "successful", 7),
            ("shelter", "loaded", 5), ("shelter", "deduplicated", 4), ("shelter", "successful", 2),
            ("bus_assignments", "loaded", 5), ("routes", "loaded", 4), ("shelter_corridors", "loaded", 1),
            ("by_card_type", "output", 5), ("by_route", "output", 4), ("by_tarif", "output", 5),
        ],
    )


PAIRS = [("BRT 15", "BRT-015"), ("brt_015A", "BRT-015"), ("KLG4590", "KLG-4590"), ("KLG4591", "KLG-4591"), (None, None), ("LGS_251A", "LGS-251")]


def test_body_numbers_in_order_of_appearance(spark, day):
    pairs = quality.distinct_body_pairs(spark, day)
    _is(pairs, [(*p, at) for p, at in zip(PAIRS, [1, 5, 6, 7, 9, 11])])
    _is(quality.normalisation_sample(spark, day), [(i, *p) for i, p in enumerate(PAIRS, 1)])


def test_duplicate_uuid_conflicts(spark, day):
    _is(
        quality.duplicate_uuid_conflicts(spark, day),
        [("bus", "b1", 2, 2, "S", False), ("bus", "b2", 2, 2, "F", True), ("shelter", "h1", 2, 2, "S", False)],
    )


def test_data_quality_scorecard(spark, day):
    _is(
        quality.data_quality_scorecard(spark, day),
        [
            ("bus", D1, 7, 2, 3, 0, 1), ("bus", D2, 4, 1, 3, 1, 0), ("bus", None, 1, 0, 1, 0, 0),
            ("shelter", D1, 3, 1, 2, 0, 0), ("shelter", D2, 2, 0, 0, 0, 0),
        ],
    )


def test_failures(spark, day):
    _is(
        quality.failed_tap_rate_by_bus(spark, day),
        [("BRT-015", D1, 4, 2, 0.5), ("KLG-4590", D2, 1, 0, 0.0), ("KLG-4591", D2, 1, 0, 0.0), ("LGS-251", D1, 1, 0, 0.0)],
    )
    _is(quality.insufficient_balance_failures(spark, day), [(D1, "bus", 1, 1), (D2, "shelter", 1, 0)])


def test_gps_out_of_area_taps(spark, day):
    _is(
        quality.gps_out_of_area_taps(spark, day),
        [("bus", "missing", 1), ("bus", "zero", 1), ("bus", "outside", 1), ("shelter", "missing", 1)],
    )


def test_assignments(spark, day):
    _is(quality.assignment_conflicts(spark, day), [(D2, "KLG-4590", 2, ["C12", "D11"])])
    _is(
        steps.join_assignments(spark, day),
        [
            ("b1", "B21"), ("b3", "B21"), ("b4", "C12"), ("b4", "D11"), ("b5", None), ("b6", None),
            (None, "1"), ("b7", "Z99"),
        ],
        "uuid", "rute_realisasi",
    )


def test_fleet_daily_activity(spark, day):
    def at(d, *time):
        return dt.datetime.combine(d, dt.time(*time))

    _is(
        network.fleet_daily_activity(spark, day),
        [
            ("BRT-015", D1, 2, at(D1, 6), at(D1, 23, 59, 59), ["B21"]),
            ("LGS-251", D1, 1, at(D1, 10), at(D1, 10), []),
            ("KLG-4590", D2, 1, at(D2, 0), at(D2, 0), ["C12", "D11"]),
            ("KLG-4591", D2, 1, at(D2, 8), at(D2, 8), []),
        ],
    )


def test_daily_totals_reconciliation(spark, day):
    _is(
        network.daily_totals_reconciliation(spark, day),
        [
            (D1, True, 4, 4, 2, 14000, 14000, 7000), (D1, False, 1, 1, 0, 0, 0, 0),
            (D2, True, 2, 2, 1, 3500, 3500, 3500), (D2, False, 0, 0, 0, 2000, 2000, 4000),
        ],
    )


def test_union_taps(spark, day):
    _is(
        steps.union_taps(spark, day),
        [
            ("bus", D1, "CityCard", 3500, True), ("bus", D1, "CityCard", 3500, True), ("bus", D1, "BankTap", 3500, True),
            ("bus", D2, "UNKNOWN", 2000, False), ("bus", D2, "BankTap", 0, True), ("bus", D2, "BankTap", 3500, True),
            ("bus", None, "CityCard", 3500, True),
            ("shelter", D1, "CityCard", 3500, True), ("shelter", D1, "CityCard", 0, False),
        ],
        "source", "tanggal", "card_type_var", "fare_int", "gate_in_boo",
    )


def test_fill_defaults(spark, day):
    filled = steps.fill_defaults(spark, day)
    assert filled.count() == 13
    _is(
        filled.where(F.col("uuid").isin("b2", "b4", "b5", "b6", "h1")),
        [
            ("b2", "F", "CityCard", None, 3500, D1), ("b4", "S", "UNKNOWN", None, 2000, D2), ("b5", "S", "BankTap", None, 0, D2),
            ("b6", "S", "CityCard", None, 3500, None), ("h1", "S", "CityCard", "UNKNOWN", 0, D1),
        ],
        "uuid", "status_var", "card_type_var", "shelter_name_var", "fare_int", "tanggal",
    )


def test_sort_report(spark, day):
    ordered = [(r["tanggal"], r["card_type"], r["gate_in_boo"]) for r in steps.sort_report(spark, day).collect()]
    assert ordered == [
        (D1, "BankTap", True), (D1, "CityCard", False), (D1, "CityCard", True), (D2, "BankTap", True), (D2, "UNKNOWN", False),
    ]
