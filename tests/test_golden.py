"""A hand-worked day of taps covering keep-first, status, defaults, null keys,
fan-out of repeated assignments and unknown routes."""

import datetime as dt

from pyspark.sql import functions as F

from faretap.operators.cleaning import clean_bus, clean_shelter
from faretap.operators.routes import attach_routes, load_assignments
from faretap.plans.common import Cleaned
from faretap.plans.reports import reports_of
from tests.helpers import raw_taps

D1, D2 = dt.date(2025, 7, 1), dt.date(2025, 7, 2)

BUS = [
    dict(pos=1, uuid="b1", waktu_transaksi="2025-07-01 06:00:00", no_body_var="BRT 15", card_number_var="1001", card_type_var="CityCard", fare_int=3500, gate_in_boo="True", status_var="S"),
    dict(pos=2, uuid="b1", waktu_transaksi="2025-07-01 06:01:00", no_body_var="BRT 15", card_number_var="1001", card_type_var="CityCard", fare_int=9999, gate_in_boo="True", status_var="S"),
    dict(pos=3, uuid="b2", waktu_transaksi="2025-07-01 07:00:00", no_body_var="BRT 15", card_number_var="1002", card_type_var="CityCard", fare_int=3500, gate_in_boo="True", status_var="F"),
    dict(pos=4, uuid="b2", waktu_transaksi="2025-07-01 07:01:00", no_body_var="BRT 15", card_number_var="1002", card_type_var="CityCard", fare_int=3500, gate_in_boo="True", status_var="S"),
    dict(pos=5, uuid="b3", waktu_transaksi="2025-07-01 23:59:59", no_body_var="brt_015A", card_number_var="1001", card_type_var="CityCard", fare_int=3500, gate_in_boo="", status_var="S"),
    dict(pos=6, uuid="b4", waktu_transaksi="2025-07-02 00:00:00", no_body_var="KLG4590", card_number_var=None, card_type_var=None, fare_int=2000, gate_in_boo="False", status_var="S"),
    dict(pos=7, uuid="b5", waktu_transaksi="2025-07-02 08:00:00", no_body_var="KLG4591", card_number_var="1003", card_type_var="BankTap", fare_int=None, gate_in_boo="True", status_var="S"),
    dict(pos=8, uuid="b6", waktu_transaksi=None, no_body_var="BRT 15", card_number_var="1004", card_type_var="CityCard", fare_int=3500, gate_in_boo="True", status_var="S"),
    dict(pos=9, uuid=None, waktu_transaksi="2025-07-02 09:00:00", no_body_var=None, card_number_var="1005", card_type_var="BankTap", fare_int=3500, gate_in_boo="True", status_var="S"),
    dict(pos=10, uuid=None, waktu_transaksi="2025-07-02 09:05:00", no_body_var="BRT 15", card_number_var="1006", card_type_var="BankTap", fare_int=3500, gate_in_boo="True", status_var="S"),
    dict(pos=11, uuid="b7", waktu_transaksi="2025-07-01 10:00:00", no_body_var="LGS_251A", card_number_var="1007", card_type_var="BankTap", fare_int=3500, gate_in_boo="True", status_var="S"),
    dict(pos=12, uuid="b8", waktu_transaksi="2025-07-01 11:00:00", no_body_var="BRT 15", card_number_var="1008", card_type_var="CityCard", fare_int=3500, gate_in_boo="True", status_var="s"),
]
SHELTER = [
    dict(pos=1, uuid="b1", waktu_transaksi="2025-07-01 06:30:00", shelter_name_var="North", card_number_var="2001", card_type_var="CityCard", fare_int=3500, gate_in_boo="True", status_var="S"),
    dict(pos=2, uuid="h1", waktu_transaksi="2025-07-01 07:30:00", shelter_name_var=None, card_number_var="2001", card_type_var="CityCard", fare_int=0, gate_in_boo="False", status_var="S"),
    dict(pos=3, uuid="h1", waktu_transaksi="2025-07-01 07:31:00", shelter_name_var="South", card_number_var="2001", card_type_var="CityCard", fare_int=3500, gate_in_boo="False", status_var="S"),
    dict(pos=4, uuid="h2", waktu_transaksi="2025-07-02 08:00:00", shelter_name_var="South", card_number_var="2002", card_type_var="BankTap", fare_int=3500, gate_in_boo="True", status_var=None),
]
ASSIGNMENTS = [("7/1/2025", "BRT15-B", "B21"), ("7/1/2025", "LGS251", "Z99"), ("7/2/2025", "KLG4590_A", "C12"), ("7/2/2025", "KLG4590-", "D11"), ("7/2/2025", None, "1")]
ROUTES = [("1", "Trunk"), ("B21", "Feeder B"), ("C12", "Feeder C"), ("D11", "Feeder D")]


def _reports(spark):
    c = Cleaned(
        bus=clean_bus(raw_taps(spark, "bus", BUS)),
        shelter=clean_shelter(raw_taps(spark, "shelter", SHELTER)),
        assignments=load_assignments(spark.createDataFrame(ASSIGNMENTS, "tanggal_realisasi string, bus_body_no string, rute_realisasi string")),
        routes=spark.createDataFrame(ROUTES, "route_code string, route_name string"),
        corridors=spark.createDataFrame([], "shelter_name_var string, corridor_code int, corridor_name string"),
    )
    return c, reports_of(c)


def _sorted(df, keys):
    return [tuple(r) for r in df.orderBy(*keys).collect()]


def test_card_type_report(spark):
    _, r = _reports(spark)
    assert _sorted(r["by_card_type"], ["tanggal", "card_type", "gate_in_boo"]) == [
        (D1, "BankTap", True, 1, 3500),
        (D1, "CityCard", False, 1, 0),
        (D1, "CityCard", True, 3, 10500),
        (D2, "BankTap", True, 2, 3500),
        (D2, "UNKNOWN", False, 0, 2000),
    ]


def test_route_report(spark):
    _, r = _reports(spark)
    assert _sorted(r["by_route"], ["tanggal", "route_code", "route_name", "gate_in_boo"]) == [
        (D1, "B21", "Feeder B", True, 2, 7000),
        (D2, "1", "Trunk", True, 1, 3500),
        (D2, "C12", "Feeder C", False, 0, 2000),
        (D2, "D11", "Feeder D", False, 0, 2000),
    ]


def test_fare_report(spark):
    _, r = _reports(spark)
    assert _sorted(r["by_tarif"], ["tanggal", "tarif", "gate_in_boo"]) == [
        (D1, 0, False, 1, 0),
        (D1, 3500, True, 4, 14000),
        (D2, 0, True, 1, 0),
        (D2, 2000, False, 0, 2000),
        (D2, 3500, True, 1, 3500),
    ]


def test_diagnostics(spark):
    from faretap.operators.dedup import duplicate_rows

    bus_raw, shelter_raw = raw_taps(spark, "bus", BUS), raw_taps(spark, "shelter", SHELTER)
    assert tuple(duplicate_rows(bus_raw).first()) == (12, 3)
    assert tuple(duplicate_rows(shelter_raw).first()) == (4, 1)
    c, _ = _reports(spark)
    assert c.bus.count() == 7 and c.shelter.count() == 2
    assert c.bus.where(F.col("uuid").isNull()).count() == 1


def test_tap_without_assignment_has_no_route(spark):
    c, _ = _reports(spark)
    routes = c.routes.union(spark.createDataFrame([(None, "Nameless")], "route_code string, route_name string"))
    rows = attach_routes(c.bus, c.assignments, routes).where("rute_realisasi is null").collect()
    assert rows and all(r["route_code"] is None and r["route_name"] is None for r in rows)
