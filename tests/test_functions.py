import pytest
from pyspark.sql import functions as F

from faretap.functions import coerce_flag, normalise_body_number, parse_assignment_date, parse_tap_time

# Raw body numbers and their canonical forms.
BODY_CASES = [
    ("BRT 15", "BRT-015"),
    ("LGS_251A", "LGS-251"),
    ("KLG4590", "KLG-4590"),
    ("BRT53_A", "BRT-053"),
    (" marigold 7 ", "MAR-007"),
    ("b7", "B-007"),
    ("15brt", "BRT-015"),
    ("AB-CD 1-2", "AB-001"),
    ("BRT0015", "BRT-0015"),
    (" spare ", "SPARE"),
    ("42", "42"),
    ("  ", ""),
    (None, None),
    ("TRV 15", "TRV-015"),
    ("MKR4590", "MKR-4590"),
    ("15dws", "DWS-015"),
    ("SLN0015", "SLN-0015"),
    ("\tTRV 123 ", "TRV-123"),
    ("trv１２３", "TRV-１２３"),
]


def test_body_numbers(spark):
    df = spark.createDataFrame([(a,) for a, _ in BODY_CASES], "raw string")
    got = [r[0] for r in df.select(normalise_body_number("raw")).collect()]
    assert got == [b for _, b in BODY_CASES]


def test_body_numbers_idempotent_on_canonical(spark):
    df = spark.createDataFrame([(b,) for _, b in BODY_CASES if b and "-" in b], "x string")
    again = df.select("x", normalise_body_number("x").alias("y")).collect()
    assert all(r.x == r.y for r in again)


FLAG_CASES = [
    ("True", True), ("False", False), ("true", True), ("false", False), ("FALSE", False),
    ("1", True), ("0", False), ("0.0", False), ("-0", False), (" 0 ", False), (" false ", False),
    ("F", True), ("no", True), ("", True), (None, True), ("2", True), ("0d", True), ("1e-9", True),
    ("0e5", False),
]


def test_flags(spark):
    df = spark.createDataFrame([(a,) for a, _ in FLAG_CASES], "t string")
    got = [r[0] for r in df.select(coerce_flag("t")).collect()]
    assert got == [b for _, b in FLAG_CASES]


def test_strict_flags_reject_unknown_text(spark):
    df = spark.createDataFrame([("maybe",)], "t string")
    with pytest.raises(Exception):
        df.select(coerce_flag("t", strict=True)).collect()


def test_assignment_dates(spark):
    df = spark.createDataFrame([("3/7/2026",), ("12/31/2025",), (None,)], "d string")
    got = [r[0] for r in df.select(parse_assignment_date("d")).collect()]
    assert [str(x) for x in got] == ["2026-03-07", "2025-12-31", "None"]


def test_bad_assignment_date_fails(spark):
    df = spark.createDataFrame([("13/45/2026",)], "d string")
    with pytest.raises(Exception):
        df.select(parse_assignment_date("d")).collect()


def test_tap_times(spark):
    df = spark.createDataFrame([("2026-03-01 05:13:36.298",), ("2026-03-01T05:13:36",), (None,)], "t string")
    got = [r[0] for r in df.select(parse_tap_time("t")).collect()]
    assert str(got[0]) == "2026-03-01 05:13:36.298000" and str(got[1]) == "2026-03-01 05:13:36" and got[2] is None
    with pytest.raises(Exception):
        spark.createDataFrame([("garbage",)], "t string").select(parse_tap_time("t")).collect()
