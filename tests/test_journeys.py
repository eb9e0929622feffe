"""Journeys, recovered routes and the complete trip matrix on small made-up inputs."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from faretap.operators.balancing import balance
from faretap.plans import journeys
from faretap.plans.journeys import journeys_of
from faretap.plans.od_matrix import estimated_trips
from faretap.plans.route_recovery import recovered_routes
from faretap.session import checkpoint_dir

DAY = dt.datetime(2026, 3, 1)
LEGS = (
    "card_number_var string, start timestamp_ntz, end timestamp_ntz, kind string, uuid string, fare bigint, "
    "from struct<latitude:double,longitude:double>, to struct<latitude:double,longitude:double>"
)


def plain_journeys(legs):
    """The journeys of all cards, one leg after the other."""
    found = {}
    for leg in sorted(legs, key=lambda r: (r[0], r[1], r[3], r[4] is not None, r[4] or "")):
        line = found.setdefault(leg[0], [])
        if not line or leg[1] - max(before[2] for before in line[-1]) > dt.timedelta(minutes=60):
            line.append([])
        line[-1].append(leg)
    return {
        (card, legs[0][1]): (max(r[2] for r in legs), sum(r[3] == "bus" for r in legs), sum(r[5] for r in legs), legs[0][6][0], legs[-1][7][0])
        for card, line in found.items() for legs in line
    }


def test_journeys_equal_a_plain_scan(spark):
    rng = random.Random(3)
    legs = []
    for i in range(700):
        start = DAY + dt.timedelta(minutes=rng.randrange(0, 20_000 if i % 3 else 3_000))
        trip = rng.random() < 0.5
        end = start + dt.timedelta(minutes=rng.choice([0, 1, 59, 60, 61, 120, 180])) if trip else start
        legs.append(("hot" if i % 3 else f"c{i % 7}", start, end, "trip" if trip else "bus", f"u{i}" if i else None, i, (float(i), 1.0), (-float(i), 1.0)))
    got = journeys_of(spark.createDataFrame(legs, LEGS)).collect()
    found = {(r.card_number_var, r.journey_start): (r.journey_end, r.bus_legs, r.fare, r.from_latitude, r.to_latitude) for r in got}
    assert len(got) == len(found)
    assert found == plain_journeys(legs)


def test_a_leg_sixty_minutes_after_the_latest_end_continues_the_journey(spark):
    at = lambda minutes, seconds=0: DAY + dt.timedelta(minutes=minutes, seconds=seconds)
    place = (None, None)
    legs = [
        ("a", at(0), at(170), "trip", "1", 5, place, place), ("a", at(10), at(10), "bus", "2", 0, place, place), ("a", at(230), at(230), "bus", "3", 7, place, place),
        ("a", at(290, 1), at(290, 1), "bus", "4", 1, place, place),
    ]
    got = journeys_of(spark.createDataFrame(legs, LEGS)).orderBy("journey_start").collect()
    assert [(r.journey_start, r.journey_end, r.bus_legs, r.shelter_trips, r.fare) for r in got] == [(at(0), at(230), 2, 1, 12), (at(290, 1), at(290, 1), 1, 0, 1)]


def test_routes_found_by_fleet_id(spark):
    day, other = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    taps = [
        ("1", day, "TRV-001", "F1"), ("2", day, "TRV-001", "F1"), ("3", day, "TRV-001", "F2"),
        # The same bus under another spelling, without a number, and without a fleet id.
        ("4", day, "X", "F1"), ("5", day, None, "F1"), ("6", other, "X", None), ("7", other, "TRV-001", "F1"),
        # Half of the taps are not enough.
        ("8", day, "HALF", "F3"), ("9", day, "HALF", "F4"), ("10", day, "Y", "F3"), ("11", day, "Z", None), ("12", None, "X", "F1"),
    ]
    assigned = [(day, "TRV-001", "B"), (day, "TRV-001", "A"), (day, "TRV-001", "unlisted"), (other, "TRV-001", None), (day, "HALF", "C"), (day, None, "unlisted")]
    found = recovered_routes(
        spark.createDataFrame(taps, "uuid string, tanggal date, no_body_var string, armada_id_var string"),
        spark.createDataFrame(assigned, "tanggal_realisasi date, bus_body_no string, rute_realisasi string"),
        spark.createDataFrame([("A",), ("B",), ("C",), ("B",), (None,)], "route_code string"),
    )
    assert {r.uuid: (r.fleet_id, r.found_routes) for r in found.collect()} == {
        "4": ("F1", ["A", "B"]), "5": ("F1", ["A", "B"]), "6": ("F1", []), "7": ("F1", []), "10": ("F3", []), "11": (None, []),
    }


def test_balanced_totals_equal_a_dense_version(spark):
    checkpoint_dir(spark)
    rng = np.random.default_rng(5)
    dense = rng.poisson(5, (9, 7)) * rng.integers(0, 9, (9, 7))
    rows, columns = rng.integers(50, 1000, 9).astype(float), rng.integers(50, 1000, 7).astype(float)
    columns *= rows.sum() / columns.sum()
    cells = [(i, j, int(n)) for (i, j), n in np.ndenumerate(dense) if n]
    down, across = balance(
        spark.createDataFrame(cells, "row int, column int, n long"),
        spark.createDataFrame(list(enumerate(rows.tolist())), "row int, total double"),
        spark.createDataFrame(list(enumerate(columns.tolist())), "column int, total double"),
        0.01,
    )
    a, b = (np.array([r.factor for r in side.orderBy(name).collect()]) for side, name in ((down, "row"), (across, "column")))
    full = (dense + 0.01) * a[:, None] * b
    assert np.allclose(full.sum(axis=1), rows, rtol=1e-6) and np.allclose(full.sum(axis=0), columns, rtol=1e-6)


def shelter_taps(spark, rows):
    taps = [(f"u{i}", card, DAY + dt.timedelta(minutes=minute), entry, name) for i, (card, minute, entry, name) in enumerate(rows)]
    return spark.createDataFrame(taps, "uuid string, card_number_var string, waktu_transaksi timestamp_ntz, gate_in_boo boolean, shelter_name_var string")


def test_trip_matrix_agrees_with_the_gates(spark):
    rows = [("a", 0, True, "North"), ("a", 9, False, " south "), ("b", 0, True, "NORTH "), ("b", 9, False, "South"), (None, 5, True, "UNKNOWN"), (None, 6, True, "south")]
    got = estimated_trips(shelter_taps(spark, rows)).collect()
    cells = {(r.origin, r.destination): (r.observed_trips, round(r.estimated_trips, 6)) for r in got}
    assert cells == {("north", "south"): (2, 2.0), ("unknown", "south"): (0, 1.0), ("south", "south"): (0, 1.0)}


def test_trip_matrix_without_exits_is_empty(spark):
    taps = shelter_taps(spark, [("a", 0, True, "North")])
    assert estimated_trips(taps).count() == 0
    assert estimated_trips(taps.where(F.lit(False))).count() == 0


def test_journeys_are_built_from_stored_legs(spark, odd):
    files = journeys.door_to_door_journeys(spark, odd).inputFiles()
    assert files and all("/journey-legs-" in f for f in files)
