"""Neighbouring taps, the load curve and revisions on small made-up inputs, against plain versions."""

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from faretap.operators.timeline import neighbour
from faretap.plans.load_curve import load_curve
from faretap.plans.movements import alighting_points
from faretap.plans.trips import card_trip_chains

DAY = dt.datetime(2026, 3, 1)


def test_neighbours_at_any_distance(spark):
    rng = random.Random(1)
    rows = [("hot", rng.randrange(0, 5000), f"u{i}") for i in range(400)] + [(f"c{i % 30}", rng.randrange(0, 10**6), f"u{i}") for i in range(120)]
    rows += [("hot", 17, None), ("hot", 17, "a"), ("hot", 17, "b")]
    df = spark.createDataFrame(rows, "card string, t long, id string")
    order = sorted(rows, key=lambda r: (r[0], r[1], r[2] is not None, r[2] or ""))
    # Only the busy card's time line is cut into slices, or none.
    for later, busy_rows in itertools.product((False, True), (100, 1000)):
        found = neighbour(df, ["card"], "t", ["id"], [], 100, later=later, first="start", busy_rows=busy_rows).collect()
        near = {(r.card, r.t, r.id): (r.near.t, r.near.id) if r.near else None for r in found}
        firsts = {r.card: (r.start.t, r.start.id) for r in found}
        assert len(found) == len(rows)
        for i, row in enumerate(order):
            j = i + 1 if later else i - 1
            other = order[j] if 0 <= j < len(order) and order[j][0] == row[0] else None
            assert near[row] == (other[1:] if other else None)
            assert firsts[row[0]] == next(r[1:] for r in order if r[0] == row[0])


def at(minutes):
    return DAY + dt.timedelta(minutes=minutes)


def test_load_curve_of_trips_that_touch_overlap_and_cross_midnight(spark):
    trips = [(0, 10), (10, 14), (12, 15), (15, 15), (23 * 60 + 50, 24 * 60 + 20), (24 * 60 + 5, 24 * 60 + 6), (40.5, 130)]
    rows = spark.createDataFrame([(at(a), at(b)) for a, b in trips], "entry_time timestamp_ntz, exit_time timestamp_ntz")
    curve = {r.slot_start: (r.peak_riders, r.mean_riders) for r in load_curve(rows).collect()}
    assert curve.pop(at(0)) == (2, 17 / 15)
    assert curve.pop(at(30)) == (1, 4.5 / 15)
    assert [curve.pop(at(m)) for m in (45, 60, 75, 90, 105)] == [(1, 1.0)] * 5
    assert curve.pop(at(120)) == (1, 10 / 15)
    assert curve == {at(23 * 60 + 45): (1, 10 / 15), at(24 * 60): (2, 16 / 15), at(24 * 60 + 15): (1, 5 / 15)}


def test_load_curve_laws(spark, odd):
    trips = card_trip_chains(spark, odd)
    curve = load_curve(trips)
    assert curve.where("mean_riders > peak_riders + 1e-9").isEmpty()
    spent, minutes = curve.agg(F.sum("mean_riders") * 15).first()[0], trips.agg(F.sum("minutes")).first()[0]
    assert abs(spent - minutes) < 1e-6 * minutes


def test_alighting_rules(spark):
    rows = [
        ("bus", "b1", "c", at(1), True, 4.6, 101.7), ("shelter", "s1", "c", at(1), True, 4.7, 101.8), ("bus", "b2", "c", at(9), True, None, 101.8),
        ("bus", "b3", "d", at(5), True, 4.6, 101.7), ("bus", "b4", "e", at(5), True, 4.6, 101.7), ("bus", "b5", "e", at(6), False, 0.0, 0.0),
        ("bus", "b6", "c", at(24 * 60), True, 4.6, 101.7), ("bus", "b7", None, at(5), True, 4.6, 101.7),
    ]
    schema = "source string, uuid string, card_number_var string, waktu_transaksi timestamp_ntz, gate_in_boo boolean, p_latitude_flo double, p_longitude_flo double"
    taps = spark.createDataFrame(rows, schema).withColumn("tanggal", F.to_date("waktu_transaksi"))
    found = {r.uuid: (r.rule, r.latitude, r.longitude) for r in alighting_points(taps).collect()}
    assert found == {
        "b1": ("next_tap", 4.7, 101.8), "b2": ("day_start", 4.6, 101.7), "b3": ("none", None, None), "b4": ("next_tap", None, None), "b6": ("none", None, None),
    }
