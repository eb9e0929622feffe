"""Deliveries loaded and withdrawn one by one, against one run over all that count."""

import shutil

import pytest
from pyspark.sql import functions as F

from faretap.plans.common import Cleaned
from faretap.operators.cleaning import clean_bus, clean_shelter
from faretap.operators.routes import load_assignments
from faretap.plans import incremental
from faretap.plans.incremental import ReportStore, load_delivery, withdraw_delivery
from faretap.plans.reports import reports_of, stack_reports
from faretap.sources.tables import POS, parquet_position, read_routes, read_table, read_taps, with_table_position
from tests.helpers import same_rows

TABLES = ("bus", "shelter", "assignments")


@pytest.fixture(scope="module")
def numbered(spark, odd, tmp_path_factory):
    """The three arriving tables with their row positions."""
    base = tmp_path_factory.mktemp("numbered")
    assignments = read_table(spark, odd, "bus_assignments").withColumn(POS, parquet_position())
    tables = {"bus": read_taps(spark, odd, "bus"), "shelter": read_taps(spark, odd, "shelter"), "assignments": assignments}
    for name, table in tables.items():
        with_table_position(table).write.parquet(f"{base}/{name}")
    return {name: spark.read.parquet(f"{base}/{name}") for name in tables}


def delivery(numbered, number, parts):
    out = []
    for name in TABLES:
        table = numbered[name]
        place = F.floor((F.col("position") - 1) * parts / table.count())
        out.append(table.where(place == number - 1).drop("position"))
    return out


def expected(spark, odd, numbered, parts, numbers):
    """The reports of one run over the deliveries ``numbers``."""
    bus, shelter, assignments = (a for a in (delivery(numbered, numbers[0], parts)))
    for n in numbers[1:]:
        more = delivery(numbered, n, parts)
        bus, shelter, assignments = bus.union(more[0]), shelter.union(more[1]), assignments.union(more[2])
    c = Cleaned(clean_bus(bus), clean_shelter(shelter), load_assignments(assignments), read_routes(spark, odd), None)
    return stack_reports(reports_of(c)).toPandas()


def equal(store, wanted):
    ok, left, right = same_rows(store.reports(), wanted)
    assert ok, (left, right)


@pytest.mark.parametrize("parts", [1, 3])
def test_any_number_of_deliveries_gives_the_same_reports(spark, odd, numbered, tmp_path, parts):
    store, routes = ReportStore(spark, str(tmp_path)), read_routes(spark, odd)
    for n in range(1, parts + 1):
        taken = []
        for name, table in zip(TABLES, delivery(numbered, n, parts)):
            table.write.parquet(f"{tmp_path}/arrived/{n}/{name}")
            taken.append(spark.read.parquet(f"{tmp_path}/arrived/{n}/{name}"))
        load_delivery(store, n, *taken, routes)
        equal(store, expected(spark, odd, numbered, parts, range(1, n + 1)))
        # What was delivered is gone before the next run, which therefore cannot read it again.
        shutil.rmtree(f"{tmp_path}/arrived/{n}")
    load_delivery(store, 1, *delivery(numbered, 1, parts), routes)
    equal(store, expected(spark, odd, numbered, parts, range(1, parts + 1)))


def test_withdrawn_deliveries_never_came(spark, odd, numbered, tmp_path):
    store, routes = ReportStore(spark, str(tmp_path)), read_routes(spark, odd)
    for n in (1, 2, 3, 4):
        load_delivery(store, n, *delivery(numbered, n, 5), routes)
    withdraw_delivery(store, 2, routes)
    equal(store, expected(spark, odd, numbered, 5, [1, 3, 4]))
    withdraw_delivery(store, 1, routes)
    withdraw_delivery(store, 1, routes)
    load_delivery(store, 5, *delivery(numbered, 5, 5), routes)
    equal(store, expected(spark, odd, numbered, 5, [3, 4, 5]))


def test_a_run_that_stopped_before_it_published_is_completed(spark, odd, numbered, tmp_path, monkeypatch):
    store, routes = ReportStore(spark, str(tmp_path)), read_routes(spark, odd)
    with monkeypatch.context() as stopped:
        stopped.setattr(ReportStore, "publish_open_days", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            load_delivery(store, 1, *delivery(numbered, 1, 2), routes)
    load_delivery(store, 2, *delivery(numbered, 2, 2), routes)
    equal(store, expected(spark, odd, numbered, 2, [1, 2]))


def test_deliveries_out_of_turn_are_refused(spark, odd, numbered, tmp_path):
    store, routes = ReportStore(spark, str(tmp_path)), read_routes(spark, odd)
    load_delivery(store, 3, *delivery(numbered, 1, 2), routes)
    with pytest.raises(ValueError):
        load_delivery(store, 2, *delivery(numbered, 2, 2), routes)
    with pytest.raises(ValueError):
        withdraw_delivery(store, 7, routes)


def test_a_delivery_is_read_once(spark, odd, numbered, tmp_path):
    bus, shelter, assignments = delivery(numbered, 1, 1)
    read = spark.sparkContext.accumulator(0)

    def counted(uuid):
        read.add(1)
        return uuid

    load_delivery(ReportStore(spark, str(tmp_path)), 1, bus.withColumn("uuid", F.udf(counted)("uuid")), shelter, assignments, read_routes(spark, odd))
    assert read.value == bus.count()


def test_ids_of_earlier_deliveries_are_not_sorted_to_find_repeats(spark, odd, numbered, tmp_path, monkeypatch):
    plans, summed = [], incremental._summed

    def noted(copies):
        plans.append(copies._jdf.queryExecution().executedPlan().toString())
        return summed(copies)

    monkeypatch.setattr(incremental, "_summed", noted)
    store = ReportStore(spark, str(tmp_path / "store"))
    for number in (1, 2):
        load_delivery(store, number, *delivery(numbered, number, 2), read_routes(spark, odd))
    (repeats,) = [line for line in plans[1].splitlines() if "LeftSemi" in line]
    assert "ShuffledHashJoin" in repeats
