"""Loading taps and assignments delivery by delivery.

Each delivery leaves three small tables behind, from which later runs work
without reading the delivery again:

* ``copies``: the delivery's first copy of each tap id, with the few columns
  that the reports need;
* ``sums``: taps and fares per day, bus, card type, fare and direction, over
  the copies that count, which are those of ids not seen in earlier deliveries;
* ``assignments``: the assignment rows, with their day and normalised body number.

A run works out the reports anew for the days its delivery touches, from the
stored sums and assignments of those days.  So an assignment that comes after its taps
reaches them, and so does a second one for the same bus and day.

A delivery can be withdrawn.  Its rows then no longer count, and each id that
it brought first counts by its next copy, which the later delivery's ``copies`` hold.

Everything a run adds is written to a folder of its own and becomes part of
the store by one rename.  Days whose reports were not published before a run
stopped are published by the next run, whatever it does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faretap.functions import tap_date
from faretap.operators.cleaning import BUS_DEFAULTS, SUCCESS, deduplicated_bus, deduplicated_shelter
from faretap.operators.dedup import compact_id
from faretap.operators.routes import load_assignments
from faretap.plans.job import REPORT_COLUMNS, TABLE_NAMES
from faretap.plans.reports import CUBE_KEYS, reports_of_cubes, stack_reports
from faretap.sinks.stored_tables import publish, read_stored, stored_exists
from faretap.sources.staging import written_once

COPIES = (
    "number long, source string, uuid string, tanggal date, card_type_var string, fare_int long, gate_in_boo boolean, "
    "no_body_var string, with_card boolean, successful boolean"
)
SUMS = (
    "number long, source string, tanggal date, card_type_var string, fare_int long, gate_in_boo boolean, "
    "no_body_var string, n long, amount long"
)
ASSIGNMENTS = "number long, tanggal_realisasi date, bus_body_no string, rute_realisasi string"
REPORTED = "_reported"


class ReportStore:
    """The stored tables below ``path``: deliveries, withdrawals and the three reports."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._place(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _entries(self, kind: str) -> list[int]:
        folder = self._place(f"{self.path}/{kind}")
        names = [s.getPath().getName() for s in self._fs.listStatus(folder)] if self._fs.exists(folder) else []
        return sorted(int(n) for n in names if n.isdigit())

    def deliveries(self) -> list[int]:
        """Numbers of all deliveries ever loaded."""
        return self._entries("deliveries")

    def active(self) -> list[int]:
        """Numbers of the deliveries that count."""
        return sorted(set(self.deliveries()) - set(self._entries("withdrawals")))

    def _read(self, name: str, schema: str, numbers: list[int], kind: str = "deliveries") -> DataFrame:
        paths = [f"{self.path}/{kind}/{n}/{name}" for n in numbers]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def copies(self, numbers: list[int]) -> DataFrame:
        return self._read("copies", COPIES, numbers)

    def sums(self) -> DataFrame:
        """Sums of all copies that count now, with the number of the delivery that brought them."""
        taken_up = self._read("sums", SUMS, self._entries("withdrawals"), "withdrawals")
        return self._read("sums", SUMS, self.active()).union(taken_up.where(F.col("number").isin(self.active())))

    def assignments(self) -> DataFrame:
        return self._read("assignments", ASSIGNMENTS, self.active())

    def pending(self) -> str:
        """A new folder for the tables of an entry that is not yet part of the store."""
        return f"{self.path}/pending/{self.spark.sparkContext._jvm.java.util.UUID.randomUUID()}"

    def add(self, kind: str, number: int, pending: str) -> None:
        """Make the tables written below ``pending`` entry ``number`` in one step."""
        self._fs.mkdirs(self._place(f"{self.path}/{kind}"))
        entry = self._place(f"{self.path}/{kind}/{number}")
        if self._fs.exists(entry) or not self._fs.rename(self._place(pending), entry):
            raise OSError(f"another run added {kind} {number}; run again")

    def publish_open_days(self, routes: DataFrame) -> None:
        """Work out the reports of all days touched by entries that no run has reported yet."""
        unreported = [
            (kind, n) for kind in ("deliveries", "withdrawals") for n in self._entries(kind)
            if not self._fs.exists(self._place(f"{self.path}/{kind}/{n}/{REPORTED}"))
        ]
        if not unreported:
            return
        numbers = sorted({n for _, n in unreported})
        touched = self._read("sums", SUMS, numbers).select("tanggal").union(
            self._read("sums", SUMS, [n for kind, n in unreported if kind == "withdrawals"], "withdrawals").select("tanggal")
        ).union(self._read("assignments", ASSIGNMENTS, numbers).select("tanggal_realisasi"))
        # One value for each calendar day.
        days = [r["tanggal"] for r in touched.where("tanggal is not null").distinct().collect()]
        sums = self.sums().where(F.col("tanggal").isin(days))
        # Most sums are of one bus.  Two reports need no bus, and read these few rows instead.
        pooled = written_once(sums.groupBy(*CUBE_KEYS).agg(F.sum("n").alias("n"), F.sum("amount").alias("amount")), "day-totals")
        reports = reports_of_cubes(
            pooled, sums.where("source = 'bus'").select(*CUBE_KEYS, "n", "amount", "no_body_var"),
            self.assignments().where(F.col("tanggal_realisasi").isin(days)), routes,
        )
        for name, new in reports.items():
            table, rows = f"{self.path}/{TABLE_NAMES[name]}", new.select(REPORT_COLUMNS[name])
            if stored_exists(self.spark, table):
                rows = read_stored(self.spark, table).where(~F.col("tanggal").isin(days)).unionByName(rows)
            publish(self.spark, table, rows, keep="none")
        for kind, n in unreported:
            self._fs.create(self._place(f"{self.path}/{kind}/{n}/{REPORTED}")).close()

    def reports(self) -> DataFrame:
        """The three stored reports, stacked."""
        return stack_reports({name: read_stored(self.spark, f"{self.path}/{table}") for name, table in TABLE_NAMES.items()})


def _summed(copies: DataFrame) -> DataFrame:
    """``sums`` rows of copies that count."""
    keys = [field.split()[0] for field in SUMS.split(", ")][:-2]
    return copies.where(F.col("successful") & F.col("tanggal").isNotNull()).groupBy(*keys).agg(
        F.count_if("with_card").alias("n"), F.sum("fare_int").alias("amount")
    )


def _copies(first: DataFrame, source: str, number: int) -> DataFrame:
    body = F.col("no_body_var") if source == "bus" else F.lit(None).cast("string")
    return first.fillna(BUS_DEFAULTS).select(
        F.lit(number).cast("long").alias("number"), F.lit(source).alias("source"), "uuid", tap_date("waktu_transaksi").alias("tanggal"),
        "card_type_var", "fare_int", "gate_in_boo", body.alias("no_body_var"), F.col("card_number_var").isNotNull().alias("with_card"),
        F.coalesce(F.col("status_var") == SUCCESS, F.lit(False)).alias("successful"),
    )


def _same_tap(left: DataFrame, right: DataFrame, key: str = "uuid"):
    return (left["source"] == right["source"]) & left[key].eqNullSafe(right[key])


def load_delivery(
    store: ReportStore, number: int, bus: DataFrame, shelter: DataFrame, assignments: DataFrame, routes: DataFrame
) -> None:
    """Load delivery ``number`` of raw taps and assignments and bring the stored reports up to date.

    Deliveries are numbered as they come; one that was loaded before changes
    nothing.  A repeat of a tap id of an earlier delivery stays a repeat, even
    if the first copy was unsuccessful.
    """
    known = store.deliveries()
    if number not in known:
        if known and number < known[-1]:
            raise ValueError(f"delivery {number} comes after delivery {known[-1]}")
        pending = store.pending()
        first = _copies(deduplicated_bus(bus), "bus", number).union(_copies(deduplicated_shelter(shelter), "shelter", number))
        first.write.parquet(f"{pending}/copies")
        # Read back, so that the taps are not cleaned again to find repeats and once more to sum them.
        copies = store.spark.read.schema(COPIES).parquet(f"{pending}/copies").withColumn("id", compact_id())
        seen = store.copies(store.active()).select("source", compact_id().alias("id"))
        rows = load_assignments(assignments).select(F.lit(number).cast("long").alias("number"), "tanggal_realisasi", "bus_body_no", "rute_realisasi")
        # The seen ids grow with all history, the new ones do not: repeats are found on the stored side first.
        # They cross the network in their short form and are looked up among the new ones, without sorting all history.
        new = copies.select("source", "id").hint("shuffle_hash")
        repeats = seen.join(new, _same_tap(seen, new, "id"), "left_semi").distinct()
        counted = copies.join(repeats, _same_tap(copies, repeats, "id"), "left_anti")
        _summed(counted).write.parquet(f"{pending}/sums")
        rows.write.parquet(f"{pending}/assignments")
        store.add("deliveries", number, pending)
    store.publish_open_days(routes)


def withdraw_delivery(store: ReportStore, number: int, routes: DataFrame) -> None:
    """Take delivery ``number`` back and correct the stored reports.

    Tap ids whose first copy it brought count by their next copy, even if that
    one is unsuccessful.  Withdrawing a delivery again changes nothing.
    """
    active = store.active()
    if number in active:
        gone = store.copies([number]).select("source", "uuid")
        others = store.copies([n for n in active if n != number])
        held = others.join(gone, _same_tap(others, gone), "left_semi")
        order = F.row_number().over(Window.partitionBy("source", "uuid").orderBy("number"))
        following = held.withColumn("place", order).where((F.col("place") == 1) & (F.col("number") > number))
        pending = store.pending()
        _summed(following).write.parquet(f"{pending}/sums")
        store.add("withdrawals", number, pending)
    elif number not in store.deliveries():
        raise ValueError(f"delivery {number} was never loaded")
    store.publish_open_days(routes)
