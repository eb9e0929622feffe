"""Model jobs: held-out accuracy of the failure classifier and sanity laws of
the others."""

import datetime as dt
import math

from pyspark.sql import functions as F

from faretap.operators.routes import attach_routes
from faretap.plans import models
from faretap.plans.common import cleaned
from faretap.sources.tables import read_routes


def test_failure_classifier_beats_chance_on_the_held_out_week(spark, sf001):
    scored = models.tap_failure_classifier(spark, sf001)
    labels = models._labelled(spark, sf001).select("source", "uuid", "label", "tanggal")
    pdf = scored.join(labels, ["source", "uuid"]).toPandas()
    assert pdf.p_fail.between(0, 1).all()
    assert pdf.tanggal.min() > labels.agg(F.max("tanggal")).first()[0].replace(day=1)
    ranks = pdf.p_fail.rank()
    pos = pdf.label == 1
    n1, n0 = int(pos.sum()), int((~pos).sum())
    auc = (ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)
    assert auc >= 0.65


def test_forecast_covers_the_next_week(spark, odd):
    f = models.ridership_forecast(spark, odd).toPandas()
    assert (f.forecast_taps >= 0).all()
    assert (f.groupby("route_code").forecast_date.nunique() == 7).all()


def test_forecast_of_steady_routes_is_their_level_however_short_their_history(spark):
    last = dt.date(2025, 7, 20)
    rows = [("old", last - dt.timedelta(days=k), 10) for k in range(17)] + [("new", last - dt.timedelta(days=k), 6) for k in range(3)]
    rows.append(("weekly", last - dt.timedelta(days=7), 8))
    f = models.forecast_days(spark.createDataFrame(rows, "route_code string, tanggal date, taps long"), horizon=14).toPandas()
    assert f.groupby("route_code").size().eq(14).all()
    assert f[f.route_code == "old"].forecast_taps.round(9).eq(10).all()
    assert f[f.route_code == "new"].forecast_taps.round(9).eq(6).all()
    weekly = f[f.route_code == "weekly"].sort_values("forecast_date").forecast_taps.round(6).tolist()
    assert weekly == 2 * ([0.0] * 6 + [round(8 * 0.8 / 1.8, 6)])


def test_forecast_of_a_held_out_week_beats_repeating_the_last_day(spark, sf001):
    daily = models._routed_daily(spark, sf001).toPandas()
    end = daily.tanggal.max() - dt.timedelta(days=7)
    known = daily[daily.tanggal <= end]
    f = models.forecast_days(spark.createDataFrame(known)).toPandas()
    actual = daily.rename(columns={"tanggal": "forecast_date"})
    both = f.merge(actual, on=["route_code", "forecast_date"], how="left").fillna({"taps": 0})
    repeated = both.route_code.map(known[known.tanggal == end].set_index("route_code").taps).fillna(0)
    assert (both.forecast_taps - both.taps).abs().sum() < (repeated - both.taps).abs().sum()


def test_every_shelter_and_tap_is_in_the_result(spark, odd):
    c = cleaned(spark, odd)
    zones = models.shelter_location_clusters(spark, odd, k=4).toPandas()
    assert zones.zone.dropna().between(0, 3).all() and zones.shelter_name_var.is_unique
    assert zones.taps.sum() == c.shelter.count()
    scores = models.fare_anomaly_scores(spark, odd).select("score").toPandas()
    assert all(math.isfinite(x) and x >= 0 for x in scores.score)
    assert len(scores) == c.bus.count() + c.shelter.count()
    unmatched = attach_routes(c.bus, c.assignments, c.routes).where("rute_realisasi is null").count()
    assert models.route_inference_for_unmatched(spark, odd).count() == unmatched


def test_inferred_routes_of_hidden_bus_days_beat_the_most_common_route(spark, sf001):
    c = cleaned(spark, sf001)
    m = attach_routes(c.bus, c.assignments, c.routes).where("route_code is not null")
    hidden = F.pmod(F.xxhash64("no_body_var", "tanggal"), F.lit(5)) == 0
    served = m.where(hidden).groupBy("uuid").agg(F.collect_set("route_code").alias("served"))
    guessed = models.infer_routes(m.where(~hidden), m.where(hidden).dropDuplicates(["uuid"])).join(served, "uuid")
    common = m.where(~hidden).groupBy("route_code").count().orderBy(F.desc("count")).first()["route_code"]
    right = guessed.agg(
        F.avg(F.expr("coalesce(array_contains(served, inferred_route_code), false)").cast("int")),
        F.avg(F.array_contains("served", F.lit(common)).cast("int")),
    ).first()
    assert right[0] > right[1], right


def test_inferred_routes_are_known_routes(spark, odd):
    known = {r.route_code for r in read_routes(spark, odd).collect()}
    inferred = models.route_inference_for_unmatched(spark, odd).where(F.col("inferred_route_code").isNotNull())
    got = {r.inferred_route_code for r in inferred.select("inferred_route_code").distinct().collect()}
    assert got <= known


def test_the_failure_classifier_scores_stored_features(spark, odd):
    files = models.tap_failure_classifier(spark, odd, dt.date(2026, 3, 24)).inputFiles()
    assert files and all("/failure-features-" in f for f in files)


def test_fare_scores_compare_stored_taps(spark, odd):
    files = models.fare_anomaly_scores(spark, odd).inputFiles()
    assert files and all("/fare-taps-" in f for f in files)
