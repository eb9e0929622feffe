"""Learned and statistical models over taps, trained and applied on Spark.

* ``tap_failure_classifier``: gradient-boosted trees (Spark ML) predicting a
  failed tap from what the reader knows at tap time.
* ``ridership_forecast``: next-week daily taps per route from same-weekday
  averages of the recent weeks.
* ``shelter_location_clusters``: k-means (Spark ML) service zones from the
  robust centre of each shelter's reader positions.
* ``fare_anomaly_scores``: robust z-scores of fare, balance change and hour
  against the card's and the route's own history.
* ``route_inference_for_unmatched``: the most likely route of unmatched bus
  taps from where and when routed taps happen.

Training data are assembled with DataFrame aggregations and joins; the
models themselves are Spark ML estimators, so fitting is distributed too.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretap.functions import tap_date
from faretap.operators.cleaning import SUCCESS, type_taps
from faretap.operators.dedup import keep_first
from faretap.operators.routes import attach_routes
from faretap.plans.common import cleaned
from faretap.plans.quality import SERVICE_AREA
from faretap.sources.staging import written_once
from faretap.sources.tables import read_taps


def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    frames = []
    for source in ("bus", "shelter"):
        first = keep_first(type_taps(read_taps(spark, tables_dir, source)))
        frames.append(first.withColumn("source", F.lit(source)))
    both = frames[0].unionByName(frames[1], allowMissingColumns=True)
    both = both.where(F.col("status_var").isin(SUCCESS, "F") & F.col("waktu_transaksi").isNotNull())
    return both.withColumn("label", (F.col("status_var") == "F").cast("double")).withColumn(
        "tanggal", tap_date("waktu_transaksi")
    )


def tap_features(df: DataFrame) -> DataFrame:
    """Numeric features known when a card is tapped (no status, balance after
    or load time)."""
    before, fare = F.col("balance_before_int"), F.col("fare_int")
    return df.select(
        "*",
        F.coalesce(before, F.lit(0)).cast("double").alias("f_before"),
        F.coalesce(fare, F.lit(0)).cast("double").alias("f_fare"),
        F.coalesce((before - fare).cast("double"), F.lit(0.0)).alias("f_margin"),
        F.coalesce((before < fare).cast("double"), F.lit(0.0)).alias("f_short"),
        before.isNull().cast("double").alias("f_no_before"),
        fare.isNull().cast("double").alias("f_no_fare"),
        F.col("card_number_var").isNull().cast("double").alias("f_no_card"),
        (F.col("p_latitude_flo").isNull() | F.col("p_longitude_flo").isNull()).cast("double").alias("f_no_gps"),
        F.hour("waktu_transaksi").cast("double").alias("f_hour"),
        F.dayofweek("waktu_transaksi").cast("double").alias("f_dow"),
        F.col("gate_in_boo").cast("double").alias("f_gate"),
        F.col("free_service_boo").cast("double").alias("f_free"),
        (F.col("source") == "bus").cast("double").alias("f_bus"),
        F.coalesce(F.lower(F.trim("card_type_var")), F.lit("unknown")).alias("f_card_type"),
    )


NUMERIC_FEATURES = [
    "f_before", "f_fare", "f_margin", "f_short", "f_no_before", "f_no_fare", "f_no_card",
    "f_no_gps", "f_hour", "f_dow", "f_gate", "f_free", "f_bus",
]


#: Last day of the taps that the failure classifier learns from.
TRAINED_UNTIL = dt.date(2026, 3, 24)


def tap_failure_classifier(spark: SparkSession, tables_dir: str, trained_until: dt.date = TRAINED_UNTIL) -> DataFrame:
    """Train on taps up to ``trained_until`` and score those of later days."""
    features = tap_features(_labelled(spark, tables_dir)).select("source", "uuid", "tanggal", "label", *NUMERIC_FEATURES, "f_card_type")
    # Fitting passes over the taps many times.
    data = written_once(features, "failure-features")
    train = data.where(F.col("tanggal") <= F.lit(trained_until))
    score = data.where(F.col("tanggal") > F.lit(trained_until))
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="f_card_type", outputCol="f_card_idx", handleInvalid="keep"),
            OneHotEncoder(inputCols=["f_card_idx"], outputCols=["f_card_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=NUMERIC_FEATURES + ["f_card_vec"], outputCol="features"),
            GBTClassifier(labelCol="label", featuresCol="features", maxIter=20, maxDepth=4, seed=7),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(score)
    return scored.select("source", "uuid", vector_to_array("probability")[1].alias("p_fail"))


def _routed_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    routed = cleaned(spark, tables_dir).routed()
    return routed.groupBy("route_code", "tanggal").agg(F.count(F.lit(1)).alias("taps"))


#: Weight of a week in the forecast, relative to the week after it.
WEEKLY_DECAY = 0.8


def forecast_days(daily: DataFrame, horizon: int = 7, decay: float = WEEKLY_DECAY) -> DataFrame:
    """Taps per route for the ``horizon`` days after the last day of ``daily``
    (route_code, tanggal, taps).

    Each is the mean of the same weekday in all weeks since the route's first
    day, recent weeks weighing more; days without taps count as zero.
    ``basis_weeks`` says how many weeks that was.  A route younger than the
    weekday's last occurrence gets the mean of its days, with basis 0.
    """
    last = F.lit(daily.agg(F.max("tanggal")).first()[0]).cast("date")
    age = F.datediff(last, "tanggal")
    by_weekday = daily.groupBy("route_code", (7 - age % 7).alias("ahead")).agg(
        F.sum(F.col("taps") * F.pow(F.lit(decay), F.floor(age / 7))).alias("weighted")
    )
    routes = daily.groupBy("route_code").agg(F.max(age).alias("oldest"), F.sum("taps").alias("total"))
    targets = routes.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    targets = targets.withColumn("ahead", (F.col("step") - 1) % 7 + 1)
    weeks = F.floor((F.col("oldest") + F.col("ahead")) / 7).cast("int")
    weight = (1 - F.pow(F.lit(decay), weeks)) / (1 - decay)
    mean = F.when(weeks > 0, F.coalesce("weighted", F.lit(0.0)) / weight).otherwise(F.col("total") / (F.col("oldest") + 1))
    return targets.join(by_weekday, ["route_code", "ahead"], "left").select(
        "route_code",
        F.date_add(last, F.col("step")).alias("forecast_date"),
        mean.alias("forecast_taps"),
        weeks.alias("basis_weeks"),
    )


def ridership_forecast(spark: SparkSession, tables_dir: str, horizon: int = 7) -> DataFrame:
    """Daily routed taps per route for the days after the last day of the taps."""
    return forecast_days(_routed_daily(spark, tables_dir), horizon)


def _positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean shelter taps with usable positions; swapped pairs are put right."""
    a = SERVICE_AREA
    s = cleaned(spark, tables_dir).shelter
    lat, lon = F.col("p_latitude_flo"), F.col("p_longitude_flo")
    swapped = lat.between(a["lon_min"], a["lon_max"]) & lon.between(a["lat_min"], a["lat_max"])
    s = s.select(
        "shelter_name_var",
        F.when(swapped, lon).otherwise(lat).alias("lat"),
        F.when(swapped, lat).otherwise(lon).alias("lon"),
    )
    return s.where(F.col("lat").between(a["lat_min"], a["lat_max"]) & F.col("lon").between(a["lon_min"], a["lon_max"]))


def shelter_location_clusters(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """Service zones: k-means over each shelter's median reader position.

    ``taps`` counts a shelter's clean taps.  One without a usable position is
    listed with a null zone.
    """
    centres = _positions(spark, tables_dir).groupBy("shelter_name_var").agg(
        F.percentile_approx("lat", 0.5, 10000).alias("lat"),
        F.percentile_approx("lon", 0.5, 10000).alias("lon"),
    )
    features = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(centres)
    model = KMeans(k=k, seed=11, featuresCol="features", predictionCol="zone").fit(features)
    zoned = model.transform(features)
    shelters = cleaned(spark, tables_dir).shelter.groupBy("shelter_name_var").agg(F.count(F.lit(1)).alias("taps"))
    return shelters.join(zoned, "shelter_name_var", "left").select(
        "shelter_name_var", F.col("zone").cast("int").alias("zone"), "lat", "lon", "taps"
    )


# Smallest spread used for each robust z-score, in the feature's own unit, so
# that a card that always pays the same fare still scores a different fare.
SCALE_FLOOR = {"fare": 100.0, "change": 100.0, "hour": 1.0}


def _robust_z(x: str, median: str, mad: str, floor: float):
    scale = F.greatest(F.lit(1.4826) * F.col(mad), F.lit(floor))
    return (F.col(x) - F.col(median)) / scale


def fare_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clean tap: robust z-scores of fare, balance change and hour against
    the card's own taps, and of fare against the tap's route (bus) or shelter;
    ``score`` is the largest absolute z.  A tap without a card has only the
    route's z-score, and one without a time has none for the hour."""
    from faretap.plans.network import bus_day_routes

    c = cleaned(spark, tables_dir)
    keys = bus_day_routes(c)
    bus = c.bus.join(
        keys,
        F.col("tanggal").eqNullSafe(F.col("tanggal_realisasi")) & F.col("no_body_var").eqNullSafe(F.col("bus_body_no")),
        "left",
    ).withColumn("route_key", F.coalesce(F.array_min("_codes"), F.lit("unrouted")))
    bus = bus.select(
        F.lit("bus").alias("source"), "uuid", "card_number_var", "route_key", "fare_int",
        "balance_before_int", "balance_after_int", "waktu_transaksi",
    )
    shelter = c.shelter.select(
        F.lit("shelter").alias("source"), "uuid", "card_number_var", F.col("shelter_name_var").alias("route_key"),
        "fare_int", "balance_before_int", "balance_after_int", "waktu_transaksi",
    )
    taps = bus.unionByName(shelter)
    taps = taps.withColumn("change", (F.col("balance_before_int") - F.col("balance_after_int")).cast("double"))
    taps = taps.withColumn("hour", F.hour("waktu_transaksi").cast("double")).withColumn("fare", F.col("fare_int").cast("double"))
    taps = written_once(taps.select("source", "uuid", "card_number_var", "route_key", "fare", "change", "hour"), "fare-taps")
    med = lambda col: F.percentile_approx(col, 0.5, 1000)
    route = taps.groupBy("source", "route_key").agg(med("fare").alias("r_fare"))
    cardless = taps.where(F.col("card_number_var").isNull())
    carded = taps.where(F.col("card_number_var").isNotNull())
    card = carded.groupBy("card_number_var").agg(
        med("fare").alias("c_fare"), med("change").alias("c_change"), med("hour").alias("c_hour")
    )
    # All figures of a card in one row, so that the taps meet them in one join.
    card = carded.join(card, "card_number_var").groupBy("card_number_var", "c_fare", "c_change", "c_hour").agg(
        med(F.abs(F.col("fare") - F.col("c_fare"))).alias("m_fare"),
        med(F.abs(F.col("change") - F.col("c_change"))).alias("m_change"),
        med(F.abs(F.col("hour") - F.col("c_hour"))).alias("m_hour"),
    )
    # Routes and shelters are few, however many taps they have.
    route = taps.join(F.broadcast(route), ["source", "route_key"]).groupBy("source", "route_key", "r_fare").agg(
        med(F.abs(F.col("fare") - F.col("r_fare"))).alias("m_rfare")
    )
    taps = carded.join(card, "card_number_var").unionByName(cardless, allowMissingColumns=True)
    taps = taps.join(F.broadcast(route), ["source", "route_key"])
    out = taps.select(
        "source", "uuid", "card_number_var", "route_key",
        _robust_z("fare", "c_fare", "m_fare", SCALE_FLOOR["fare"]).alias("fare_z"),
        _robust_z("change", "c_change", "m_change", SCALE_FLOOR["change"]).alias("change_z"),
        _robust_z("hour", "c_hour", "m_hour", SCALE_FLOOR["hour"]).alias("hour_z"),
        _robust_z("fare", "r_fare", "m_rfare", SCALE_FLOOR["fare"]).alias("route_fare_z"),
    )
    return out.withColumn(
        "score",
        F.greatest(
            F.abs(F.coalesce("fare_z", F.lit(0.0))), F.abs(F.coalesce("change_z", F.lit(0.0))),
            F.abs(F.coalesce("hour_z", F.lit(0.0))), F.abs(F.coalesce("route_fare_z", F.lit(0.0))),
        ),
    )


def infer_routes(routed: DataFrame, taps: DataFrame, cell_degrees: float = 0.01) -> DataFrame:
    """The likeliest route of each of ``taps``, learned from the taps of known route.

    The route that most taps have in the same position cell and hour, else in
    the cell at any hour, else on the same bus; ``confidence`` is its share
    there and ``basis`` says which of them decided.  All are null where none
    of them knows a route.
    """
    lat, lon = F.col("p_latitude_flo"), F.col("p_longitude_flo")
    cell = F.concat_ws(":", F.floor(lat / cell_degrees).cast("bigint"), F.floor(lon / cell_degrees).cast("bigint"))
    known = routed.select("no_body_var", "route_code", F.when(lat.isNotNull() & lon.isNotNull(), cell).alias("cell"), F.hour("waktu_transaksi").alias("hour"))
    # Taps without a position meet no cell; their keys differ so that they spread over tasks.
    nowhere = F.concat(F.lit("none:"), F.pmod(F.xxhash64("uuid"), F.lit(1000)))
    found = taps.select(
        "uuid", "tanggal", "no_body_var",
        F.when(lat.isNotNull() & lon.isNotNull(), cell).otherwise(nowhere).alias("cell"),
        F.hour("waktu_transaksi").alias("hour"),
    )
    levels = {"cell_hour": ["cell", "hour"], "cell": ["cell"], "bus": ["no_body_var"]}
    for level, keys in levels.items():
        support = known.dropna(subset=keys).groupBy(*keys, "route_code").agg(F.count(F.lit(1)).alias("support"))
        best = support.groupBy(*keys).agg(
            F.max(F.struct("support", "route_code")).alias("top"), F.sum("support").alias("total")
        )
        guess = F.struct(
            F.col("top.route_code").alias("route_code"), F.col("top.support").alias("support"),
            (F.col("top.support") / F.col("total")).alias("confidence"), F.lit(level).alias("basis"),
        )
        found = found.join(best.select(*keys, guess.alias(f"by_{level}")), keys, "left")
    return found.withColumn("guess", F.coalesce(*[f"by_{level}" for level in levels])).select(
        "uuid", "tanggal", "no_body_var", F.col("guess.route_code").alias("inferred_route_code"),
        "guess.support", "guess.confidence", "guess.basis",
    )


def route_inference_for_unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The likeliest route of every clean bus tap without an assignment."""
    c = cleaned(spark, tables_dir)
    m = attach_routes(c.bus, c.assignments, c.routes)
    return infer_routes(m.where("route_code is not null"), m.where("rute_realisasi is null"))
