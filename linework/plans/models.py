"""Learned views of the readings: device profiles, type guesses, forecasts and anomaly scores.

All four start from per-device or per-type aggregates, which Spark builds with map-side
combined aggregations (sketch quantiles included), so a device sending a third of all lines is
one row here. Models come from Spark ML and train on those small tables; scoring joins them
back to the readings with a measured broadcast.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linework.operators.lookup import sized_broadcast
from linework.operators.records import current_types, reading_records
from linework.plans.devices import types_by_did
from linework.plans.readings import daily_sums_by_type
from linework.session import materialize

PROFILE_FEATURES = ["mean", "sd", "p10", "p50", "p90", "undated_share", "readings_per_day", "daily_mean_sd"]

# Scale of the median absolute deviation that matches the standard deviation of a normal law.
MAD_TO_SD = 1.4826

# Evenly spaced quantiles that stand for a device's values, and the place of the median among them.
QUANTILES = [(i + 0.5) / 101 for i in range(101)]
MIDDLE = 50

# Distances beyond the median by more than this many times the step from median to upper quartile are far:
# about 4.5 standard deviations for normally distributed levels.
FAR_WIDTHS = 8


def device_profiles(reading_lines: DataFrame) -> DataFrame:
    """One row per device id with valid readings: value level, spread, quantiles and activity."""
    readings = reading_records(reading_lines, keep=(), with_day=True).where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.1, 0.5, 0.9, 0.25, 0.75], 1000)
    overall = readings.groupBy("did").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("value").alias("mean"),
        F.coalesce(F.stddev_pop("value"), F.lit(0.0)).alias("sd"),
        q.alias("_q"),
        (F.count(F.when(F.col("date").isNull(), 1)) / F.count(F.lit(1))).alias("undated_share"),
    )
    daily = readings.where(F.col("day").isNotNull()).groupBy("did", "day").agg(
        F.avg("value").alias("day_mean"), F.count(F.lit(1)).alias("day_n")
    )
    activity = daily.groupBy("did").agg(
        F.avg("day_n").alias("readings_per_day"),
        F.coalesce(F.stddev_pop("day_mean"), F.lit(0.0)).alias("daily_mean_sd"),
    )
    return overall.join(activity, "did", "left").select(
        "did", "readings", "mean", "sd",
        F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"),
        F.col("_q")[3].alias("p25"), F.col("_q")[4].alias("p75"), "undated_share",
        F.coalesce("readings_per_day", F.lit(0.0)).alias("readings_per_day"),
        F.coalesce("daily_mean_sd", F.lit(0.0)).alias("daily_mean_sd"),
    )


def _typed_profiles(device_lines: DataFrame, reading_lines: DataFrame) -> DataFrame:
    types = current_types(device_lines).withColumnRenamed("id", "did")
    return materialize(device_profiles(reading_lines).join(sized_broadcast(types), "did", "left"))


def device_profile_clusters(device_lines: DataFrame, reading_lines: DataFrame, k: int | None = None,
                            seed: int = 7, rare_share: float = 0.05) -> DataFrame:
    """Cluster devices by the level of their readings, and flag likely mislabels and failing devices.

    Levels of different types differ by factors, so k-means runs on the logarithm of each device's median
    (linear near zero). ``k`` defaults to the number of registered types. Each device gets its cluster, the
    most common registered type there, its ``distance`` from the cluster's centre and its ``spread`` (the width
    of its middle half relative to its median). ``type_mismatch`` marks devices in a cluster with fewer than
    ``rare_share`` of their type's devices; ``far_from_cluster`` marks a distance or spread far beyond what is
    usual in the cluster.
    """
    level = F.asinh(F.col("p50") * 100)
    spread = (F.col("p75") - F.col("p25")) / F.greatest(F.abs("p50"), F.lit(0.01))
    profiles = _typed_profiles(device_lines, reading_lines).select(
        "did", "type", "readings", level.alias("level"), spread.alias("spread")
    )
    if k is None:
        k = max(2, profiles.where(F.col("type").isNotNull()).select("type").distinct().count())
    assembler = VectorAssembler(inputCols=["level"], outputCol="features")
    kmeans = KMeans(k=k, seed=seed, initSteps=10, maxIter=50, featuresCol="features", predictionCol="cluster")
    model = Pipeline(stages=[assembler, kmeans]).fit(profiles)
    centers = profiles.sparkSession.createDataFrame(
        [(i, float(c[0])) for i, c in enumerate(model.stages[-1].clusterCenters())], "cluster INT, center DOUBLE"
    )
    placed = model.transform(profiles).join(F.broadcast(centers), "cluster")
    scored = materialize(placed.withColumn("distance", F.abs(F.col("level") - F.col("center"))).drop("features"))
    counts = scored.where(F.col("type").isNotNull()).groupBy("cluster", "type").agg(F.count(F.lit(1)).alias("_n"))
    shares = counts.withColumn("_share", F.col("_n") / F.sum("_n").over(Window.partitionBy("type")))
    majority = (
        shares.withColumn("_r", F.row_number().over(Window.partitionBy("cluster").orderBy(F.desc("_n"), F.asc("type"))))
        .where(F.col("_r") == 1)
        .select("cluster", F.col("type").alias("cluster_type"))
    )

    def usual_limit(column: str) -> F.Column:
        middle, upper = (F.percentile_approx(column, p, 1000) for p in (0.5, 0.75))
        return middle + FAR_WIDTHS * (upper - middle)

    limits = scored.groupBy("cluster").agg(usual_limit("distance").alias("_far"), usual_limit("spread").alias("_wide"))
    return (
        scored.join(majority, "cluster", "left")
        .join(shares.select("cluster", "type", "_share"), ["cluster", "type"], "left")
        .join(limits, "cluster")
        .select(
            "did", "type", "cluster", "cluster_type", "distance", "spread",
            F.coalesce(F.col("_share") < rare_share, F.lit(False)).alias("type_mismatch"),
            ((F.col("distance") > F.col("_far")) | (F.col("spread") > F.col("_wide"))).alias("far_from_cluster"),
            "readings",
        )
    )


def _type_classifier(seed: int):
    assembler = VectorAssembler(inputCols=PROFILE_FEATURES, outputCol="features")
    indexer = StringIndexer(inputCol="type", outputCol="label", handleInvalid="skip")
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=60, maxDepth=8, seed=seed)
    return assembler, indexer, forest


def orphan_device_type_guess(device_lines: DataFrame, reading_lines: DataFrame, seed: int = 11) -> DataFrame:
    """Guess a type for every device id without a registry line, from its reading profile.

    A random forest learns type from the profiles of registered devices. Each unregistered id
    gets the most likely type and that type's probability.
    """
    profiles = _typed_profiles(device_lines, reading_lines)
    known = profiles.where(F.col("type").isNotNull())
    orphans = profiles.where(F.col("type").isNull()).drop("type")
    assembler, indexer, forest = _type_classifier(seed)
    fitted = Pipeline(stages=[assembler, indexer, forest]).fit(known)
    labels = fitted.stages[1].labels
    to_type = IndexToString(inputCol="prediction", outputCol="guessed_type", labels=labels)
    guessed = to_type.transform(fitted.stages[2].transform(assembler.transform(orphans)))
    return guessed.select(
        "did", "guessed_type", F.array_max(vector_to_array("probability")).alias("confidence"), "readings"
    )


def _held_out_guesses(device_lines: DataFrame, reading_lines: DataFrame, holdout: float, seed: int) -> DataFrame:
    """Registered devices held out of training (a fixed hash share), with their guessed type."""
    profiles = _typed_profiles(device_lines, reading_lines).where(F.col("type").isNotNull())
    bucket = F.pmod(F.xxhash64(F.lit(seed), "did"), F.lit(1000)) < F.lit(int(holdout * 1000))
    train, test = profiles.where(~bucket), profiles.where(bucket)
    assembler, indexer, forest = _type_classifier(seed)
    fitted = Pipeline(stages=[assembler, indexer, forest]).fit(train)
    labels = fitted.stages[1].labels
    to_type = IndexToString(inputCol="prediction", outputCol="guessed_type", labels=labels)
    return to_type.transform(fitted.stages[2].transform(assembler.transform(test)))


def type_guess_accuracy(device_lines: DataFrame, reading_lines: DataFrame, holdout: float = 0.25,
                        seed: int = 11) -> float:
    """Share of registered devices whose type is guessed right when held out of training."""
    scored = _held_out_guesses(device_lines, reading_lines, holdout, seed)
    row = scored.agg(F.avg((F.col("guessed_type") == F.col("type")).cast("double")).alias("acc")).first()
    return float(row["acc"] or 0.0)


def type_guess_holdout_accuracy(device_lines: DataFrame, reading_lines: DataFrame, holdout: float = 0.25,
                                seed: int = 11) -> DataFrame:
    """Per registered type: held-out devices, how many got their own type back, and that share.

    Tells which guesses of ``orphan_device_type_guess`` can be trusted: a type whose held-out
    devices are rarely recognised should not be assigned to unregistered devices blindly.
    """
    scored = _held_out_guesses(device_lines, reading_lines, holdout, seed)
    return scored.groupBy("type").agg(
        F.count(F.lit(1)).alias("held_out"),
        F.count(F.when(F.col("guessed_type") == F.col("type"), 1)).alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("held_out"))


def daily_avg_forecast_by_type(device_lines: DataFrame, reading_lines: DataFrame, horizon: int = 7,
                               window_days: int = 28) -> DataFrame:
    """Forecast each type's daily mean for the ``horizon`` days after the feed's last reading day.

    Per type, a least-squares line is fitted to the daily means of its own last ``window_days``
    days, so a type that has fallen silent is forecast too, and each weekday gets its mean residual
    over the same days. The forecast is the line's value plus the weekday's offset, with a band of
    two residual standard deviations.
    """
    daily = materialize(daily_sums_by_type(device_lines, reading_lines).select(
        "type", "day", (F.col("s") / F.col("n")).alias("y")
    ))
    last_day = daily.agg(F.max("day")).first()[0]
    if last_day is None:
        return daily.sparkSession.createDataFrame(
            [], "type STRING, day DATE, forecast DOUBLE, low DOUBLE, high DOUBLE, fitted_days BIGINT"
        )
    own_last = F.max("day").over(Window.partitionBy("type"))  # one row per type and day
    recent = daily.withColumn("own_last", own_last).where(F.col("day") > F.date_sub("own_last", window_days)).withColumn(
        "x", F.datediff("day", F.lit(last_day)).cast("double")
    )
    fit = recent.groupBy("type").agg(
        F.count(F.lit(1)).alias("fitted_days"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
        F.covar_pop("x", "y").alias("cxy"), F.var_pop("x").alias("vx"),
    ).withColumn("slope", F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx")).otherwise(F.lit(0.0))).withColumn(
        "intercept", F.col("my") - F.col("slope") * F.col("mx")
    )
    resid = recent.join(fit.select("type", "slope", "intercept"), "type").withColumn(
        "r", F.col("y") - (F.col("intercept") + F.col("slope") * F.col("x"))
    )
    weekday = resid.groupBy("type", F.dayofweek("day").alias("dow")).agg(F.avg("r").alias("offset"))
    spread = resid.groupBy("type").agg(F.coalesce(F.stddev_pop("r"), F.lit(0.0)).alias("rsd"))
    ahead = fit.select("type", "slope", "intercept", "fitted_days", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    ahead = ahead.withColumn("day", F.date_add(F.lit(last_day), F.col("h"))).withColumn("dow", F.dayofweek("day"))
    out = ahead.join(weekday, ["type", "dow"], "left").join(spread, "type").withColumn(
        "forecast", F.col("intercept") + F.col("slope") * F.col("h") + F.coalesce(F.col("offset"), F.lit(0.0))
    )
    return out.select(
        "type", "day", "forecast", (F.col("forecast") - 2 * F.col("rsd")).alias("low"),
        (F.col("forecast") + 2 * F.col("rsd")).alias("high"), "fitted_days",
    )


def reading_anomaly_model(device_lines: DataFrame, reading_lines: DataFrame, train_share: float = 0.8,
                          threshold: float = 4.0) -> DataFrame:
    """Score readings that landed after the training period against the normal range of their device.

    The first ``train_share`` of landing times trains the model: per device, the median of its valid values and
    their median absolute deviation (MAD), both from one quantile sketch. Later valid readings get ``score`` =
    |value - median| / (1.4826 * MAD) and ``anomalous`` when the score exceeds ``threshold``. A device unseen in
    training is held against the devices of its registered type (``learned_from`` = type instead of device); it
    gets no score if there are none.
    """
    landings = reading_lines.select("landed").distinct()
    cutoff = landings.agg(F.percentile_approx("landed", train_share, 10000)).first()[0]
    # As text: a plain Python time would be read in the session's time zone.
    cutoff = F.lit(None if cutoff is None else str(cutoff)).cast("timestamp_ntz")

    def valid(lines: DataFrame) -> DataFrame:
        return reading_records(lines, keep=("file", "line_no", "landed")).where(F.col("value").isNotNull())

    def median_deviation(values: F.Column, center: F.Column) -> F.Column:
        return F.sort_array(F.transform(values, lambda v: F.abs(v - center)))[MIDDLE]

    sketches = valid(reading_lines.where(F.col("landed") <= cutoff)).groupBy("did").agg(
        F.percentile_approx("value", QUANTILES, 1000).alias("q")
    )
    types = sized_broadcast(materialize(types_by_did(device_lines)))
    model = materialize(
        sketches.select("did", F.col("q")[MIDDLE].alias("median"), median_deviation(F.col("q"), F.col("q")[MIDDLE]).alias("mad"))
    )
    # A new device may sit at another level than its type's typical one, so both spreads count.
    typed = model.join(types, "did").groupBy("type").agg(
        F.percentile_approx("median", QUANTILES, 1000).alias("q"), F.percentile_approx("mad", 0.5, 1000).alias("own")
    )
    by_type = typed.select(
        "type", F.col("q")[MIDDLE].alias("type_median"),
        (F.col("own") + median_deviation(F.col("q"), F.col("q")[MIDDLE])).alias("type_mad"),
    )
    new = valid(reading_lines.where(F.col("landed") > cutoff))
    known = new.join(sized_broadcast(model), "did", "left").join(types, "did", "left").join(
        sized_broadcast(materialize(by_type)), "type", "left"
    )
    seen = F.col("median").isNotNull()
    # Devices whose training values hardly vary borrow a small spread of the others.
    least = model.where("mad > 0").agg(F.percentile_approx("mad", 0.1)).first()[0] or 0.0
    scale = F.lit(MAD_TO_SD) * F.greatest("mad", F.lit(least))
    distance = F.abs(F.col("value") - F.col("median"))
    score = F.when(scale > 0, distance / scale).when(distance == 0, F.lit(0.0)).otherwise(F.lit(float("inf")))
    scored = known.select(
        "file", "line_no", "landed", "did", "date", "value",
        F.when(seen, "device").when(F.col("type_median").isNotNull(), "type").alias("learned_from"),
        F.coalesce("median", "type_median").alias("median"),
        F.when(seen, F.col("mad")).otherwise(F.col("type_mad")).alias("mad"),
    ).withColumn("score", F.when(F.col("median").isNotNull(), score))
    return scored.withColumn("anomalous", F.coalesce(F.col("score") > threshold, F.lit(False)))
