"""Learned usage patterns: anomaly scores, peer groups and next-day forecasts.

All three learn from the noise-free summary history and stay on Spark: the
baselines are grouped aggregates, the peer groups a distributed k-means over
per-login usage profiles, and the forecast a seasonal average per database and
hour of day.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditflow.functions.grouping import fold_group, fold_sum
from auditflow.functions.names import day_of, fold, hour_start_of_day
from auditflow.functions.session import reliable_checkpoint
from auditflow.operators.noise import ADMIN_DATABASES, exclude_databases, exclude_noise_hosts
from auditflow.operators.rollup import summary_grain

# Share of a login's history below which an hour of day counts as unusual for it.
UNUSUAL_HOUR_SHARE = 0.01
# Peer groups formed by k-means, and dimensions in which databases and hosts point; at most 64.
PEER_GROUPS = 8
NAME_DIRECTIONS = 64
KMEANS_SEED = 7
# Days after which a day weighs half in the forecast, and weeks after which one of the same weekday does.
FORECAST_DAYS = 7
FORECAST_WEEKS = 4


def pending_login_hours(loaded: DataFrame, params: DataFrame) -> DataFrame:
    """Noise-free loaded trace rows counted per hour, folded login, database and host."""
    quiet = exclude_databases(exclude_noise_hosts(loaded, params), ADMIN_DATABASES)
    grain = summary_grain(quiet)
    return grain.select(
        "DateHour",
        fold("LoginName").alias("login_key"),
        "LoginName",
        fold("DatabaseName").alias("db_key"),
        fold("HostName").alias("host_key"),
    )


def access_anomaly_scores(legit: DataFrame, loaded: DataFrame, params: DataFrame) -> DataFrame:
    """Score each login's pending hourly activity against its history.

    Per login the history gives the mean and standard deviation of its hourly
    hits over active hours, its share of hits per hour of day, and the
    databases and hosts it used. Each pending login-hour gets ``z_score`` (hits
    against the mean), counts of databases and hosts never used before, and
    ``unusual_hour`` when the login rarely works at that hour. ``score`` adds
    them up: the positive part of the z-score, 2 per new database, 1 per new
    host and 1 for an unusual hour. A login without history scores as all new.
    """
    hist = legit.select(
        "DateHour", fold("LoginName").alias("login_key"), fold("DatabaseName").alias("db_key"),
        fold("HostName").alias("host_key"), "Hits",
    )
    per_hour = hist.groupBy("login_key", "DateHour").agg(F.sum("Hits").alias("h"))
    baseline = per_hour.groupBy("login_key").agg(
        F.avg("h").alias("mean_hits"), F.stddev_pop("h").alias("std_hits"), F.sum("h").alias("total_hits")
    )
    by_hour = per_hour.groupBy("login_key", F.hour("DateHour").alias("hour")).agg(F.sum("h").alias("hour_hits"))
    known_dbs = hist.select("login_key", "db_key").distinct()
    known_hosts = hist.select("login_key", "host_key").distinct()

    pending = pending_login_hours(loaded, params)
    new_dbs = (
        pending.select("login_key", "DateHour", "db_key").distinct()
        .join(known_dbs, ["login_key", "db_key"], "left_anti")
        .groupBy("login_key", "DateHour").agg(F.count(F.lit(1)).alias("new_databases"))
    )
    new_hosts = (
        pending.select("login_key", "DateHour", "host_key").distinct()
        .join(known_hosts, ["login_key", "host_key"], "left_anti")
        .groupBy("login_key", "DateHour").agg(F.count(F.lit(1)).alias("new_hosts"))
    )
    hours = pending.groupBy("login_key", "DateHour").agg(
        F.min("LoginName").alias("LoginName"), F.count(F.lit(1)).cast("long").alias("hits")
    )
    joined = (
        hours.withColumn("hour", F.hour("DateHour"))
        .join(baseline, "login_key", "left")
        .join(by_hour, ["login_key", "hour"], "left")
        .join(new_dbs, ["login_key", "DateHour"], "left")
        .join(new_hosts, ["login_key", "DateHour"], "left")
    )
    std = F.when(F.col("std_hits") > 0, F.col("std_hits")).otherwise(F.lit(1.0))
    z = F.when(F.col("mean_hits").isNotNull(), (F.col("hits") - F.col("mean_hits")) / std)
    share = F.coalesce(F.col("hour_hits"), F.lit(0)) / F.col("total_hits")
    unusual = F.coalesce(share < UNUSUAL_HOUR_SHARE, F.lit(True))
    out = joined.select(
        "LoginName",
        "DateHour",
        "hits",
        F.col("mean_hits").alias("baseline_mean"),
        F.col("std_hits").alias("baseline_std"),
        z.cast("double").alias("z_score"),
        F.coalesce("new_databases", F.lit(0)).cast("long").alias("new_databases"),
        F.coalesce("new_hosts", F.lit(0)).cast("long").alias("new_hosts"),
        unusual.alias("unusual_hour"),
    )
    score = (
        F.greatest(F.coalesce(F.col("z_score"), F.lit(3.0)), F.lit(0.0))
        + 2.0 * F.col("new_databases")
        + F.col("new_hosts")
        + F.col("unusual_hour").cast("double")
    )
    return out.withColumn("score", score.cast("double"))


def login_profiles(legit: DataFrame, directions: int = NAME_DIRECTIONS) -> DataFrame:
    """Per folded login: shares of its hits by hour of day (``h``), and where its databases (``d``) and hosts (``s``) lie.

    Each name points in a direction of its own, drawn from the bits of its hash, so the distance
    between two logins is near that between their shares of all names, however many names there are.
    """
    hour = F.hour("DateHour")
    measures = {"total": F.lit(1.0)} | {f"h{k}": (hour == k).cast("double") for k in range(24)}
    for prefix, name in [("d", "DatabaseName"), ("s", "HostName")]:
        bits = F.xxhash64(fold(name))
        for k in range(directions):
            measures[f"{prefix}{k}"] = (1 - 2 * F.shiftrightunsigned(bits, k).bitwiseAND(F.lit(1))) / directions**0.5
    sums = fold_group(
        legit,
        ["LoginName"],
        pre=[F.sum(measure * F.col("Hits")).alias(name) for name, measure in measures.items()],
        post=[F.sum(name).alias(name) for name in measures],
    )
    shares = [(F.col(name) / F.col("total")).alias(name) for name in measures if name != "total"]
    return sums.select(fold("LoginName").alias("login_key"), "LoginName", *shares)


def login_peer_groups(legit: DataFrame, k: int = PEER_GROUPS, seed: int = KMEANS_SEED) -> DataFrame:
    """Cluster logins by when, where and from which hosts they work (k-means on usage shares).

    Returns each login's peer group, the group's size and the login's distance
    to the group centre; a large distance marks a login unlike its peers.
    """
    profiles = login_profiles(legit)
    feature_cols = [c for c in profiles.columns if c not in ("login_key", "LoginName")]
    vectors = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(profiles)
    # One row per login; counted, clustered and returned from one copy.
    vectors = reliable_checkpoint(vectors.select("login_key", "LoginName", "features"))
    n = vectors.count()
    if n == 0:
        return vectors.select(
            "LoginName",
            F.lit(None).cast("int").alias("peer_group"),
            F.lit(None).cast("long").alias("group_size"),
            F.lit(None).cast("double").alias("distance"),
        )
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="peer_group").fit(vectors)
    centers = model.clusterCenters()
    assigned = model.transform(vectors)
    center_df = assigned.sparkSession.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(centers)], "peer_group int, center array<double>"
    )
    with_center = assigned.withColumn("vec", vector_to_array("features")).join(F.broadcast(center_df), "peer_group")
    distance = F.sqrt(
        F.aggregate(
            F.zip_with("vec", "center", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
        )
    )
    # One row per group (at most k), so the sizes are broadcast with a known bound.
    sizes = assigned.groupBy("peer_group").agg(F.count(F.lit(1)).cast("long").alias("group_size"))
    return with_center.join(F.broadcast(sizes), "peer_group").select(
        "LoginName",
        F.col("peer_group").cast("int").alias("peer_group"),
        "group_size",
        distance.cast("double").alias("distance"),
    )


def _fading(age: Column, half_life: float) -> Column:
    return F.pow(F.lit(0.5), age / half_life)


def _fading_sum(n: Column, half_life: float) -> Column:
    """Sum of the weights of the ages 1 to ``n``."""
    step = 0.5 ** (1 / half_life)
    return step * (1 - F.pow(F.lit(step), n)) / (1 - step)


def hourly_hits_forecast(legit: DataFrame, days: float = FORECAST_DAYS, weeks: float = FORECAST_WEEKS) -> DataFrame:
    """Forecast each database's hits for every hour of the day after its history ends.

    The forecast for hour ``h`` blends two means over the whole history at hour
    ``h``: over all days, and over the days of the target's weekday. Hours
    without hits count as zero. A day's weight halves every ``days`` days, and every
    ``weeks`` weeks in the second mean. Means are taken of the logarithm of hits + 1, so that a
    single overflown count does not swamp the rest. ``low`` and ``high`` lie two standard
    deviations of the daily values below and above. Hours in the future, from
    clients with a wrong clock, are left out.
    """
    past = legit.where(F.col("DateHour") <= F.localtimestamp())
    hourly = fold_sum(past, ["DatabaseName"], keys=["DateHour"], out="hits").withColumn(
        "db_key", fold("DatabaseName")
    ).withColumn("day", day_of("DateHour"))
    last_day = hourly.agg(F.max("day")).scalar()
    target = F.date_add(last_day, 1)
    age = F.date_diff(target, F.col("day"))
    daily, weekly = _fading(age, days), F.when(age % 7 == 0, _fading(age / 7, weeks)).otherwise(0.0)
    level = F.log1p("hits")
    sums = hourly.groupBy("db_key", F.hour("DateHour").alias("hour")).agg(
        F.sum(daily * level).alias("daily"), F.sum(daily * level * level).alias("squares"), F.sum(weekly * level).alias("weekly")
    )
    names = hourly.groupBy("db_key").agg(F.min("DatabaseName").alias("DatabaseName"), F.max(age).alias("n_days"))
    grid = names.select("db_key", "DatabaseName", "n_days", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    joined = grid.join(sums, ["db_key", "hour"], "left").fillna(0.0, subset=["daily", "squares", "weekly"])
    all_days = _fading_sum(F.col("n_days"), days)
    n_weeks = F.floor(F.col("n_days") / 7)
    mean = F.col("daily") / all_days
    weekday_mean = F.when(n_weeks > 0, F.col("weekly") / _fading_sum(n_weeks, weeks)).otherwise(mean)
    forecast = 0.5 * mean + 0.5 * weekday_mean
    std = F.sqrt(F.greatest(F.col("squares") / all_days - mean * mean, F.lit(0.0)))
    hour_ts = F.timestamp_add("HOUR", F.col("hour"), hour_start_of_day(target))
    return joined.select(
        "DatabaseName",
        hour_ts.alias("DateHour"),
        F.expm1(forecast).alias("forecast_hits"),
        F.expm1(F.greatest(forecast - 2 * std, F.lit(0.0))).alias("low"),
        F.expm1(forecast + 2 * std).alias("high"),
    )
