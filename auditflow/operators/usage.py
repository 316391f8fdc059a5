"""Usage analytics over the noise-free summary rows.

Every function here takes the rows ``legit_actions`` returns (or, where stated,
the whole summary) and aggregates them by folded names. Each aggregate runs in
two steps (``fold_group``): a hash aggregate on the raw spellings that combines
on the map side, so a hot database, login or host shrinks to one row per task
before any shuffle, then a small aggregate on the folded names. Windows only run
over per-name series that were aggregated first (hours or weeks of one name),
never over raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditflow.functions.grouping import fold_group, fold_sum
from auditflow.functions.names import day_of, fold, fold_literal, hour_bucket, left, summary_login, ts_literal
from auditflow.operators.noise import SYSTEM_DATABASES, noise_flags
from auditflow.schemas import AUDIT_WIDTHS

# Business hours: from 07:00 to before 19:00, Monday to Friday.
BUSINESS_START_HOUR = 7
BUSINESS_END_HOUR = 19


def hour_index(c: Column | str = "DateHour") -> Column:
    """Whole hours since 1970-01-01 00:00 of a TIMESTAMP_NTZ, free of time zones."""
    col = F.col(c) if isinstance(c, str) else c
    days = F.datediff(day_of(col), F.lit(dt.date(1970, 1, 1)))
    return days.cast("long") * 24 + F.hour(col)


def iso_weekday(c: Column | str = "DateHour") -> Column:
    """1 = Monday to 7 = Sunday."""
    col = F.col(c) if isinstance(c, str) else c
    return (F.weekday(day_of(col)) + 1).cast("int")


def week_start(c: Column | str = "DateHour") -> Column:
    """Date of the Monday that starts the week holding ``c``."""
    col = F.col(c) if isinstance(c, str) else c
    d = day_of(col)
    return F.date_sub(d, F.weekday(d))


def _distinct_folded(c: str) -> Column:
    return F.count_distinct(fold(c)).cast("long")


def daily_database_hits(legit: DataFrame) -> DataFrame:
    """Hits per database and calendar day."""
    days = legit.withColumn("day", day_of("DateHour"))
    return fold_sum(days, ["DatabaseName"], keys=["day"]).select("DatabaseName", "day", "Hits")


def _per_database_hours(summary: DataFrame) -> DataFrame:
    """Hits per folded database and hour: ``db_key``, ``DateHour``, ``hits``."""
    return (
        summary.groupBy("DatabaseName", "DateHour")
        .agg(F.sum("Hits").alias("hits"))
        .groupBy(fold("DatabaseName").alias("db_key"), "DateHour")
        .agg(F.sum("hits").alias("hits"))
    )


def database_last_activity(catalog: DataFrame, summary: DataFrame) -> DataFrame:
    """First and last hour, hits and active hours of every catalog database, any host."""
    per_db = _per_database_hours(summary).groupBy("db_key").agg(
        F.min("DateHour").alias("first_hour"),
        F.max("DateHour").alias("last_hour"),
        F.sum("hits").cast("long").alias("total_hits"),
        F.count(F.lit(1)).cast("long").alias("active_hours"),
    )
    joined = catalog.join(per_db, fold(catalog["name"]) == per_db["db_key"], "left")
    return joined.select(
        "name",
        F.col("state").cast("int").alias("state"),
        "first_hour",
        "last_hour",
        "total_hits",
        F.coalesce("active_hours", F.lit(0)).cast("long").alias("active_hours"),
    )


def databases_idle_since(catalog: DataFrame, summary: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Non-system databases with no summary row at or after ``cutoff``, with their last hour."""
    last = summary.groupBy("DatabaseName").agg(F.max("DateHour").alias("m")).groupBy(
        fold("DatabaseName").alias("db_key")
    ).agg(F.max("m").alias("last_hour"))
    system = [fold_literal(n) for n in SYSTEM_DATABASES]
    cat = catalog.where(~fold("name").isin(system))
    joined = cat.join(last, fold(cat["name"]) == last["db_key"], "left")
    cutoff_c = ts_literal(cutoff)
    idle = joined.where(F.col("last_hour").isNull() | (F.col("last_hour") < cutoff_c))
    return idle.select("name", F.col("state").cast("int").alias("state"), "last_hour")


def login_database_access(legit: DataFrame) -> DataFrame:
    """First and last hour, hits, active hours and hosts per login and database."""
    return fold_group(
        legit,
        ["LoginName", "DatabaseName"],
        carry=["DateHour", "HostName"],
        pre=[F.sum("Hits").alias("h")],
        post=[
            F.min("DateHour").alias("first_hour"),
            F.max("DateHour").alias("last_hour"),
            F.sum("h").cast("long").alias("hits"),
            F.count_distinct("DateHour").cast("long").alias("active_hours"),
            _distinct_folded("HostName").alias("hosts"),
        ],
    ).select("LoginName", "DatabaseName", "first_hour", "last_hour", "hits", "active_hours", "hosts")


def week_over_week_change(legit: DataFrame) -> DataFrame:
    """Weekly hits per database (weeks start Monday) and the change from the week before."""
    weeks = legit.withColumn("week_start", week_start("DateHour"))
    weekly = fold_sum(weeks, ["DatabaseName"], keys=["week_start"], out="hits").withColumn(
        "db_key", fold("DatabaseName")
    )
    w = Window.partitionBy("db_key").orderBy("week_start")
    prev_week = F.lag("week_start").over(w)
    prev = F.when(prev_week == F.date_sub("week_start", 7), F.lag("hits").over(w)).otherwise(F.lit(0))
    return weekly.select(
        "DatabaseName",
        "week_start",
        F.col("hits").cast("long").alias("hits"),
        prev.cast("long").alias("prev_hits"),
    ).withColumn("change", (F.col("hits") - F.col("prev_hits")).cast("long"))


def hourly_active_databases(legit: DataFrame) -> DataFrame:
    """Per hour: distinct databases, distinct logins and total hits."""
    pre = legit.groupBy("DateHour", "DatabaseName", "LoginName").agg(F.sum("Hits").alias("h"))
    return pre.groupBy("DateHour").agg(
        _distinct_folded("DatabaseName").alias("databases"),
        _distinct_folded("LoginName").alias("logins"),
        F.sum("h").cast("long").alias("hits"),
    )


def is_off_hours(
    c: Column | str = "DateHour",
    start_hour: int = BUSINESS_START_HOUR,
    end_hour: int = BUSINESS_END_HOUR,
) -> Column:
    """True on Saturday and Sunday and outside ``[start_hour, end_hour)`` on weekdays."""
    col = F.col(c) if isinstance(c, str) else c
    h = F.hour(col)
    return (F.weekday(day_of(col)) >= 5) | (h < start_hour) | (h >= end_hour)


def off_hours_access(
    legit: DataFrame, start_hour: int = BUSINESS_START_HOUR, end_hour: int = BUSINESS_END_HOUR
) -> DataFrame:
    """Per login and database: off-hours hours, hits and the latest such hour."""
    off = legit.where(is_off_hours("DateHour", start_hour, end_hour))
    return fold_group(
        off,
        ["LoginName", "DatabaseName"],
        carry=["DateHour"],
        pre=[F.sum("Hits").alias("h")],
        post=[
            F.count_distinct("DateHour").cast("long").alias("hours"),
            F.sum("h").cast("long").alias("hits"),
            F.max("DateHour").alias("last_hour"),
        ],
    ).select("LoginName", "DatabaseName", "hours", "hits", "last_hour")


def login_activity_sessions(legit: DataFrame) -> DataFrame:
    """Runs of consecutive active hours per login: start, end, length and hits.

    Gaps and islands: within a login, hour index minus the row's rank is constant
    along a run of consecutive hours.
    """
    hourly = (
        legit.groupBy("LoginName", "DateHour")
        .agg(F.sum("Hits").alias("h"))
        .groupBy(fold("LoginName").alias("login_key"), "DateHour")
        .agg(F.min("LoginName").alias("spelling"), F.sum("h").alias("h"))
    )
    w = Window.partitionBy("login_key").orderBy("DateHour")
    runs = hourly.withColumn(
        "run", hour_index("DateHour") - F.row_number().over(w)
    ).withColumn("LoginName", F.min("spelling").over(Window.partitionBy("login_key")))
    return runs.groupBy("login_key", "LoginName", "run").agg(
        F.min("DateHour").alias("session_start"),
        F.max("DateHour").alias("session_end"),
        F.count(F.lit(1)).cast("long").alias("hours"),
        F.sum("h").cast("long").alias("hits"),
    ).select("LoginName", "session_start", "session_end", "hours", "hits")


def top_databases_by_hits(legit: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` databases with most hits; ties by folded name ascending.

    The ordering is a top-k (per-partition heaps merged into one), so only
    ``n`` rows per partition reach the final step.
    """
    totals = fold_sum(legit, ["DatabaseName"]).withColumn("db_key", fold("DatabaseName"))
    top = totals.orderBy(F.col("Hits").desc(), F.col("db_key").asc()).limit(n)
    w = Window.orderBy(F.col("Hits").desc(), F.col("db_key").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "DatabaseName",
        F.col("Hits").cast("long").alias("Hits"),
    )


def top_logins_per_database(legit: DataFrame, k: int = 3) -> DataFrame:
    """Per database, every login ranked ``k`` or better by hits; ties at the cut included."""
    totals = fold_sum(legit, ["DatabaseName", "LoginName"]).withColumn("db_key", fold("DatabaseName"))
    w = Window.partitionBy("db_key").orderBy(F.col("Hits").desc())
    ranked = totals.withColumn("rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(
        "DatabaseName", "LoginName", F.col("Hits").cast("long").alias("Hits"), "rank"
    )


def monitoring_noise_share(summary: DataFrame, params: DataFrame) -> DataFrame:
    """Per database: total hits, monitoring and local-instance hits, and their share."""
    flagged = noise_flags(summary, params)
    zero = F.lit(0).cast("long")
    pre = [
        F.sum("Hits").alias("t"),
        F.sum(F.when(F.col("is_monitoring"), F.col("Hits")).otherwise(zero)).alias("m"),
        F.sum(F.when(F.col("is_local"), F.col("Hits")).otherwise(zero)).alias("l"),
    ]
    post = [
        F.sum("t").cast("long").alias("total_hits"),
        F.sum("m").cast("long").alias("monitoring_hits"),
        F.sum("l").cast("long").alias("local_hits"),
    ]
    out = fold_group(flagged, ["DatabaseName"], pre=pre, post=post)
    share = F.when(
        F.col("total_hits") != 0,
        (F.col("monitoring_hits") + F.col("local_hits")).cast("double") / F.col("total_hits"),
    )
    return out.select(
        "DatabaseName", "total_hits", "monitoring_hits", "local_hits", share.alias("noise_share")
    )


def usage_profile_hour_of_week(legit: DataFrame) -> DataFrame:
    """Hits per database, weekday (1 = Monday) and hour of day."""
    slots = legit.withColumn("weekday", iso_weekday("DateHour")).withColumn(
        "hour", F.hour("DateHour").cast("int")
    )
    return fold_sum(slots, ["DatabaseName"], keys=["weekday", "hour"]).select(
        "DatabaseName", "weekday", "hour", "Hits"
    )


def daily_distinct_logins(legit: DataFrame) -> DataFrame:
    """Per database and day: distinct logins ('' is one login) and hits."""
    days = legit.withColumn("day", day_of("DateHour"))
    return fold_group(
        days,
        ["DatabaseName"],
        keys=["day"],
        carry=["LoginName"],
        pre=[F.sum("Hits").alias("h")],
        post=[_distinct_folded("LoginName").alias("logins"), F.sum("h").cast("long").alias("Hits")],
    ).select("DatabaseName", "day", "logins", "Hits")


def stale_logins(legit: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Logins whose latest hour lies before ``cutoff``, with databases used and hits."""
    per_login = fold_group(
        legit,
        ["LoginName"],
        carry=["DatabaseName"],
        pre=[F.sum("Hits").alias("h"), F.max("DateHour").alias("m")],
        post=[
            F.max("m").alias("last_hour"),
            _distinct_folded("DatabaseName").alias("databases"),
            F.sum("h").cast("long").alias("hits"),
        ],
    )
    return per_login.where(F.col("last_hour") < ts_literal(cutoff)).select(
        "LoginName", "last_hour", "databases", "hits"
    )


def host_fanout(legit: DataFrame) -> DataFrame:
    """Per host: distinct databases and logins, hits, first and last hour."""
    return fold_group(
        legit,
        ["HostName"],
        carry=["DatabaseName", "LoginName"],
        pre=[F.sum("Hits").alias("h"), F.min("DateHour").alias("f"), F.max("DateHour").alias("l")],
        post=[
            _distinct_folded("DatabaseName").alias("databases"),
            _distinct_folded("LoginName").alias("logins"),
            F.sum("h").cast("long").alias("hits"),
            F.min("f").alias("first_hour"),
            F.max("l").alias("last_hour"),
        ],
    ).select("HostName", "databases", "logins", "hits", "first_hour", "last_hour")


def rolling_24h_hits(legit: DataFrame) -> DataFrame:
    """Per database and active hour: that hour's hits and the trailing 24 hours' hits."""
    hourly = fold_sum(legit, ["DatabaseName"], keys=["DateHour"], out="hits_hour").withColumn(
        "db_key", fold("DatabaseName")
    ).withColumn("hour_index", hour_index("DateHour"))
    w = Window.partitionBy("db_key").orderBy("hour_index").rangeBetween(-23, 0)
    return hourly.select(
        "DatabaseName",
        "DateHour",
        F.col("hits_hour").cast("long").alias("hits_hour"),
        F.sum("hits_hour").over(w).cast("long").alias("hits_24h"),
    )


def application_daily_hits(legit: DataFrame) -> DataFrame:
    """Per application and day: hits, distinct logins and distinct databases."""
    days = legit.withColumn("day", day_of("DateHour"))
    return fold_group(
        days,
        ["ApplicationName"],
        keys=["day"],
        carry=["LoginName", "DatabaseName"],
        pre=[F.sum("Hits").alias("h")],
        post=[
            F.sum("h").cast("long").alias("hits"),
            _distinct_folded("LoginName").alias("logins"),
            _distinct_folded("DatabaseName").alias("databases"),
        ],
    ).select("ApplicationName", "day", "hits", "logins", "databases")


def login_daily_hits(legit: DataFrame) -> DataFrame:
    """Per login and day: hits, distinct databases and distinct hosts."""
    days = legit.withColumn("day", day_of("DateHour"))
    return fold_group(
        days,
        ["LoginName"],
        keys=["day"],
        carry=["DatabaseName", "HostName"],
        pre=[F.sum("Hits").alias("h")],
        post=[
            F.sum("h").cast("long").alias("hits"),
            _distinct_folded("DatabaseName").alias("databases"),
            _distinct_folded("HostName").alias("hosts"),
        ],
    ).select("LoginName", "day", "hits", "databases", "hosts")


def login_database_first_use(summary: DataFrame, loaded: DataFrame) -> DataFrame:
    """First hour each login and database pair ever appeared, in the history or the pending trace.

    No host, application or database is left out, and the empty login counts as one.
    """
    pending = loaded.select(summary_login("LoginName").alias("LoginName"), "DatabaseName", hour_bucket("StartTime").alias("DateHour"))
    rows = summary.select("LoginName", "DatabaseName", "DateHour").unionByName(pending)
    return fold_group(
        rows, ["LoginName", "DatabaseName"], pre=[F.min("DateHour").alias("first")], post=[F.min("first").alias("first_hour")]
    ).select("LoginName", "DatabaseName", "first_hour")


def database_name_matches(summary: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each database name of the summary with the catalog database it stands for.

    ``match`` is 'full' for one catalog name equal to it, 'cut' for one whose first 50
    code points equal it, 'ambiguous' for several and 'unlisted' for none.
    """
    used = fold_group(
        summary.select("DatabaseName", "DateHour", "Hits"),
        ["DatabaseName"],
        pre=[F.min("DateHour").alias("f"), F.max("DateHour").alias("l"), F.sum("Hits").alias("h")],
        post=[F.min("f").alias("first_hour"), F.max("l").alias("last_hour"), F.sum("h").cast("long").alias("hits")],
    ).withColumn("db_key", fold("DatabaseName"))

    def candidates(key: Column, name: str) -> DataFrame:
        return catalog.groupBy(key.alias("db_key")).agg(F.count("*").alias(f"n_{name}"), F.min("name").alias(name))

    full, cut = candidates(fold("name"), "full"), candidates(fold(left("name", AUDIT_WIDTHS["DatabaseName"])), "cut")
    found = used.join(full, "db_key", "left").join(cut, "db_key", "left")
    n = F.coalesce("n_full", "n_cut", F.lit(0))
    way = F.when(F.col("n_full").isNotNull(), "full").otherwise("cut")
    return found.select(
        "DatabaseName",
        F.when(n == 0, "unlisted").when(n > 1, "ambiguous").otherwise(way).alias("match"),
        F.when(n == 1, F.coalesce("full", "cut")).alias("catalog_name"),
        "first_hour",
        "last_hour",
        "hits",
    )
