"""Report and analytics jobs over the stored tables.

Defaults are the values the documentation and the audit's schedule use; every
job also has a parameterised operator in ``auditflow.operators``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditflow.functions.session import scratch_dir
from auditflow.operators import (
    approx,
    cube,
    graph,
    hops,
    lifetimes,
    load,
    noise,
    objects,
    paths,
    patterns,
    ranks,
    reports,
    rollup,
    statements,
    sweeps,
    together,
    trailing,
    usage,
)
from auditflow.operators.capture import captured, complete, cut_to_audit_widths, loadable_events
from auditflow.sources.tables import audit_params, database_catalog, trace_events, trans_audit, trans_summary

# Range and database of the trend reports when none is given.
TREND_START = dt.datetime(2024, 3, 1)
TREND_END = dt.datetime(2024, 3, 8)
TREND_DATABASE = "ops_reporting"
# Cutoff of the idle-database report.
IDLE_CUTOFF = dt.datetime(2024, 3, 15)
# Cutoff of the stale-login report.
STALE_CUTOFF = dt.datetime(2024, 3, 1)


def _legit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return noise.legit_actions(trans_summary(spark, tables_dir), audit_params(spark, tables_dir))


def legit_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary rows without admin databases, the monitoring server and the local instance."""
    return _legit(spark, tables_dir)


def exclude_admin_databases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary rows of every database but the admin ones."""
    return noise.exclude_admin_databases(trans_summary(spark, tables_dir))


def exclude_monitoring_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary rows not sent by the monitoring server."""
    return noise.exclude_monitoring_host(trans_summary(spark, tables_dir), audit_params(spark, tables_dir))


def exclude_local_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary rows not sent by the audited instance itself."""
    return noise.exclude_local_host(trans_summary(spark, tables_dir), audit_params(spark, tables_dir))


def live_transaction_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live hourly calls from the retained raw rows, without noise hosts."""
    return reports.live_transaction_summary(trans_audit(spark, tables_dir), audit_params(spark, tables_dir))


def dormant_databases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-system databases never seen in the summary."""
    return reports.dormant_databases(database_catalog(spark, tables_dir), trans_summary(spark, tables_dir))


def catalog_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trend database's summary rows inside the trend range."""
    return reports.catalog_activity(
        database_catalog(spark, tables_dir), trans_summary(spark, tables_dir), TREND_START, TREND_END, TREND_DATABASE
    )


def database_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily hits of the trend database over the trend range."""
    return reports.database_trends(
        database_catalog(spark, tables_dir), trans_summary(spark, tables_dir), TREND_START, TREND_END, TREND_DATABASE
    )


def database_trends_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily hits of every catalog database over the trend range."""
    return reports.database_trends(
        database_catalog(spark, tables_dir), trans_summary(spark, tables_dir), TREND_START, TREND_END, None
    )


def database_trends_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly hits of the trend database over the trend range."""
    return reports.database_trends_hourly(
        database_catalog(spark, tables_dir), trans_summary(spark, tables_dir), TREND_START, TREND_END, TREND_DATABASE
    )


def legit_hourly_activity_from_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Noise-free hourly activity of the pending trace files, without stored state.

    Rows pass the capture and completeness rules; hosts are neither cut nor
    rejected here. Noise rows are removed before counting, which gives the same
    groups as removing them after, since both use the folded comparison.
    """
    trace = trace_events(spark, tables_dir)
    params = audit_params(spark, tables_dir)
    accepted = cut_to_audit_widths(trace.where(captured() & complete()))
    quiet = noise.exclude_noise_hosts(noise.exclude_admin_databases(accepted), params)
    return rollup.rollup_events(quiet, cut_host=False)


def daily_database_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Noise-free hits per database and calendar day over the whole history."""
    return usage.daily_database_hits(_legit(spark, tables_dir))


def database_last_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last active hour, total hits and active hours of every catalog database, any host."""
    return usage.database_last_activity(database_catalog(spark, tables_dir), trans_summary(spark, tables_dir))


def databases_idle_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-system databases with no summary row since the cutoff, with their last active hour."""
    return usage.databases_idle_since(database_catalog(spark, tables_dir), trans_summary(spark, tables_dir), IDLE_CUTOFF)


def login_database_access(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which login used which database: first and last hour, hits, active hours and hosts, noise removed."""
    return usage.login_database_access(_legit(spark, tables_dir))


def week_over_week_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly noise-free hits per database and the change from the week before."""
    return usage.week_over_week_change(_legit(spark, tables_dir))


def hourly_active_databases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estate-wide activity per hour: distinct databases and logins and total hits."""
    return usage.hourly_active_databases(_legit(spark, tables_dir))


def off_hours_access(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access outside business hours (07:00-19:00, Monday-Friday) per login and database."""
    return usage.off_hours_access(_legit(spark, tables_dir))


def login_activity_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive active hours per login: start, end, length and hits."""
    return usage.login_activity_sessions(_legit(spark, tables_dir))


def top_databases_by_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten databases with most noise-free hits, ranked."""
    return usage.top_databases_by_hits(_legit(spark, tables_dir))


def top_logins_per_database(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per database, the logins ranked three or better by hits, ties included."""
    return usage.top_logins_per_database(_legit(spark, tables_dir))


def monitoring_noise_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per database, the share of recorded hits sent by the monitoring server and the local instance."""
    return usage.monitoring_noise_share(trans_summary(spark, tables_dir), audit_params(spark, tables_dir))


def usage_profile_hour_of_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Noise-free hits per database, weekday and hour of day: the weekly usage profile."""
    return usage.usage_profile_hour_of_week(_legit(spark, tables_dir))


def daily_distinct_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct logins and hits per database and day, noise removed."""
    return usage.daily_distinct_logins(_legit(spark, tables_dir))


def stale_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logins whose last noise-free activity lies before the cutoff, candidates for review."""
    return usage.stale_logins(_legit(spark, tables_dir), STALE_CUTOFF)


def host_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client host: databases and logins touched, hits and time range."""
    return usage.host_fanout(_legit(spark, tables_dir))


def rolling_24h_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per database and active hour: that hour's hits and the trailing 24 hours' hits."""
    return usage.rolling_24h_hits(_legit(spark, tables_dir))


def application_daily_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client application and day: hits, distinct logins and distinct databases."""
    return usage.application_daily_hits(_legit(spark, tables_dir))


def login_daily_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per login and day: hits, distinct databases and distinct hosts."""
    return usage.login_daily_hits(_legit(spark, tables_dir))


def loaded_trace_rows(spark: SparkSession, tables_dir: str, keep_trace_file: bool = False) -> DataFrame:
    """Rows an import of every pending file would load, cut to the audit widths."""
    return loadable_events(trace_events(spark, tables_dir), keep_trace_file=keep_trace_file)


def _all_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retained raw rows and what an import of the pending trace would add."""
    events = trans_audit(spark, tables_dir).drop("ID", "TraceCollectBatchID")
    return events.unionByName(loaded_trace_rows(spark, tables_dir))


def approx_distinct_logins_per_database(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct logins per database and day (HLL sketches), for dashboards."""
    return approx.approx_distinct_logins_per_database(_legit(spark, tables_dir))


def approx_hourly_hits_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of each database's hourly load, for capacity and alert thresholds."""
    return approx.approx_hourly_hits_quantiles(_legit(spark, tables_dir))


def approx_heavy_hitter_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts sending at least 1% of the events an import would load."""
    return approx.approx_heavy_hitter_hosts(loaded_trace_rows(spark, tables_dir))


def shared_access_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of databases linked through shared logins (connected components)."""
    return graph.shared_access_groups(_legit(spark, tables_dir))


def access_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending trace activity per login and hour, scored against the login's history."""
    return patterns.access_anomaly_scores(
        _legit(spark, tables_dir), loaded_trace_rows(spark, tables_dir), audit_params(spark, tables_dir)
    )


def login_peer_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logins clustered by when, where and from which hosts they work; distance marks outliers."""
    return patterns.login_peer_groups(_legit(spark, tables_dir))


def hourly_hits_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next day's hourly hits per database from recent and same-weekday history."""
    return patterns.hourly_hits_forecast(_legit(spark, tables_dir))


def login_database_first_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First hour each login used each database, over the history and the pending trace."""
    return usage.login_database_first_use(trans_summary(spark, tables_dir), loadable_events(trace_events(spark, tables_dir)))


def database_name_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which catalog database each name in the summary stands for, cut names included."""
    return usage.database_name_matches(trans_summary(spark, tables_dir), database_catalog(spark, tables_dir))


def login_database_sweeps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most databases each login used within ten minutes, over the retained raw rows and the pending trace."""
    return sweeps.login_database_sweeps(_all_events(spark, tables_dir), audit_params(spark, tables_dir))


def statement_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retained statements per database and pattern, with how many logins use each."""
    return statements.statement_patterns(trans_audit(spark, tables_dir))


def login_host_hops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every retained event with the login's last earlier event on another host, to find shared or stolen logins."""
    return hops.login_host_hops(trans_audit(spark, tables_dir), audit_params(spark, tables_dir))


def usage_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Noise-free hits and active hours at every level of day, database, login and host."""
    return cube.usage_cube(_legit(spark, tables_dir))


def databases_used_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of databases that logins use in the same hour, in at least ten such hours."""
    return together.databases_used_together(_legit(spark, tables_dir))


def database_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders in which at least three logins move through two to five databases."""
    return paths.database_paths(_all_events(spark, tables_dir), audit_params(spark, tables_dir))


def database_load_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of steady load of each database, parted where its use changed for good."""
    return lifetimes.database_load_periods(_legit(spark, tables_dir))


def database_reuse_chance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each database has been idle, and the chance that it stays unused for another day."""
    return lifetimes.database_reuse_chance(_legit(spark, tables_dir))


def key_logins_and_databases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logins and databases ranked by how strongly they are tied to other important ones."""
    return ranks.key_logins_and_databases(_legit(spark, tables_dir))


def trailing_active_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About how many logins used each database in the last 7 and 30 days, for every day."""
    folder = scratch_dir(spark, "login-digests")
    trailing.store_digests(_legit(spark, tables_dir), folder)
    schema = "database string, DatabaseName string, digest binary, day date"
    return trailing.trailing_active_logins(spark.read.schema(schema).parquet(folder))


def monthly_load_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantiles of each database's hourly load by month, from the stored digests of its days."""
    folder = scratch_dir(spark, "load-digests")
    load.store_load_digests(_legit(spark, tables_dir), folder)
    schema = "database string, DatabaseName string, digest binary, day date"
    month = F.trunc("day", "month")
    return load.load_quantiles(spark.read.schema(schema).parquet(folder), month).withColumnRenamed("period", "month")


def object_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which tables and procedures of each database are used, by how many logins and when last."""
    return objects.object_usage(trans_audit(spark, tables_dir))
