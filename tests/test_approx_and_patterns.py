"""Error bounds of the approximate jobs, and sanity of the learned-pattern jobs."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from auditflow.jobs import reporting
from auditflow.operators.capture import loadable_events
from auditflow.functions.names import fold
from auditflow.sources.tables import trace_events


def test_distinct_login_estimates_within_bounds(spark, odd_dir):
    est = {(r["DatabaseName"], r["day"]): r["logins_estimate"] for r in reporting.approx_distinct_logins_per_database(spark, odd_dir).collect()}
    exact = {(r["DatabaseName"], r["day"]): r["logins"] for r in reporting.daily_distinct_logins(spark, odd_dir).collect()}
    assert set(est) == set(exact)
    for key, n in exact.items():
        if n <= 10:
            assert est[key] == n
        else:
            assert abs(est[key] - n) <= 0.05 * n


def test_heavy_hitters_bounds(spark, odd_dir):
    loaded = loadable_events(trace_events(spark, odd_dir))
    n = loaded.count()
    exact = {r[0]: r[1] for r in loaded.groupBy(fold("HostName")).count().collect()}
    got = {r["HostName"].rstrip(" ").lower(): r for r in reporting.approx_heavy_hitter_hosts(spark, odd_dir).collect()}
    for host, c in exact.items():
        if c >= 0.01 * n:
            assert host in got
        if c < 0.005 * n:
            assert host not in got
    for host, r in got.items():
        assert abs(r["events_estimate"] - exact[host]) <= 0.001 * n
        assert abs(r["share_estimate"] - r["events_estimate"] / n) < 1e-12


def test_anomaly_scores_cover_every_pending_login_hour(spark, small_dir):
    scores = reporting.access_anomaly_scores(spark, small_dir)
    assert scores.where(F.col("score").isNull() | (F.col("score") < 0)).count() == 0
    assert scores.select("LoginName", "DateHour").distinct().count() == scores.count()


def test_peer_groups_assign_every_legit_login(spark, small_dir):
    groups = reporting.login_peer_groups(spark, small_dir)
    logins = reporting.legit_actions(spark, small_dir).select(fold("LoginName")).distinct().count()
    assert groups.count() == logins
    assert groups.where(F.col("distance") < 0).count() == 0


def test_forecast_gives_24_hours_per_database(spark, small_dir):
    fc = reporting.hourly_hits_forecast(spark, small_dir)
    per_db = fc.groupBy("DatabaseName").count().collect()
    assert per_db and all(r["count"] == 24 for r in per_db)
    assert fc.where((F.col("low") > F.col("forecast_hits")) | (F.col("high") < F.col("forecast_hits"))).count() == 0
