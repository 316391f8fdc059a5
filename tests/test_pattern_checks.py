"""Checks of the learned-pattern jobs: held-out accuracy and brute-force recomputation."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
from pyspark.sql import functions as F

from auditflow.functions.names import day_of
from auditflow.jobs import reporting
from auditflow.operators.patterns import access_anomaly_scores, hourly_hits_forecast, login_peer_groups, login_profiles


def _hourly_by_database(rows, shift=dt.timedelta(0)):
    out = {}
    for r in rows:
        key = (r["DatabaseName"].rstrip(" ").lower(), r["DateHour"] + shift)
        out[key] = out.get(key, 0) + r["Hits"]
    return out


def _abs_error(forecast, actual):
    return sum(abs(forecast.get(k, 0) - actual.get(k, 0)) for k in set(forecast) | set(actual))


def test_forecast_beats_persistence_on_a_held_out_day(spark):
    """Hold out the last day of the largest tables; compare with 'same hour yesterday'."""
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    legit = reporting.legit_actions(spark, tables)
    last = legit.agg(F.max(day_of("DateHour"))).first()[0]
    history = legit.where(day_of("DateHour") < F.lit(last))
    forecast = {
        (r["DatabaseName"].rstrip(" ").lower(), r["DateHour"]): r["forecast_hits"]
        for r in hourly_hits_forecast(history).collect()
    }
    actual = _hourly_by_database(legit.where(day_of("DateHour") == F.lit(last)).collect())
    yesterday = legit.where(day_of("DateHour") == F.lit(last - dt.timedelta(days=1))).collect()
    persistence = _hourly_by_database(yesterday, dt.timedelta(days=1))
    errors = [_abs_error(guess, actual) for guess in (forecast, persistence, {})]
    assert errors[0] < min(errors[1:]), errors


def test_anomaly_scores_match_a_brute_force_recomputation(spark, small_dir):
    legit = reporting.legit_actions(spark, small_dir)
    loaded = reporting.loaded_trace_rows(spark, small_dir)
    params = reporting.audit_params(spark, small_dir)
    got = {(r["LoginName"].rstrip(" ").lower(), r["DateHour"]): r for r in access_anomaly_scores(legit, loaded, params).collect()}

    hist = legit.toPandas()
    hist["login"] = hist["LoginName"].str.rstrip(" ").str.lower()
    hist["db"] = hist["DatabaseName"].str.rstrip(" ").str.lower()
    per_hour = hist.groupby(["login", "DateHour"])["Hits"].sum()
    mean = per_hour.groupby(level=0).mean()
    std = per_hour.groupby(level=0).std(ddof=0)
    known = set(zip(hist["login"], hist["db"]))

    quiet = reporting.noise.exclude_databases(reporting.noise.exclude_noise_hosts(loaded, params), ["_DBAAdmin", "Access_audit"])
    pend = quiet.select(
        F.date_trunc("hour", "StartTime").cast("timestamp_ntz").alias("DateHour"),
        F.lower(F.rtrim(F.right(F.coalesce("LoginName", F.lit("")), F.lit(40)))).alias("login"),
        F.lower(F.rtrim(F.substring("DatabaseName", 1, 100))).alias("db"),
    ).toPandas()
    assert len(got) == pend.groupby(["login", "DateHour"]).ngroups
    for (login, hour), rows in pend.groupby(["login", "DateHour"]):
        r = got[(login, hour)]
        assert r["hits"] == len(rows)
        new_dbs = {d for d in rows["db"] if (login, d) not in known}
        assert r["new_databases"] == len(new_dbs)
        if login in mean.index:
            s = std[login] if std[login] > 0 else 1.0
            assert math.isclose(r["z_score"], (len(rows) - mean[login]) / s, rel_tol=1e-9, abs_tol=1e-9)
        else:
            assert r["z_score"] is None


def test_peer_group_distances_are_distances_to_the_group_centre(spark, small_dir):
    legit = reporting.legit_actions(spark, small_dir)
    groups = {r["LoginName"]: r for r in login_peer_groups(legit).collect()}
    profiles = login_profiles(legit).toPandas()
    cols = [c for c in profiles.columns if c not in ("login_key", "LoginName")]
    vectors = {row["LoginName"]: np.array([row[c] for c in cols], dtype=float) for _, row in profiles.iterrows()}
    members = {}
    for name, r in groups.items():
        members.setdefault(r["peer_group"], []).append(name)
    for g, names in members.items():
        centre = np.mean([vectors[n] for n in names], axis=0)
        for n in names:
            assert groups[n]["group_size"] == len(names)
            assert abs(groups[n]["distance"] - float(np.linalg.norm(vectors[n] - centre))) < 1e-6


def test_profiles_tell_many_databases_apart(spark):
    legit = spark.range(300).select(
        F.lit("2024-03-01 05:00").cast("timestamp_ntz").alias("DateHour"),
        F.concat(F.lit("db"), "id").alias("DatabaseName"),
        F.lit("web01").alias("HostName"),
        F.concat(F.lit("login"), "id").alias("LoginName"),
        F.lit(3).cast("long").alias("Hits"),
    )
    points = login_profiles(legit).drop("login_key", "LoginName").toPandas().to_numpy(dtype=float)
    apart = np.linalg.norm(points[:, None] - points[None], axis=2)[np.triu_indices(len(points), 1)]
    # Shares of two different names lie the square root of 2 apart.
    assert abs(apart.mean() - 2**0.5) < 0.05 and apart.min() > 0.7
