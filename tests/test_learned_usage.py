"""Co-used databases, load periods, ranks and trailing logins against plain Python on small invented histories."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from auditflow.operators.lifetimes import database_load_periods, period_starts
from auditflow.operators.load import load_quantiles, store_load_digests
from auditflow.operators.ranks import key_logins_and_databases
from auditflow.operators.trailing import store_digests, trailing_active_logins

FIRST = dt.datetime(2024, 1, 1)


def summary(spark, rows):
    """``rows`` are (hour number, database, login, hits)."""
    full = [(FIRST + dt.timedelta(hours=hour), database, "h", login, "", hits) for hour, database, login, hits in rows]
    return spark.createDataFrame(full, "DateHour timestamp_ntz, DatabaseName string, HostName string, LoginName string, ApplicationName string, Hits long")


@pytest.fixture(scope="module")
def history(spark):
    draw = random.Random(9)
    rows = []
    for hour in range(400):
        for login in draw.sample(["ann", "bob", "cy", "di", " "], 2):
            for database in {*draw.sample("abcdef", draw.randint(1, 4)), *("xyz" if login == "cy" else "")}:
                rows.append((hour, draw.choice([database, database.upper() + " "]), login, 1))
    return summary(spark, rows), rows


def test_periods_cost_least():
    draw = np.random.default_rng(3)
    for n, steps in ((27, [40]), (28, [3, 900]), (60, [5, 400, 5]), (75, [100]), (60, [0])):
        hits = np.concatenate([draw.poisson(level, -(-n // len(steps))) for level in steps])[:n]
        load = np.log2(1 + hits)
        price = 3 * np.mean((load[7:] - load[:-7]) ** 2) / 2 * np.log(n)

        def cost(starts):
            parts = np.split(load, starts[1:])
            return sum(((part - part.mean()) ** 2).sum() for part in parts) + price * len(parts)

        possible = [[0, *cuts] for k in range(4) for cuts in combinations(range(14, n - 13), k) if all(b - a >= 14 for a, b in zip(cuts, cuts[1:]))]
        best = min(possible, key=lambda starts: (round(cost(starts), 9), len(starts), starts)) if n >= 28 else [0]
        assert period_starts(hits) == best
    assert len(period_starts(np.repeat([5, 400, 5], 20))) == 3


def test_periods_of_a_database_unused_at_first(spark):
    rows = [(24 * day + 5, "sales", "l", 3) for day in range(40)] + [(24 * day, "HR " if day % 2 else "hr", "l", 80) for day in range(20, 40)]
    found = sorted(map(tuple, database_load_periods(summary(spark, rows)).collect()))
    day = lambda n: (FIRST + dt.timedelta(days=n)).date()
    assert found == [("HR ", day(0), day(19), 0.0), ("HR ", day(20), day(39), 80.0), ("sales", day(0), day(39), 3.0)]


def test_ranks_solve_their_equation(history):
    frame, rows = history
    weights: dict = {}
    for hour, database, login, _ in rows:
        if login.strip():
            weights.setdefault((("login", login), ("database", database.strip().upper() + " ")), set()).add(hour)
    nodes = sorted({node for pair in weights for node in pair})
    links = np.zeros((len(nodes), len(nodes)))
    for (a, b), hours in weights.items():
        links[nodes.index(a), nodes.index(b)] = links[nodes.index(b), nodes.index(a)] = len(hours)
    exact = np.linalg.solve(np.eye(len(nodes)) - 0.85 * links / links.sum(axis=0), np.full(len(nodes), 0.15 / len(nodes)))
    found = {(r["kind"], r["name"]): (r["links"], r["rank"]) for r in key_logins_and_databases(frame).collect()}
    assert set(found) == set(nodes)
    for node, rank, row in zip(nodes, exact, links):
        assert found[node] == (np.count_nonzero(row), pytest.approx(rank, rel=0.001))
    assert key_logins_and_databases(frame.limit(0)).isEmpty()


def test_trailing_logins_add_a_day_at_a_time(spark, tmp_path):
    draw = random.Random(2)
    rows = [(24 * day + 3, draw.choice(["a", "A "]), f"u{draw.randrange(3000)}", 1) for day in [*range(0, 12), 30, 50] for _ in range(300)] + [(5, "b", "", 1), (24 * 35, "b", "x", 1)]
    frame, folder = summary(spark, rows), str(tmp_path / "digests")
    late = F.col("DateHour") >= FIRST + dt.timedelta(days=35)
    for part in (frame.where(~late), frame.where(late), frame.where(late)):
        store_digests(part, folder)
    found = {(r["DatabaseName"].strip().lower(), (r["day"] - FIRST.date()).days): (r["logins_7d"], r["logins_30d"]) for r in trailing_active_logins(spark.read.parquet(folder)).collect()}
    used: dict = {}
    for hour, database, login, _ in rows:
        used.setdefault(database.strip().lower(), []).append((hour // 24, login))
    want = {}
    for database, uses in used.items():
        for day in range(51):
            week, month = (len({login for at, login in uses if day - span < at <= day}) for span in (7, 30))
            if month:
                want[(database, day)] = (week, month)
    assert set(found) == set(want)
    for key, exact in want.items():
        for got, count in zip(found[key], exact):
            assert got == count if count <= 10 else abs(got - count) <= 0.05 * count


def test_load_quantiles_of_any_days_join_stored_digests(spark, tmp_path):
    draw = random.Random(4)
    rows = [(hour, draw.choice(["a", "A "]), login, draw.randrange(1, 10**6)) for hour in range(6000) for login in "xy"[: draw.randint(1, 2)]]
    frame, folder = summary(spark, rows), str(tmp_path / "digests")
    late = F.to_date("DateHour") >= FIRST.date() + dt.timedelta(days=200)
    for part in (frame.where(~late), frame.where(late), frame.where(late)):
        store_load_digests(part, folder)
    hourly: dict = {}
    for hour, _, _, hits in rows:
        hourly[hour] = hourly.get(hour, 0) + hits
    digests = spark.read.parquet(folder)
    ten_days = load_quantiles(digests.where(F.col("day") < FIRST.date() + dt.timedelta(days=10)), F.lit(0)).first()
    first = sorted(hourly[hour] for hour in range(240))
    assert tuple(ten_days) == ("A ", 0, 240, first[119], first[215], first[237])
    everything, loads = load_quantiles(digests, F.lit(0)).first(), np.sort(list(hourly.values()))
    assert everything["hours"] == 6000
    for share, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
        assert abs(np.searchsorted(loads, everything[name]) / 6000 - share) < 0.005
