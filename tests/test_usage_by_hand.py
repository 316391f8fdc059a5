"""Usage reports on six invented summary rows, with results worked out by hand.

2024-03-01 is a Friday. Names come in several spellings; a report shows the smallest one of each row it counts.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from auditflow.operators import usage

ROWS = [
    ("2024-03-01 18:00", "Sales ", "web01", "Ann", "app", 2),
    ("2024-03-01 19:00", "sales", "WEB01", "ann ", "", 3),
    ("2024-03-01 19:00", "hr", "web02", "", "App ", 5),
    ("2024-03-02 18:00", "SALES", "web02", "", "app", 4),
    ("2024-03-04 06:00", "hr", "web01", "Ann", "app", 1),
    ("2024-03-04 07:00", "hr", "web01", "Ann", "app", 1),
]
CATALOG = [("Sales", 0), ("hr", 0), ("master", 0), ("gone", 6)]
FRI, SAT, MON = dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 4)
WEEK = dt.date(2024, 2, 26)


def at(day, hour):
    return dt.datetime(day.year, day.month, day.day, hour)


EXPECTED = {
    "daily_database_hits": [("Sales ", FRI, 5), ("hr", FRI, 5), ("SALES", SAT, 4), ("hr", MON, 2)],
    "login_database_access": [
        ("Ann", "Sales ", at(FRI, 18), at(FRI, 19), 5, 2, 1),
        ("", "hr", at(FRI, 19), at(FRI, 19), 5, 1, 1),
        ("", "SALES", at(SAT, 18), at(SAT, 18), 4, 1, 1),
        ("Ann", "hr", at(MON, 6), at(MON, 7), 2, 2, 1),
    ],
    "week_over_week_change": [("SALES", WEEK, 9, 0, 9), ("hr", WEEK, 5, 0, 5), ("hr", MON, 2, 5, -3)],
    "hourly_active_databases": [(at(FRI, 18), 1, 1, 2), (at(FRI, 19), 2, 2, 8), (at(SAT, 18), 1, 1, 4), (at(MON, 6), 1, 1, 1), (at(MON, 7), 1, 1, 1)],
    "off_hours_access": [("ann ", "sales", 1, 3, at(FRI, 19)), ("", "hr", 1, 5, at(FRI, 19)), ("", "SALES", 1, 4, at(SAT, 18)), ("Ann", "hr", 1, 1, at(MON, 6))],
    "login_activity_sessions": [
        ("Ann", at(FRI, 18), at(FRI, 19), 2, 5),
        ("Ann", at(MON, 6), at(MON, 7), 2, 2),
        ("", at(FRI, 19), at(FRI, 19), 1, 5),
        ("", at(SAT, 18), at(SAT, 18), 1, 4),
    ],
    "top_databases_by_hits": [(1, "SALES", 9), (2, "hr", 7)],
    "top_logins_per_database": [("Sales ", "Ann", 5, 1), ("SALES", "", 4, 2), ("hr", "", 5, 1), ("hr", "Ann", 2, 2)],
    "usage_profile_hour_of_week": [("Sales ", 5, 18, 2), ("sales", 5, 19, 3), ("hr", 5, 19, 5), ("SALES", 6, 18, 4), ("hr", 1, 6, 1), ("hr", 1, 7, 1)],
    "daily_distinct_logins": [("Sales ", FRI, 1, 5), ("hr", FRI, 1, 5), ("SALES", SAT, 1, 4), ("hr", MON, 1, 2)],
    "host_fanout": [("WEB01", 2, 1, 7, at(FRI, 18), at(MON, 7)), ("web02", 2, 1, 9, at(FRI, 19), at(SAT, 18))],
    "rolling_24h_hits": [
        ("Sales ", at(FRI, 18), 2, 2),
        ("sales", at(FRI, 19), 3, 5),
        ("SALES", at(SAT, 18), 4, 7),
        ("hr", at(FRI, 19), 5, 5),
        ("hr", at(MON, 6), 1, 1),
        ("hr", at(MON, 7), 1, 2),
    ],
    "application_daily_hits": [("App ", FRI, 7, 2, 2), ("", FRI, 3, 1, 1), ("app", SAT, 4, 1, 1), ("app", MON, 2, 1, 1)],
    "login_daily_hits": [("Ann", FRI, 5, 1, 1), ("", FRI, 5, 1, 1), ("", SAT, 4, 1, 1), ("Ann", MON, 2, 1, 1)],
}


@pytest.fixture(scope="module")
def summary(spark):
    rows = spark.createDataFrame(ROWS, "DateHour string, DatabaseName string, HostName string, LoginName string, ApplicationName string, Hits long")
    return rows.withColumn("DateHour", F.col("DateHour").cast("timestamp_ntz")).coalesce(1)


def same(found, expected):
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected))


@pytest.mark.parametrize("report", EXPECTED)
def test_report(summary, report):
    same(getattr(usage, report)(summary), EXPECTED[report])


def test_reports_with_a_cutoff_or_a_catalog(spark, summary):
    catalog = spark.createDataFrame(CATALOG, "name string, state int")
    same(usage.stale_logins(summary, at(MON, 0)), [("", at(SAT, 18), 2, 9)])
    same(usage.databases_idle_since(catalog, summary, at(MON, 0)), [("Sales", 0, at(SAT, 18)), ("gone", 6, None)])
    same(
        usage.database_last_activity(catalog, summary),
        [("Sales", 0, at(FRI, 18), at(SAT, 18), 9, 3), ("hr", 0, at(FRI, 19), at(MON, 7), 7, 3), ("master", 0, None, None, None, 0), ("gone", 6, None, None, None, 0)],
    )


def test_noise_share(spark, summary):
    params = spark.createDataFrame([("monitoringserver ", "WEB02"), ("SQLInstanceName", "elsewhere")], "paramName string, paramValue string")
    same(usage.monitoring_noise_share(summary, params), [("SALES", 9, 4, 0, 4 / 9), ("hr", 7, 5, 0, 5 / 7)])
