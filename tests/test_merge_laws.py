"""Laws of the additive summary merge, on generated rows with spelling variants.

Names are made up for the test; they differ only in case, trailing spaces and accents.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from auditflow.operators.rollup import merge_summary
from auditflow.schemas import SUMMARY

NAMES = ["Sales", "sales ", "SALES", "Säles"]
HOSTS = ["web01", "WEB01 ", "wéb01"]
ROW = st.tuples(
    st.integers(0, 3).map(lambda h: dt.datetime(2024, 3, 1, h)),
    st.sampled_from(NAMES),
    st.sampled_from(HOSTS),
    st.sampled_from(["u", "U ", ""]),
    st.sampled_from(["", "app", "APP"]),
    st.integers(1, 3_000_000_000),
)


def as_rows(df):
    return sorted(tuple(r) for r in df.collect())


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(stored=st.lists(ROW, max_size=8), d1=st.lists(ROW, max_size=8), d2=st.lists(ROW, max_size=8))
def test_merge_is_additive_and_order_free(spark, stored, d1, d2):
    base = merge_summary(spark.createDataFrame(stored, SUMMARY), spark.createDataFrame([], SUMMARY))
    a, b = spark.createDataFrame(d1, SUMMARY), spark.createDataFrame(d2, SUMMARY)
    one_by_one = merge_summary(merge_summary(base, a), b)
    other_order = merge_summary(merge_summary(base, b), a)
    together = merge_summary(base, a.unionByName(b))
    assert as_rows(one_by_one) == as_rows(other_order) == as_rows(together)
    total = sum(r[-1] for r in stored + d1 + d2)
    assert sum(r[-1] for r in as_rows(one_by_one)) == total
    keys = [(r[0], *[x.rstrip(" ").lower() for x in r[1:5]]) for r in as_rows(one_by_one)]
    assert len(keys) == len(set(keys))
