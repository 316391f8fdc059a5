"""Every job with reference SQL returns exactly the rows the SQL states.

Run on the smallest tables and on the odd tables (NULLs, repeated rows,
repeated keys). Rows are compared as multisets.
"""

from __future__ import annotations

import pytest

from auditflow.jobs import checks, collection, reporting
from auditflow.jobs.reference_sql import reference_sql, reference_sql_names
from compare import diff, duck, rows_of_spark, rows_of_sql

JOBS = {}
for module in (reporting, checks, collection):
    for name in reference_sql_names():
        if hasattr(module, name) and name not in JOBS:
            JOBS[name] = getattr(module, name)


def test_every_reference_has_a_job():
    assert set(reference_sql_names()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, tables, name):
    tables_dir = request.getfixturevalue(tables)
    got = rows_of_spark(JOBS[name](spark, tables_dir))
    want = rows_of_sql(duck(tables_dir), reference_sql(name))
    assert got == want, diff(got, want)
