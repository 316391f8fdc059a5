"""Reference SQL of the deterministic jobs, for checking their results.

Each ``sql/<job>.sql`` file states in plain SQL what the job of the same name
returns, over the five audit tables registered as views under their own names.
The tests run these statements in an embedded SQL engine on small tables and
compare the rows with the Spark job's.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """SQL text of job ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
