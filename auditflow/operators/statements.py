"""Statement texts grouped by pattern: what is done in each database, without the literal values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditflow.functions.grouping import fold_group
from auditflow.functions.names import fold

# The inside of a quoted literal, in which '' stands for one quote; an unclosed one runs to the end.
QUOTED = r"'([^']*+(?:''[^']*+)*+)'?+"
PREPARED = rf"(?i)^exec sp_executesql N{QUOTED}"
# A number touches no character that a name may hold.
NUMBER = r"(?<![0-9.\p{L}_@#$])[0-9][0-9.]*+(?![\p{L}_@#$])"


def executed(text: Column) -> Column:
    """The statement inside an ``sp_executesql`` call; any other text as it is."""
    inner = F.replace(F.regexp_extract(text, PREPARED, 1), F.lit("''"), F.lit("'"))
    return F.when(text.rlike(PREPARED), inner).otherwise(text)


def statement_pattern(text: Column) -> Column:
    """``text`` in lower case with ``?`` for each literal, number and list of them, and single spaces.

    A statement sent through ``sp_executesql`` counts as the statement inside.
    """
    out = executed(text)
    for found, shown in [(QUOTED, "?"), (NUMBER, "?"), (r"[ \t\r\n]+", " ")]:
        out = F.regexp_replace(out, found, shown)
    return F.regexp_replace(F.lower(F.trim(out)), r"\?(?: *, *\?)++", "?")


def statement_patterns(audit: DataFrame) -> DataFrame:
    """Events, logins and first and last use per database and statement pattern.

    Rows without a text are left out. Events of one login count together before the
    shuffle, so a statement that runs all the time is no hot key.
    """
    rows = audit.where(F.col("TextData").isNotNull()).select(
        "DatabaseName", statement_pattern(F.col("TextData")).alias("pattern"), fold("LoginName").alias("login"), "StartTime"
    )
    return fold_group(
        rows,
        ["DatabaseName"],
        keys=["pattern"],
        carry=["login"],
        pre=[F.count(F.lit(1)).alias("rows"), F.min("StartTime").alias("first"), F.max("StartTime").alias("last")],
        post=[
            F.sum("rows").alias("events"),
            F.count_distinct("login").alias("logins"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        ],
    ).select("DatabaseName", "pattern", "events", "logins", "first_seen", "last_seen")
