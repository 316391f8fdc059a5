"""Tables and procedures that statements name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditflow.functions.grouping import fold_group
from auditflow.functions.names import fold
from auditflow.operators.statements import QUOTED, executed

LETTER = r"[\p{L}\p{N}_@#$]"
PART = rf"(?:{LETTER}++|\[[^\]]*+\])"
# Literals and comments, whichever opens first; unclosed ones run to the end.
SILENT = rf"(?s){QUOTED}|--[^\r\n]*+|/\*.*?(?:\*/|\z)"
# The name after a word that takes a table or procedure; inner parts may be empty.
NAMED = rf"(?i)(?<!{LETTER})(?:FROM|JOIN|INTO|UPDATE|EXECUTE|EXEC)(?!{LETTER})\s*({PART}(?:\.+{PART})*)"


def objects_of(text: Column) -> Column:
    """Different objects that a statement names, in lower case without brackets; variables and temporary tables don't count."""
    code = F.regexp_replace(executed(text), SILENT, " ")
    names = F.transform(F.regexp_extract_all(code, F.lit(NAMED), F.lit(1)), lambda name: F.lower(F.translate(name, "[]", "")))
    return F.filter(F.array_distinct(names), lambda name: ~name.rlike("^[@#]"))


def object_usage(audit: DataFrame) -> DataFrame:
    """Events, different logins and last use of each ``object`` of a database. Rows without a text are left out."""
    rows = audit.where(F.col("TextData").isNotNull()).select(
        "DatabaseName", F.explode(objects_of(F.col("TextData"))).alias("object"), fold("LoginName").alias("login"), "StartTime"
    )
    return fold_group(
        rows,
        ["DatabaseName"],
        keys=["object"],
        carry=["login"],
        pre=[F.count(F.lit(1)).alias("rows"), F.max("StartTime").alias("last")],
        post=[F.sum("rows").alias("events"), F.count_distinct("login").alias("logins"), F.max("last").alias("last_seen")],
    ).select("DatabaseName", "object", "events", "logins", "last_seen")
