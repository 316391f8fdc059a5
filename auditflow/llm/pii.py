"""Personal data in texts: strict rules, and boosted trees that judge wider proposals.

Strict rules find e-mail addresses, IP addresses, card numbers and phone numbers. They miss data that
runs into its neighbours: a card number followed by an address is one run of digits that
fits no rule. So wider patterns propose spans, which may overlap, and gradient-boosted trees judge
each by its format and what stands around it. The trees learn to tell proposals that are strict finds
from those that break their kind's rule; proposals that keep the rule but were missed are what
they judge. A threshold calibrated on proposals they were not fitted on decides which spans are added.

All steps are DataFrame operations in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditflow.functions.session import reliable_checkpoint

KINDS = ("email", "ip", "card", "phone")

# The strict patterns, leftmost and non-overlapping. Possessive repeats and the look at the character
# before keep long runs of letters or digits from being searched again from each of their characters.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# The wider proposals: names with any letters, and numbers of a common layout wherever they stand.
PROPOSED = {
    "email": r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++@[\p{L}0-9-]++(?:\.[\p{L}0-9-]++)++",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{1,7}(?![0-9])",
    "phone": r"(?:\+[0-9]{1,3}[ .-]?)?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
}
# A text without this holds none of the kind, which spares it the slower search for places.
NEEDS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9][ -]?[0-9][ -]?[0-9][ -]?[0-9]", "phone": "[0-9]{3}|\\+[0-9]"}
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})(?:\.|$)){4}$"

# Share of true finds asked of the spans above the threshold.
PRECISION = 0.95
SPAN = "array<struct<start: int, stop: int, found: string>>"


def digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _valid(kind: str, found: Column) -> Column:
    """Whether a strict match keeps its kind's further rule."""
    if kind == "ip":
        return found.rlike(IP_PARTS)
    if kind == "card":
        return F.length(digits(found)).between(12, 19) & F.call_function("luhn_check", digits(found))
    if kind == "phone":
        return F.length(digits(found)).between(9, 15)
    return F.lit(True)


def find_spans(text: Column, pattern: str, keep: Callable[[Column], Column]) -> Column:
    """Matches that ``keep`` accepts, as ``start``, ``stop`` (code points, end exclusive) and ``found``."""
    # The text between matches and the matches in turn make up the whole text, so their lengths give the places.
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))

    def step(seen: Column, part: Column) -> Column:
        start = seen["at"] + F.length(part["gap"])
        stop = start + F.coalesce(F.length(part["found"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), stop.alias("stop"), part["found"].alias("found")))
        spans = F.when(part["found"].isNotNull() & keep(part["found"]), F.concat(seen["spans"], span)).otherwise(seen["spans"])
        return F.struct(stop.alias("at"), spans.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    return F.aggregate(parts, start, step, lambda seen: seen["spans"])


def _kind_spans(text: Column, patterns: dict[str, str], strict: bool) -> Column:
    """Spans of all kinds as (``start``, ``kind``, ``stop``, ``found``), ``kind`` by its place in ``KINDS``."""

    def of_kind(k: int, kind: str) -> Column:
        spans = find_spans(text, patterns[kind], lambda found: _valid(kind, found) if strict else F.lit(True))
        named = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(k).alias("kind"), s["stop"].alias("stop"), s["found"].alias("found")))
        none = F.array().cast("array<struct<start: int, kind: int, stop: int, found: string>>")
        return F.when(text.rlike(NEEDS[kind]), named).otherwise(none)

    return F.concat(*[of_kind(k, kind) for k, kind in enumerate(KINDS)])


def scan(docs: DataFrame) -> DataFrame:
    """``row``, ``doc_id``, the strict finds ``base`` and the ``proposed`` spans with the characters around them."""
    text = F.coalesce("text", F.lit(""))

    def with_context(span: Column) -> Column:
        before = F.when(span["start"] > 0, F.substring(text, span["start"], F.lit(1))).otherwise("")
        return span.withField("before", before).withField("after", F.substring(text, span["stop"] + 1, F.lit(2)))

    return docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.array_sort(F.transform(_kind_spans(text, STRICT, True), lambda span: span.dropFields("found"))).alias("base"),
        F.transform(_kind_spans(text, PROPOSED, False), with_context).alias("proposed"),
    )


def proposals(scanned: DataFrame) -> DataFrame:
    """One row per proposed span: ``row``, ``span``, ``strict`` and ``features``.

    ``strict`` is 1 for a strict find, 0 for a span that breaks its kind's rule, and null for one that only keeps the rule.
    """
    found, before, after = F.col("p.found"), F.col("p.before"), F.col("p.after")
    span = F.struct("p.start", "p.kind", "p.stop")
    number = digits(found)
    features = {
        **{f"is_{kind}": F.col("p.kind") == k for k, kind in enumerate(KINDS)},
        "length": F.length(found),
        "digits": F.length(number),
        "checksum": F.call_function("luhn_check", number),
        "byte_parts": found.rlike(IP_PARTS),
        "plus": found.startswith("+"),
        "breaks": F.length(F.regexp_replace(found, "[^ ().-]", "")),
        "letter_before": before.rlike(r"\p{L}"),
        "digit_before": before.rlike("[0-9]"),
        "letter_after": after.rlike(r"^\p{L}"),
        "digit_after": after.rlike("^.?[0-9]"),
    }
    rows = scanned.select("row", "base", F.explode("proposed").alias("p"))
    keeps_rule = F.array(*[_valid(kind, found) for kind in KINDS])[F.col("p.kind")]
    strict = F.when(F.array_contains("base", span), 1.0).when(~keeps_rule, 0.0)
    rows = rows.select("row", span.alias("span"), strict.alias("strict"), *[f.cast("double").alias(n) for n, f in features.items()])
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(rows).select("row", "span", "strict", "features")


def calibrated_threshold(judged: DataFrame, precision: float) -> float:
    """The lowest hundredth of ``chance`` from which at least ``precision`` of the spans, ``held`` in each row, are strict finds.

    Above 1 if there is none.
    """
    counts = judged.groupBy(F.floor(F.col("chance") * 100).alias("level")).agg(F.sum("held"), F.sum(F.col("strict") * F.col("held"))).collect()
    best, spans, true = 1.01, 0, 0.0
    for level, n, strict in sorted(counts, reverse=True):
        spans, true = spans + n, true + strict
        if true >= precision * spans:
            best = level / 100
    return best


def known_spans(rows: DataFrame) -> DataFrame:
    """All spans of ``proposals`` with a known answer, counted by ``features`` and ``strict``.

    Every fifth one is ``held`` back to calibrate the threshold; the trees are fitted on the others, ``fitted``.
    Spans of one format and surrounding share a row, so there are few rows however many spans.
    """
    held = F.pmod(F.xxhash64("row", "span"), F.lit(5)) == 0
    known = rows.where("strict is not null").select(vector_to_array("features").alias("values"), "strict", held.alias("back"))
    counted = known.groupBy("values", "strict").agg(F.count_if(~F.col("back")).alias("fitted"), F.count_if("back").alias("held"))
    return counted.select(array_to_vector("values").alias("features"), "strict", F.col("fitted").cast("double").alias("fitted"), "held")


def added_spans(scanned: DataFrame, precision: float = PRECISION) -> DataFrame:
    """``row`` and the proposed spans ``added`` to its strict ones.

    Where no proposal is a strict find, or none breaks a rule, there is nothing to learn from and none is added.
    """
    rows = proposals(scanned)
    known = reliable_checkpoint(known_spans(rows))
    fitting = known.where("fitted > 0")
    if fitting.select("strict").distinct().count() < 2:
        return rows.limit(0).select("row", F.array("span").alias("added"))
    trees = GBTClassifier(labelCol="strict", weightCol="fitted", maxIter=8, maxDepth=4, maxBins=16, seed=1).fit(fitting)

    def judged(some: DataFrame) -> DataFrame:
        return trees.transform(some).withColumn("chance", vector_to_array("probability")[1])

    threshold = calibrated_threshold(judged(known.where("held > 0")), precision)
    chosen = judged(rows.where("strict is null")).where(F.col("chance") >= threshold)
    return chosen.groupBy("row").agg(F.collect_list("span").alias("added"))


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, the strict finds ``base`` and all ``spans`` of every row, sorted by start, kind and end.

    A span is (``start``, ``kind``, ``stop``) in code points, end exclusive, with ``kind`` by its
    place in ``KINDS``. A null text counts as empty; repeated rows each give a row.
    """
    scanned = reliable_checkpoint(scan(docs))
    spans = F.array_sort(F.array_distinct(F.concat("base", F.coalesce("added", F.array().cast("array<struct<start: int, kind: int, stop: int>>")))))
    return scanned.select("row", "doc_id", "base").join(added_spans(scanned), "row", "left").select("doc_id", "base", spans.alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in square brackets; overlapping spans give one mark."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def step(seen: Column, span: Column) -> Column:
        mark = F.concat(F.lit("["), F.element_at(F.array(*map(F.lit, KINDS)), span["kind"] + 1), F.lit("]"))
        before = F.concat(seen["done"], F.substring(text, seen["at"] + 1, span["start"] - seen["at"]), mark)
        return F.struct(
            F.greatest(seen["at"], span["stop"]).alias("at"), F.when(span["start"] >= seen["at"], before).otherwise(seen["done"]).alias("done")
        )

    return F.aggregate(spans, start, step, lambda seen: F.concat(seen["done"], F.substring(text, seen["at"] + 1, F.length(text))))
