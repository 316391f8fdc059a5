"""Toxicity severity by cumulative-link ordinal regression on the words of a text.

Severity is an ordered grade: 0 is clean, higher is worse. One weight per word is
shared by all thresholds between grades::

    P(grade > k) = sigmoid(score - threshold_k)      score = sum of the weights of the text's words

The expected severity is the sum of these probabilities. The model is fitted on a
bounded sample of labelled documents and applied to every document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditflow.llm.common import labelled_sample, utf8

# Labelled documents the model is fitted on, and words it weighs, at most.
SAMPLE_ROWS = 20_000
MODEL_WORDS = 4096
# A word is weighed once this many sampled documents hold it, and its share among toxic documents
# lies this many standard errors from that among others; chance alone hardly ever does that.
LEAST_DOCS = 3
LEAST_Z = 4.0
# A word whose share among flagged documents lies this many standard errors above that among others marks severity.
MARKER_Z = 8.0
# Distinct marker words from which a flagged document has grade 2, 3.
GRADE_MARKERS = (3, 6)
# A document is toxic when grades above 0 are at least this likely together.
TOXIC = 0.5

WORD = re.compile(rb"[a-z\x80-\xff]+")


def words_in(text: bytes | None) -> set[bytes]:
    """Distinct words of letters; A-Z count as a-z."""
    return set(WORD.findall((text or b"").lower()))


@dataclass
class SeverityModel:
    weights: dict[bytes, float]
    thresholds: np.ndarray

    def above(self, text: bytes | None) -> np.ndarray:
        """Probability of a grade above 0, above 1, and so on."""
        score = sum(self.weights[word] for word in self.weights.keys() & words_in(text))
        return sigmoid(score - self.thresholds)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def fit_ordinal(rows: np.ndarray, features: np.ndarray, grades: np.ndarray, n_features: int, steps: int = 400, decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and increasing thresholds of the cumulative-link model, by gradient steps.

    ``rows`` and ``features`` list which row has which feature. ``decay`` shrinks
    weights the labels give little reason for.
    """
    above = grades[:, None] > np.arange(max(1, grades.max(initial=0)))[None, :]
    share = np.clip(above.mean(axis=0), 1e-4, 1 - 1e-4)
    params = np.concatenate([np.zeros(n_features), np.log((1 - share) / share)])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        weights, thresholds = params[:n_features], params[n_features:]
        score = np.bincount(rows, weights[features], len(grades))
        # The chance of a grade is the difference of two neighbouring curves.
        curves = np.hstack([np.ones((len(grades), 1)), sigmoid(score[:, None] - thresholds), np.zeros((len(grades), 1))])
        slopes = curves * (1 - curves)
        at = np.arange(len(grades))
        chance = np.maximum(curves[at, grades] - curves[at, grades + 1], 1e-9)
        pull = (slopes[at, grades] - slopes[at, grades + 1]) / chance
        lift = np.zeros((len(grades), curves.shape[1]))
        lift[at, grades] -= slopes[at, grades] / chance
        lift[at, grades + 1] += slopes[at, grades + 1] / chance
        gradient = np.concatenate([np.bincount(features, pull[rows], n_features) / len(grades) - decay * weights, lift[:, 1:-1].mean(axis=0)])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        params = params + 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        params[n_features:] = np.maximum.accumulate(params[n_features:] + 1e-6 * np.arange(len(thresholds)))
    return params[:n_features], params[n_features:]


def fit_severity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, model_words: int = MODEL_WORDS) -> SeverityModel:
    """Severity model from the ``toxic`` flag of ``labels``.

    The flag tells toxic from clean. Among toxic documents the grade rises with the
    number of different marker words, words far more common in toxic documents.
    Without labels of both kinds no word has a weight, and severity is near 0.
    """

    @F.pandas_udf("array<binary>")
    def words(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(words_in(text)) for text in texts], dtype="object")

    sample = labelled_sample(docs, labels, "toxic", sample_rows).select("doc_id", "flag", words(utf8(F.col("text"))).alias("words")).persist()
    sizes = dict(sample.groupBy("flag").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        sample.unpersist()
        return SeverityModel({}, np.array([10.0]))
    held = F.count("*")
    with_flag = F.sum("flag")
    share = held / (toxic + clean)
    z = (with_flag / toxic - (held - with_flag) / clean) / F.sqrt(share * (1 - share) * (1 / toxic + 1 / clean) + 1e-12)
    known = (
        sample.select("flag", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(held.alias("held"), z.alias("z"))
        .where((F.col("held") >= LEAST_DOCS) & (F.abs("z") >= LEAST_Z))
        .orderBy(F.abs("z").desc(), "word")
        .limit(model_words)
        .collect()
    )
    index = {bytes(row["word"]): k for k, row in enumerate(known)}

    @F.pandas_udf("array<int>")
    def positions(words: pd.Series) -> pd.Series:
        return pd.Series([[index[word] for word in own if word in index] for own in words], dtype="object")

    fitted = sample.select("flag", positions("words").alias("features")).toPandas()
    sample.unpersist()
    counts = fitted["features"].map(len).to_numpy()
    rows = np.repeat(np.arange(len(fitted)), counts)
    features = np.concatenate([[], *fitted["features"]]).astype(np.int64)
    marker = np.array([row["z"] >= MARKER_Z for row in known], dtype=float)
    markers = np.bincount(rows, marker[features], len(fitted))
    grades = fitted["flag"].to_numpy() * (1 + np.searchsorted(GRADE_MARKERS, markers, side="right"))
    weights, thresholds = fit_ordinal(rows, features, grades, len(known))
    return SeverityModel({word: float(weights[k]) for word, k in index.items()}, thresholds)


def severity(model: SeverityModel, text: Column) -> Column:
    """Struct of ``severity`` (expected grade), ``grade`` (nearest whole grade) and ``toxic``."""

    @F.pandas_udf("struct<severity: double, grade: int, toxic: boolean>")
    def score(texts: pd.Series) -> pd.DataFrame:
        above = np.array([model.above(text) for text in texts]).reshape(len(texts), -1)
        expected = above.sum(axis=1)
        return pd.DataFrame({"severity": expected, "grade": np.rint(expected).astype("int32"), "toxic": above[:, 0] >= TOXIC})

    return score(utf8(text))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``severity``, ``grade`` and ``toxic`` of every row; a null or empty text has no words."""
    return docs.select("doc_id", severity(fit_severity(docs, labels), F.col("text")).alias("found")).select("doc_id", "found.*")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not toxic, unchanged."""
    return docs.where(~severity(fit_severity(docs, labels), F.col("text"))["toxic"])
