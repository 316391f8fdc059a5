"""Text quality by random-indexing word vectors and a small neural network.

Every word has a fixed random index vector. A word's own vector is the sum of the index vectors
of its neighbours over the whole corpus, so words used alike lie close together. A
document is the mean of its words' vectors and their spread. A network of two layers turns that
into a probability, and a temperature found on documents it was not fitted on makes the
probability honest.

Words share ``BUCKETS`` vectors by hash, so the table of vectors has a fixed size of
1 MB and is sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditflow.llm.common import labelled_sample, utf8

BUCKETS = 8192
DIMENSIONS = 32
NEIGHBOURS = 2
SEED = 11
# Labelled documents the network is fitted on, at most; every fifth of them sets the temperature.
SAMPLE_ROWS = 20_000
HIDDEN = 24
# Bytes of text worked on at once.
BYTES_AT_ONCE = 1 << 20
# Rows of the vector table that travel together while it is summed.
TABLE_PART = 256

# 0 for white space and control characters, 1 for letters and all beyond ASCII, 2 for digits, 3 for other marks.
KIND = np.array([1 if b >= 128 or chr(b).isalpha() else 2 if chr(b).isdigit() else 3 if b > 32 and b != 127 else 0 for b in range(256)], dtype=np.uint8)


def pieces(texts: Iterable[bytes | None]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """The texts as groups of ``BYTES_AT_ONCE``, with each piece's row; longer texts are cut between words."""
    rows, group, size = [], [], 0
    for row, text in enumerate(texts):
        rest = text or b""
        while rest:
            cut = len(rest) if len(rest) <= BYTES_AT_ONCE else rest.rfind(b" ", 0, BYTES_AT_ONCE) + 1 or BYTES_AT_ONCE
            if size + cut > BYTES_AT_ONCE and group:
                yield np.array(rows), group
                rows, group, size = [], [], 0
            rows.append(row)
            group.append(rest[:cut])
            size += cut
            rest = rest[cut:]
    if group:
        yield np.array(rows), group


def word_buckets(group: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each word, number or run of marks, upper case kept apart, and the piece it is from."""
    data = np.frombuffer(b" ".join(group), dtype=np.uint8)
    kind = KIND[data]
    starts = np.flatnonzero(np.diff(kind, prepend=0) != 0)
    if not len(starts):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    lengths = np.diff(starts, append=len(data))
    random = np.random.default_rng(SEED)
    letters, places = random.integers(1, 2**63, 256, dtype=np.uint64), random.integers(1, 2**63, 64, dtype=np.uint64) | 1
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    hashes = np.add.reduceat(letters[data[starts[0] :]] * places[place & 63], starts - starts[0])
    words = kind[starts] > 0
    ends = np.cumsum([len(piece) + 1 for piece in group])
    return (hashes[words] % BUCKETS).astype(np.int64), np.searchsorted(ends, starts[words], side="right")


def index_vectors() -> np.ndarray:
    """Sparse random vectors of -1, 0 and 1, the same everywhere."""
    return np.random.default_rng(SEED).choice(np.array([-1, 0, 0, 0, 1], dtype=np.float32), (BUCKETS, DIMENSIONS))


def add_contexts(table: np.ndarray, index: np.ndarray, buckets: np.ndarray, piece: np.ndarray) -> None:
    """Add to each word's vector the index vectors of its neighbours in the same text."""
    context = np.zeros((len(buckets), DIMENSIONS), dtype=np.float32)
    for away in range(1, min(NEIGHBOURS, len(buckets) - 1) + 1):
        same = (piece[away:] == piece[:-away])[:, None]
        context[away:] += index[buckets[:-away]] * same
        context[:-away] += index[buckets[away:]] * same
    for d in range(DIMENSIONS):
        table[:, d] += np.bincount(buckets, context[:, d], BUCKETS)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit vectors of all word buckets, learned from every text of ``docs``."""
    schema = "part int, sums binary"

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, index = np.zeros((BUCKETS, DIMENSIONS)), index_vectors()
        for batch in batches:
            for _, group in pieces(text.as_py() for text in batch.column(0)):
                add_contexts(table, index, *word_buckets(group))
        parts = table.astype(np.float32).reshape(-1, TABLE_PART * DIMENSIONS)
        yield pa.RecordBatch.from_pydict({"part": pa.array(range(len(parts)), pa.int32()), "sums": [part.tobytes() for part in parts]})

    def total(part: pa.Table) -> pa.Table:
        sums = np.sum([np.frombuffer(own, dtype=np.float32) for own in part.column("sums").to_pylist()], axis=0, dtype=np.float64)
        return pa.table({"part": part.column("part")[:1], "sums": pa.array([sums.astype(np.float32).tobytes()])})

    rows = docs.select(utf8(F.col("text"))).mapInArrow(contexts, schema).groupBy("part").applyInArrow(total, schema).collect()
    table = np.zeros((BUCKETS, DIMENSIONS), dtype=np.float32)
    for row in rows:
        table[row["part"] * TABLE_PART : (row["part"] + 1) * TABLE_PART] = np.frombuffer(row["sums"], dtype=np.float32).reshape(-1, DIMENSIONS)
    # The direction that all words share says nothing about any of them.
    unit = table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-6)
    unit -= unit.mean(axis=0)
    return unit / np.maximum(np.linalg.norm(unit, axis=1, keepdims=True), 1e-6)


def pooled(texts: Iterable[bytes | None], rows: int, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of the word vectors of each text; zeros for a text without words."""
    sums, squares, counts = np.zeros((rows, DIMENSIONS)), np.zeros((rows, DIMENSIONS)), np.zeros(rows)
    for owners, group in pieces(texts):
        buckets, piece = word_buckets(group)
        if len(buckets):
            first = np.flatnonzero(np.diff(piece, prepend=-1))
            own, words = owners[piece[first]], vectors[buckets]
            np.add.at(sums, own, np.add.reduceat(words, first))
            np.add.at(squares, own, np.add.reduceat(words * words, first))
            np.add.at(counts, own, np.diff(first, append=len(piece)))
    n = np.maximum(counts, 1)[:, None]
    mean = sums / n
    return np.hstack([mean, np.sqrt(np.maximum(squares / n - mean**2, 0))])


@dataclass
class QualityModel:
    """Word vectors, scaling of the pooled features, two layers and a temperature."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    temperature: float

    def score(self, features: np.ndarray) -> np.ndarray:
        return probability(logits((features - self.centre) / self.scale, self.layers)[0] / self.temperature)


def logits(x: np.ndarray, layers: tuple) -> tuple[np.ndarray, np.ndarray]:
    first, bias, second, offset = layers
    hidden = np.tanh(x @ first + bias)
    return hidden @ second + offset, hidden


def probability(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, steps: int = 600, rate: float = 0.01, decay: float = 1e-4) -> tuple:
    """Two layers fitted to the 0/1 labels ``y`` by gradient steps over all rows."""
    random = np.random.default_rng(SEED)
    share = np.clip(y.mean(), 0.01, 0.99)
    params = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.array(np.log(share / (1 - share)))]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    for step in range(1, steps + 1):
        logit, hidden = logits(x, tuple(params))
        miss = (probability(logit) - y) / len(y)
        back = np.outer(miss, params[2]) * (1 - hidden**2)
        gradients = [x.T @ back + decay * params[0], back.sum(axis=0), hidden.T @ miss + decay * params[2], miss.sum()]
        for k, gradient in enumerate(gradients):
            mean, square = 0.9 * moments[k][0] + 0.1 * gradient, 0.999 * moments[k][1] + 0.001 * gradient**2
            moments[k] = mean, square
            params[k] = params[k] - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return tuple(params)


def best_temperature(logit: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the logits under which the labels are likeliest."""
    if not len(y):
        return 1.0
    choices = np.geomspace(0.25, 8, 61)
    loss = [-np.mean(np.log(np.where(y == 1, probability(logit / t), 1 - probability(logit / t)) + 1e-12)) for t in choices]
    return float(choices[int(np.argmin(loss))])


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Quality model: word vectors from all of ``docs``, the network from the ``quality`` flag of ``labels``.

    Without labels every score is one half.
    """
    vectors = word_vectors(docs)

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series(list(pooled(texts, len(texts), vectors)), dtype="object")

    rows = labelled_sample(docs, labels, "quality", sample_rows).select("doc_id", "flag", features(utf8(F.col("text"))).alias("x")).toPandas()
    rows = rows.sort_values("doc_id")
    width = 2 * DIMENSIONS
    if rows.empty:
        return QualityModel(vectors, np.zeros(width), np.ones(width), (np.zeros((width, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), 0.0), 1.0)
    x, y = np.stack(rows["x"]), rows["flag"].to_numpy()
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = (x - centre) / scale
    held = np.arange(len(y)) % 5 == 4
    layers = fit_network(x[~held], y[~held])
    return QualityModel(vectors, centre, scale, layers, best_temperature(logits(x[held], layers)[0], y[held]))


def quality(model: QualityModel, text: Column) -> Column:
    """Probability that a text is of good quality; null and empty texts are scored as texts without words."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(pooled(texts, len(texts), model.vectors)))

    return score(utf8(text))
