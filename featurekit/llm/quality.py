"""Document quality by a generalised additive model with pairwise interactions.

The score is a sum of looked-up values: one table per feature and one per chosen
pair of features. The tables are learned by cyclic boosting: in every round each
feature in turn gets a shallow tree fitted to the current gradients, and the
tree's leaves are added to that feature's table. The pairs that still explain
most of the rest then get their two-way tables in the same way. Scoring a
document is binning its features and adding up table cells.

Features are shares and averages over the whole text, so they don't depend on
its length: symbols, capitals, digits, separators, repeated words and lines.

Defined results: a null or empty text has all features zero and gets a score like
any other; labels of unknown documents and null labels are left out; a document
labelled twice counts once, as its lowest label; without labels of both kinds
every score is the share of good labels, or 1 without any label.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("mean_word_chars", "symbols_per_word", "separators_per_word", "marks_per_word",
            "stops_per_word", "digits_per_char", "capitals_per_letter", "repeats_next_word",
            "commonest_word", "distinct_words", "repeated_lines", "words_per_line", "worst_part")

#: Words of a part whose share of junk is looked at on its own.
PART = 64


def _count(data: bytes, letters: bytes) -> int:
    """How many bytes of data are among letters."""
    return len(data) - len(data.translate(None, letters))


def features(text: str | None) -> list[float]:
    """The values of FEATURES for one text."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return [0.0] * len(FEATURES)
    n, chars = len(words), len(data)
    lines = [line for line in data.split(b"\n") if line.strip()]
    counts = Counter(words)
    letters = _count(data, b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
    worst = 0.0
    for i in range(0, n, PART):
        part = words[i:i + PART]
        joined = b" ".join(part)
        junk = _count(joined, b"#*$%&<>{}\\^~=|!") + len(part) - len(set(part))
        worst = max(worst, junk / (len(part) + 16))
    return [
        (chars - n) / n, _count(data, b"#*$%&<>{}\\^~=") / n, _count(data, b"|") / n,
        _count(data, b"!?") / n, _count(data, b".,;:") / n, _count(data, b"0123456789") / chars,
        _count(data, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ") / max(1, letters),
        sum(map(bytes.__eq__, words, words[1:])) / n, max(counts.values()) / (n + 8),
        len(counts) / (n + 8), 1 - len(set(lines)) / len(lines), min(n / len(lines), 200.0), worst]


class AdditiveModel:
    """Sums of per-feature and per-pair tables over binned features."""

    def __init__(self, edges: list[np.ndarray], base: float):
        self.edges, self.base = edges, base
        self.tables = [np.zeros(len(e) + 1) for e in edges]
        self.pairs: dict[tuple[int, int], np.ndarray] = {}

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, values[:, i], side="right")
                         for i, e in enumerate(self.edges)], axis=1)

    def _sum(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(len(bins), self.base)
        for i, table in enumerate(self.tables):
            total += table[bins[:, i]]
        for (i, j), table in self.pairs.items():
            total += table[bins[:, i], bins[:, j]]
        return total

    def score(self, values: np.ndarray) -> np.ndarray:
        """The probability that each row is of good quality."""
        return 1 / (1 + np.exp(-self._sum(self.bins(values))))


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray, depth: int, least: float) -> np.ndarray:
    """Leaf values of the best tree of a depth over ordered bins, one value per bin."""
    total_g, total_w = gradient.sum(), weight.sum()
    leaf = np.full(len(gradient), total_g / (total_w + 1.0))
    if not depth or len(gradient) < 2:
        return leaf
    left_g, left_w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    gain = left_g ** 2 / (left_w + 1.0) + (total_g - left_g) ** 2 / (total_w - left_w + 1.0)
    gain[(left_w < least) | (total_w - left_w < least)] = -1.0
    cut = int(gain.argmax())
    if gain[cut] <= total_g ** 2 / (total_w + 1.0):
        return leaf
    return np.concatenate([_shallow_tree(gradient[:cut + 1], weight[:cut + 1], depth - 1, least),
                           _shallow_tree(gradient[cut + 1:], weight[cut + 1:], depth - 1, least)])


def fit(values: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.15,
        n_bins: int = 32, n_pairs: int = 4, pair_bins: int = 8) -> AdditiveModel:
    """Learn the tables from feature rows and their 0/1 labels."""
    share = labels.mean() if len(labels) else 1.0
    if len(labels) == 0 or share in (0.0, 1.0):
        return AdditiveModel([np.array([])] * len(FEATURES), 40.0 if share else -40.0)
    quantiles = np.linspace(0, 1, n_bins + 1)[1:-1]
    edges = [np.unique(np.quantile(values[:, i], quantiles)) for i in range(values.shape[1])]
    model = AdditiveModel(edges, float(np.log(share / (1 - share))))
    bins = model.bins(values)
    total = np.full(len(values), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            g, w = slopes()
            size = len(table)
            step = rate * _shallow_tree(np.bincount(bins[:, i], g, size),
                                        np.bincount(bins[:, i], w, size), 2, 0.5)
            table += step
            total += step[bins[:, i]]

    def grid(i: int, j: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Coarse cells of a feature pair: the cell of each row, and of each pair of bins."""
        coarse = [np.arange(len(model.tables[k])) * pair_bins // len(model.tables[k]) for k in (i, j)]
        cell = coarse[0][:, None] * pair_bins + coarse[1][None, :]
        return cell[bins[:, i], bins[:, j]], cell, np.zeros(pair_bins ** 2)

    g, w = slopes()
    gains = {}
    for i, j in combinations(range(values.shape[1]), 2):
        cells = grid(i, j)[0]
        gains[i, j] = (np.bincount(cells, g) ** 2 / (np.bincount(cells, w) + 1.0)).sum()
    chosen = {pair: grid(*pair) for pair in sorted(gains, key=gains.get, reverse=True)[:n_pairs]}
    for _ in range(rounds // 3):
        for cells, _, table in chosen.values():
            g, w = slopes()
            step = rate * np.bincount(cells, g, len(table)) / (np.bincount(cells, w, len(table)) + 1.0)
            table += step
            total += step[cells]
    model.pairs = {pair: table[cell] for pair, (_, cell, table) in chosen.items()}
    return model


def _features(docs: DataFrame) -> DataFrame:
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "features"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(compute, "doc_id long, features array<double>")


def train(docs: DataFrame, labels: DataFrame, sample_size: int = 20_000) -> AdditiveModel:
    """Fit the model on labelled documents (doc_id, quality).

    At most sample_size labels are used, chosen by a hash of the id, so that
    fitting is bounded and repeatable whatever the number of labels.
    """
    chosen = labels.filter("doc_id is not null and quality is not null") \
        .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").alias("quality")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_size)
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id")
    rows = _features(texts).join(F.broadcast(chosen), "doc_id").select("features", "quality") \
        .dropDuplicates().toPandas()
    values = np.stack(rows["features"]) if len(rows) else np.zeros((0, len(FEATURES)))
    order = np.lexsort(values.T)  # the order of rows must not change the fit
    return fit(values[order], rows["quality"].to_numpy(float)[order])


def score_quality(docs: DataFrame, model: AdditiveModel, column: str = "score") -> DataFrame:
    """docs with one more column: the probability that a document is of good quality."""

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        return pd.Series(model.score(np.array([features(t) for t in texts]).reshape(-1, len(FEATURES))))

    return docs.withColumn(column, score(F.col("text").cast("string")))
