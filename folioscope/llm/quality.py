"""Text quality by a generalised additive model with pairwise interactions."""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = (
    "log_words", "word_length", "upper_share", "digit_share", "symbol_share", "stop_share", "wide_share",
    "distinct_words", "repeated_words", "top_word_share", "distinct_lines", "log_line_length",
)

_BYTE = np.arange(256)
_UPPER = (_BYTE >= 65) & (_BYTE <= 90)
_DIGIT = (_BYTE >= 48) & (_BYTE <= 57)
_STOP = np.isin(_BYTE, list(b".,;:?!'\"()-"))
_SYMBOL = (_BYTE > 32) & (_BYTE < 127) & ~_STOP & ~_DIGIT & ~_UPPER & ~((_BYTE >= 97) & (_BYTE <= 122))
_CLASSES = np.stack([_UPPER, _DIGIT, _SYMBOL, _STOP, _BYTE >= 128], axis=1).astype(np.float64)


def text_features(text: bytes | None) -> np.ndarray:
    """The values of ``FEATURES`` for a whole UTF-8 text; all 0 for a text without words."""
    words = (text or b"").split()
    if not words:
        return np.zeros(len(FEATURES))
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASSES / len(text)
    counts: dict[bytes, int] = {}
    for w in words:
        counts[w] = counts.get(w, 0) + 1
    same = sum(map(bytes.__eq__, words, words[1:]))
    lines, n = text.split(b"\n"), len(words)
    return np.array([
        np.log1p(n), sum(map(len, words)) / n, *shares,
        len(counts) / n, same / n, max(counts.values()) / n, len(set(lines)) / len(lines), np.log1p(len(text) / len(lines)),
    ])


@dataclass
class AdditiveModel:
    """A lookup table for each feature and for each chosen pair of features.

    The log-odds of a row are the intercept plus one table entry for each of
    its bins and each of its pairs of bins.
    """

    edges: list[np.ndarray]
    intercept: float
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``values``."""
        bins = [np.searchsorted(e, values[:, i], side="right") for i, e in enumerate(self.edges)]
        total = np.full(len(values), self.intercept)
        for table, b in zip(self.tables, bins, strict=True):
            total += table[b]
        for (i, j), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[bins[i], bins[j]]
        return 1 / (1 + np.exp(-total))


def _best_cut(grad: np.ndarray, hess: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins; place 0 if none helps."""
    g, h = np.cumsum(grad), np.cumsum(hess)
    gain = g[:-1] ** 2 / (h[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + 1) - g[-1] ** 2 / (h[-1] + 1)
    at = int(np.argmax(gain)) if len(gain) else 0
    return (float(gain[at]), at + 1) if len(gain) and gain[at] > 1e-9 else (0.0, 0)


def _leaf(grad: np.ndarray, hess: np.ndarray) -> float:
    return float(grad.sum() / (hess.sum() + 1.0))


def _tree(grad: np.ndarray, hess: np.ndarray) -> np.ndarray:
    """A tree of up to four leaves over one feature's bins, as a table."""
    out, (_, cut) = np.zeros(len(grad)), _best_cut(grad, hess)
    for a, b in ((0, cut), (cut, len(grad))):
        if a < b:
            inner = a + _best_cut(grad[a:b], hess[a:b])[1]
            for c, d in ((a, inner), (inner, b)):
                if c < d:
                    out[c:d] = _leaf(grad[c:d], hess[c:d])
    return out


def _pair_tree(grad: np.ndarray, hess: np.ndarray) -> tuple[float, np.ndarray]:
    """A tree that cuts one feature and then each side by the other; its gain and table."""
    best = (0.0, np.zeros(grad.shape))
    for turned in (False, True):
        g, h = (grad.T, hess.T) if turned else (grad, hess)
        for cut in range(1, len(g)):
            gain, table = 0.0, np.zeros(g.shape)
            for side in (slice(0, cut), slice(cut, None)):
                left, right = g[side].sum(axis=0), h[side].sum(axis=0)
                more, at = _best_cut(left, right)
                gain += more
                for part in (slice(0, at), slice(at, None)):
                    if left[part].size:
                        table[side, part] = _leaf(left[part], right[part])
            if gain > best[0]:
                best = (gain, table.T if turned else table)
    return best


def fit_additive_model(
    values: np.ndarray, labels: np.ndarray, bins: int = 24, rounds: int = 120, pairs: int = 4, rate: float = 0.15
) -> AdditiveModel:
    """Boost shallow trees on one feature after another, then on the strongest pairs.

    Each round visits every feature in turn, so that no feature takes over what
    a related one explains. Without rows the model scores 0.5; with rows of one label
    only, it scores the smoothed share of that label.
    """
    edges = [np.unique(np.quantile(values[:, i], np.linspace(0, 1, bins + 1)[1:-1])) if len(values) else np.zeros(0) for i in range(values.shape[1])]
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges])
    if len(np.unique(labels)) < 2:
        return model
    at = [np.searchsorted(e, values[:, i], side="right") for i, e in enumerate(edges)]
    total = np.full(len(values), model.intercept)

    def slopes():
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            grad, hess = (np.bincount(at[i], x, len(table)) for x in slopes())
            step = rate * _tree(grad, hess)
            table += step
            total += step[at[i]]

    def grid(i, j):
        shape = (len(model.tables[i]), len(model.tables[j]))
        return [np.bincount(at[i] * shape[1] + at[j], x, shape[0] * shape[1]).reshape(shape) for x in slopes()]

    gains = sorted(((_pair_tree(*grid(i, j))[0], i, j) for i, j in combinations(range(len(edges)), 2)), reverse=True)
    model.pairs = [(i, j) for gain, i, j in gains[:pairs] if gain > 0]
    model.pair_tables = [np.zeros((len(model.tables[i]), len(model.tables[j]))) for i, j in model.pairs]
    for _ in range(rounds // 4):
        for (i, j), table in zip(model.pairs, model.pair_tables, strict=True):
            step = rate * _pair_tree(*grid(i, j))[1]
            table += step
            total += step[at[i], at[j]]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> AdditiveModel:
    """Fit the model on the texts of ``docs`` that ``labels(doc_id, label)`` marks 0 or 1.

    The sample is bounded: at most ``max_rows`` labelled documents, chosen by a
    hash of ``doc_id``. Other labels and null ids are left out; of several
    labels or texts for one id, the smallest counts.
    """
    chosen = (
        labels.select(F.col("doc_id").cast("long"), F.col("label").cast("int").alias("label"))
        .filter("doc_id is not null and label in (0, 1)")
        .groupBy("doc_id").agg(F.min("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")

    def measure(batches):
        for batch in batches:
            found = [text_features(t.as_py()).tolist() for t in batch.column(1).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.list_(pa.float64())), batch.column(2)], ["doc_id", "features", "label"]
            )

    rows = (
        texts.mapInArrow(measure, "doc_id long, features array<double>, label int")
        .groupBy("doc_id").agg(F.min("features").alias("features"), F.min("label").alias("label"))
        .orderBy("doc_id").collect()
    )
    values = np.array([r.features for r in rows], float).reshape(len(rows), len(FEATURES))
    return fit_additive_model(values, np.array([r.label for r in rows], float))


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``: the probability that its text is of good quality.

    Whole texts are scored. Null and empty texts, and those of white space
    alone, share one score. Repeated rows and null ids are scored like others;
    other columns are ignored.
    """

    def run(batches):
        for batch in batches:
            values = [text_features(t.as_py()) for t in batch.column(1).cast(pa.binary())]
            scores = model.score(np.array(values).reshape(len(values), len(FEATURES)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")
