"""A quality classifier learned from trusted good documents and unlabelled text.

Positive-unlabelled learning: the model minimises the non-negative unbiased
risk, which needs the trusted positives, the whole corpus as unlabelled text and
the share of good documents in it, estimated from both. A text is described by
the bins of a few measures of its form. All documents enter the fit as counts per
combination of bins, so the corpus is counted by Spark and the fit stays small.

An empty or missing text has bins of its own and gets a score like any other.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

# Upper edges of the bins of each measure; values above the last edge have a bin too.
BINS = {
    "symbols": (0.01, 0.03, 0.06, 0.12, 0.25),       # share of characters that are neither letters, digits, spaces nor usual punctuation
    "capitals": (0.05, 0.12, 0.3, 0.6),              # share of capitals among ASCII letters
    "digits": (0.02, 0.1, 0.3),                      # share of digits
    "distinct": (0.15, 0.3, 0.5, 0.7),               # distinct words per word
    "repeats": (0.02, 0.1, 0.3),                     # share of words that repeat the word before
    "word_length": (2.5, 4.0, 6.0, 8.0, 12.0),       # mean bytes per word
    "exclamations": (0.002, 0.01, 0.04),             # share of exclamation and question marks
    "words": (3, 20, 80),                            # length of the text in words
}
_CLASSES = np.full(256, 0)
for _kind, _bytes in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b"!?", b"#$%&*+/<=>@[\\]^_`{|}~"), 1):
    _CLASSES[list(_bytes)] = _kind


def measures(text: str) -> list[float]:
    """The values behind the bins, in the order of ``BINS``."""
    raw = text.encode()
    counts = np.bincount(_CLASSES, weights=np.bincount(np.frombuffer(raw, np.uint8), minlength=256), minlength=6)
    words, size = raw.split(), max(len(raw), 1)
    n = max(len(words), 1)
    return [counts[5] / size, counts[1] / max(counts[1] + counts[2], 1), counts[3] / size, len(set(words)) / n, sum(map(eq, words, words[1:])) / n, sum(map(len, words)) / n, counts[4] / size, len(words)]


@F.pandas_udf(ArrayType(IntegerType()))
def form_bins(texts: pd.Series) -> pd.Series:
    """The bin of each measure of a text."""
    values = np.array([measures(t or "") for t in texts], dtype=float).reshape(-1, len(BINS))
    bins = [np.searchsorted(edges, values[:, i]) for i, edges in enumerate(BINS.values())]
    return pd.Series(list(np.stack(bins, axis=1).astype(np.int32)))


@dataclass(frozen=True)
class QualityModel:
    """An additive model over bins: a bias and a weight for each bin of each measure."""

    bias: float
    weights: tuple[tuple[float, ...], ...]
    prior: float

    def score(self, bins: Column) -> Column:
        """Probability that a document with these bins is good."""
        total = F.lit(self.bias)
        for i, weights in enumerate(self.weights):
            total = total + F.array(*map(F.lit, weights))[bins[i]]
        return 1 / (1 + F.exp(-total))


def class_prior(positive: np.ndarray, unlabelled: np.ndarray, ranking: np.ndarray) -> float:
    """Share of good documents among the unlabelled.

    Over any set of documents the unlabelled hold at least their share of good
    ones, so the smallest ratio of both distributions bounds it. Sets are taken in
    the order of ``ranking``, from half of the positives on, where chance is small.
    """
    order = np.argsort(-ranking, kind="stable")
    p, u = np.cumsum(positive[order]) / positive.sum(), np.cumsum(unlabelled[order]) / unlabelled.sum()
    return float(np.clip(np.min(u[p >= 0.5] / p[p >= 0.5]), 0.05, 0.98))


def minimise_risk(x: np.ndarray, positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.05, decay: float = 1e-4) -> np.ndarray:
    """Weights of a linear model on ``x`` with the least non-negative unbiased risk, found by Adam.

    Where the estimated risk on negatives falls below zero, the step goes
    against it, which keeps the model from fitting single unlabelled rows.
    """
    p, u = positive / positive.sum(), unlabelled / unlabelled.sum()
    w, m, v = np.zeros(x.shape[1]), np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for t in range(1, steps + 1):
        s = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        loss_as_negative = -np.log1p(-np.clip(s, 0, 1 - 1e-12))
        negative_risk = (u - prior * p) @ loss_as_negative
        negative_gradient = x.T @ ((u - prior * p) * s)
        gradient = x.T @ (prior * p * (s - 1)) + negative_gradient if negative_risk >= 0 else -negative_gradient
        gradient = gradient + decay * w
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        w -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return w


def fit_quality(bins: DataFrame, positives: DataFrame) -> QualityModel:
    """Fit on ``bins`` (``doc_id, bins``) of the corpus and the ``doc_id`` of trusted good documents.

    All rows count. Without any trusted or any other document, every text scores 0.5.
    """
    marked = bins.join(positives.select("doc_id", F.lit(1).alias("good")), "doc_id", "left")
    cells = marked.groupBy("bins").agg(F.count("good").alias("positive"), F.count("*").alias("unlabelled")).collect()
    sizes = [len(edges) + 1 for edges in BINS.values()]
    positive = np.array([c.positive for c in cells], dtype=float)
    unlabelled = np.array([c.unlabelled for c in cells], dtype=float)
    if not positive.sum():
        return QualityModel(0.0, tuple((0.0,) * n for n in sizes), 0.5)
    offsets = np.cumsum([0, *sizes[:-1]])
    x = np.zeros((len(cells), sum(sizes) + 1))
    x[:, -1] = 1
    for row, cell in enumerate(cells):
        x[row, offsets + np.array(cell.bins)] = 1
    prior = class_prior(positive, unlabelled, (positive + 0.5) / (unlabelled + 1))
    w = minimise_risk(x, positive, unlabelled, prior)
    return QualityModel(float(w[-1]), tuple(tuple(w[o : o + n].tolist()) for o, n in zip(offsets, sizes, strict=True)), prior)
