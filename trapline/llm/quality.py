"""A text quality score from lookup tables: an additive model with interactions.

The model is a sum of one table per feature and one per chosen pair of
features, read at the text's bins.  The tables are learned by boosting: in
turn, each feature gets a shallow tree fitted to what the others leave over,
scaled down, and added to its table (Lou et al., "Accurate intelligible models
with pairwise interactions").  Scoring looks up and adds, for many texts at once.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("characters", "words", "word_length", "upper", "digits", "symbols", "stops", "non_ascii",
            "distinct_words", "top_word", "repeated_pairs", "line_length", "repeated_lines",
            "ended_lines", "shouted_words", "long_words")
BINS, PAIR_BINS = 32, 8
_CLASSES = {
    "upper": bytes(range(65, 91)),
    "digits": b"0123456789",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "stops": b".!?",
    "non_ascii": bytes(range(128, 256)),
}


def text_features(text: str | None) -> list[float]:
    """Shape statistics of a whole text; all zero without words."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(FEATURES)
    data = text.encode("utf-8", "surrogatepass")
    n, size = len(words), len(data)
    share = {k: (size - len(data.translate(None, chars))) / size for k, chars in _CLASSES.items()}
    counts = Counter(words)
    lines = [s for line in text.split("\n") if (s := line.strip())]
    return [float(np.log1p(size)), float(np.log1p(n)), sum(map(len, words)) / n, *share.values(),
            len(counts) / n ** 0.8, max(counts.values()) / n,
            1 - len(set(zip(words, words[1:]))) / max(1, n - 1),
            float(np.log1p(size / len(lines))), 1 - len(set(lines)) / len(lines),
            sum(s[-1] in ".!?\"'" for s in lines) / len(lines),
            sum(map(str.isupper, words)) / n, sum(len(w) > 20 for w in words) / n]


def _tree(slope: np.ndarray, curve: np.ndarray, depth: int) -> np.ndarray:
    """A tree over ordered bins: the step for each bin.  ``slope`` and
    ``curve`` are the sums of first and second derivatives in each bin."""
    total = slope.sum() / (curve.sum() + 1.0)
    if depth and len(slope) > 1:
        left, weight = slope.cumsum()[:-1], curve.cumsum()[:-1]
        right, other = slope.sum() - left, curve.sum() - weight
        gain = left ** 2 / (weight + 1.0) + right ** 2 / (other + 1.0)
        gain[(weight < 1.0) | (other < 1.0)] = -1.0
        cut = int(gain.argmax())
        if gain[cut] > slope.sum() ** 2 / (curve.sum() + 1.0):
            return np.concatenate([_tree(slope[:cut + 1], curve[:cut + 1], depth - 1),
                                   _tree(slope[cut + 1:], curve[cut + 1:], depth - 1)])
    return np.full(len(slope), total)


def _pair_tree(slope: np.ndarray, curve: np.ndarray) -> np.ndarray:
    """A tree over a grid of bins: one cut of the rows, then one of each part's
    columns.  The cut of the rows is chosen by what the column cuts gain, since
    an interaction may not show in the rows alone."""
    best, most = np.zeros_like(slope), -1.0
    for cut in range(1, len(slope)):
        steps = [_tree(slope[rows].sum(axis=0), curve[rows].sum(axis=0), 1)
                 for rows in (slice(None, cut), slice(cut, None))]
        gain = sum(float(s @ slope[rows].sum(axis=0)) for s, rows in zip(steps, (slice(None, cut), slice(cut, None))))
        if gain > most:
            most = gain
            best = np.repeat(np.stack(steps), [cut, len(slope) - cut], axis=0)
    return best


@dataclass
class AdditiveModel:
    edges: list[np.ndarray] = field(default_factory=list)
    base: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, i]) for i, e in enumerate(self.edges)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability (0 to 1) of label 1 for each row of features."""
        total = np.full(len(x), self.base)
        if self.tables:
            b = self.bins(x)
            for i, table in enumerate(self.tables):
                total += table[b[:, i]]
            c = b * PAIR_BINS // BINS
            for (i, j), grid in self.pairs.items():
                total += grid[c[:, i], c[:, j]]
        return 1 / (1 + np.exp(-total))

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, rounds: int = 150, pairs: int = 8,
            rate: float = 0.1) -> AdditiveModel:
        """Boost the single tables in turn, then those of the ``pairs`` pairs
        that explain most of what is left."""
        share = (y.sum() + 1) / (len(y) + 2)
        model = cls(base=float(np.log(share / (1 - share))))
        if len(set(y)) < 2:
            return model
        model.edges = [np.unique(np.quantile(v, np.linspace(0, 1, BINS + 1)[1:-1])) for v in x.T]
        model.tables = [np.zeros(BINS) for _ in model.edges]
        b, total = model.bins(x), np.full(len(y), model.base)
        c = b * PAIR_BINS // BINS

        def derivatives(cell: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-total))
            return (np.bincount(cell, y - p, cells), np.bincount(cell, p * (1 - p), cells))

        for _ in range(rounds):
            for i, table in enumerate(model.tables):
                step = rate * _tree(*derivatives(b[:, i], BINS), depth=2)
                table += step
                total += step[b[:, i]]
        cells, shape = PAIR_BINS ** 2, (PAIR_BINS, PAIR_BINS)
        cell = {(i, j): c[:, i] * PAIR_BINS + c[:, j] for i, j in combinations(range(x.shape[1]), 2)}

        def explained(pair: tuple[int, int]) -> float:
            slope, curve = (d.reshape(shape) for d in derivatives(cell[pair], cells))
            return float((_pair_tree(slope, curve) * slope).sum())
        for pair in sorted(cell, key=explained, reverse=True)[:pairs]:
            model.pairs[pair] = np.zeros(shape)
        for _ in range(rounds // 2):
            for pair, grid in model.pairs.items():
                slope, curve = (d.reshape(shape) for d in derivatives(cell[pair], cells))
                step = rate * _pair_tree(slope, curve)
                grid += step
                total += step.ravel()[cell[pair]]
        return model


def fit_quality_model(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      label: str = "quality", sample_rows: int = 20_000) -> AdditiveModel:
    """Train on a random sample of about ``sample_rows`` labelled documents.

    Labels are 0 or 1; null labels and labels without a document are not used.
    The sampled ids are broadcast, and the driver gets one feature row for each
    sampled text.  Without labels of both kinds every score is their share.
    """
    known = labels.where(F.col(label).isNotNull()).select(F.col(doc_id).alias("_id"), F.col(label).alias("_y"))
    share = min(1.0, sample_rows / max(1, known.count()))
    sample = F.broadcast(known.sample(share, seed=7))

    @F.pandas_udf("array<double>")
    def shape(texts):
        return texts.map(text_features)
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    rows = texts.join(sample, F.col("id") == F.col("_id")).select(shape(F.col("text")).alias("x"), "_y").collect()
    x = np.array([r["x"] for r in rows]).reshape(-1, len(FEATURES))
    return AdditiveModel.fit(x, np.array([r["_y"] for r in rows], float))


def with_quality(docs: DataFrame, model: AdditiveModel, text: str = "text",
                 name: str = "score") -> DataFrame:
    """``docs`` with the model's score of ``text``, 0 to 1, replacing a column
    of that name.  Null and empty texts are scored by their all-zero features."""
    @F.pandas_udf("double")
    def score(texts):
        x = np.array([text_features(t) for t in texts]).reshape(-1, len(FEATURES))
        return texts.__class__(model.score(x))
    return docs.withColumn(name, score(F.col(text)))
