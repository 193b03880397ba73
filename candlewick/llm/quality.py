"""A quality classifier that adds up lookup tables: a generalised additive model with
pairwise interactions.

Each document is described by a few figures about its characters, words and lines. Boosting
visits the figures in turn and lets a tree of a few leaves, on that figure alone, correct
what is still wrong; all trees on a figure add up to one table of values by bin. Pairs of
figures that explain what is left get a table over both. A document's score is the sum of its
bins' values, so it can be read off and explained table by table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.common import labelled_texts

# Labelled documents of each class that the model is fitted on, at most.
SAMPLE_PER_CLASS = 10_000
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, RATE = 60, 0.2
FIGURES = [
    "log_bytes", "letters", "digits", "spaces", "upper", "sentence_marks", "symbols", "bars", "other_bytes",
    "word_length", "distinct_words", "words_per_line", "distinct_lines", "marked_words", "short_words",
]
# The kind of each byte: 0 letter, 1 digit, 2 white space, 3 upper case, 4 mark of ordinary prose,
# 5 any other ASCII symbol, 6 vertical bar, 7 part of a character beyond ASCII.
KINDS = np.full(256, 7, np.uint8)
KINDS[:128] = 5
KINDS[[*range(97, 123)]] = 0
KINDS[[*range(48, 58)]] = 1
KINDS[[9, 10, 11, 12, 13, 32]] = 2
KINDS[[*range(65, 91)]] = 3
KINDS[[ord(c) for c in ".,;:!?'\"()-"]] = 4
KINDS[ord("|")] = 6


def text_figures(text: str) -> list[float]:
    """The FIGURES of one whole text; shares are of its bytes, words or lines."""
    raw = np.frombuffer(text.encode(), np.uint8)
    size = max(1, len(raw))
    kinds = np.bincount(KINDS[raw], minlength=8) / size
    words, lines = text.split(), text.split("\n")
    n = max(1, len(words))
    different = set(words)
    marked = sum(1 for w in different if len(w) > 2 and not (w[-1].isalnum() or w[-2].isalnum()))
    short = sum(1 for w in different if len(w) < 4)
    return [
        np.log1p(len(raw)), *kinds, len(raw) / n, len(different) / n, np.log1p(n / len(lines)),
        len(set(lines)) / len(lines), marked / max(1, len(different)), short / max(1, len(different)),
    ]


def figures(text: Column) -> Column:
    """FIGURES as an array of doubles; a null text counts as an empty one."""

    @F.pandas_udf("array<double>")
    def describe(texts: pd.Series) -> pd.Series:
        return pd.Series([text_figures(t or "") for t in texts])

    return describe(text)


def best_splits(wrong: np.ndarray, weight: np.ndarray, leaves: int = 3) -> np.ndarray:
    """A tree on one binned figure, as its value for each bin. wrong, weight: sums by bin of the
    gradient and the curvature. Splits the leaf that gains most until there are enough."""
    down, across = np.concatenate([[0], np.cumsum(wrong)]), np.concatenate([[0], np.cumsum(weight)])

    def gain(a: int, b: int) -> float:
        return (down[b] - down[a]) ** 2 / (across[b] - across[a] + 1)

    cuts = [0, len(wrong)]
    while len(cuts) <= leaves:
        options = [(gain(a, m) + gain(m, b) - gain(a, b), m) for a, b in zip(cuts, cuts[1:]) for m in range(a + 1, b)]
        if not options or max(options)[0] <= 1e-9:
            break
        cuts = sorted([*cuts, max(options)[1]])
    values = np.empty(len(wrong))
    for a, b in zip(cuts, cuts[1:]):
        values[a:b] = (down[b] - down[a]) / (across[b] - across[a] + 1)
    return values


@dataclass
class QualityModel:
    base: float
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, rows[:, i], "right") for i, e in enumerate(self.edges)], axis=1)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of good quality for rows of FIGURES."""
        total = np.full(len(rows), self.base)
        if self.edges and len(rows):
            bins = self.bins(rows)
            for i, table in enumerate(self.tables):
                total += table[bins[:, i]]
            for (i, j), table in self.pairs.items():
                total += table[pair_bins(bins, i, j)]
        return 1 / (1 + np.exp(-total))


def pair_bins(bins: np.ndarray, i: int, j: int) -> np.ndarray:
    width = BINS // PAIR_BINS
    return bins[:, i] // width * PAIR_BINS + bins[:, j] // width


def fit(rows: np.ndarray, good: np.ndarray) -> QualityModel:
    """good: 1 or 0 for each row of figures. With one class only, every score is near that
    class; without rows it is one half."""
    share = (good.sum() + 1) / (len(good) + 2)
    model = QualityModel(float(np.log(share / (1 - share))))
    if not 0 < good.sum() < len(good):
        return model
    steps = np.linspace(0, 1, BINS + 1)[1:-1]
    model.edges = [np.unique(np.quantile(rows[:, i], steps)) for i in range(rows.shape[1])]
    model.tables = [np.zeros(BINS) for _ in model.edges]
    bins, total = model.bins(rows), np.full(len(rows), model.base)

    def sums(where: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(where, good - p, n), np.bincount(where, p * (1 - p), n)

    for _ in range(ROUNDS):
        for i, table in enumerate(model.tables):
            values = RATE * best_splits(*sums(bins[:, i], BINS))
            table += values
            total += values[bins[:, i]]
    cells = {(i, j): pair_bins(bins, i, j) for i, j in combinations(range(len(model.tables)), 2)}

    def explains(pair: tuple[int, int]) -> float:
        wrong, weight = sums(cells[pair], PAIR_BINS**2)
        return float((wrong**2 / (weight + 1)).sum())

    for pair in sorted(cells, key=explains, reverse=True)[:PAIRS]:
        model.pairs[pair] = np.zeros(PAIR_BINS**2)
    for _ in range(ROUNDS // 4):
        for pair, table in model.pairs.items():
            wrong, weight = sums(cells[pair], PAIR_BINS**2)
            rows_first = best_splits(wrong.reshape(-1, PAIR_BINS).sum(1), weight.reshape(-1, PAIR_BINS).sum(1), 2)
            half = np.repeat(rows_first == rows_first[0], PAIR_BINS)  # one cut on the first figure, then cuts on the second
            values = np.empty(PAIR_BINS**2)
            for part in (half, ~half):
                if part.any():
                    inner = best_splits((wrong * part).reshape(-1, PAIR_BINS).sum(0), (weight * part).reshape(-1, PAIR_BINS).sum(0), 2)
                    values[part] = np.tile(inner, PAIR_BINS)[part]
            table += RATE * values
            total += RATE * values[cells[pair]]
    return model


def fit_quality(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fits on at most SAMPLE_PER_CLASS labelled documents of each class."""
    texts = labelled_texts(documents, labels, "quality", SAMPLE_PER_CLASS)
    rows = texts.select("label", figures(F.col("text")).alias("figures")).toPandas()
    values = np.array(rows["figures"].tolist(), float).reshape(-1, len(FIGURES))
    return fit(values, rows["label"].to_numpy(float))


def quality(text: Column, model: QualityModel) -> Column:
    """The probability that a text is of good quality; a null text counts as an empty one."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            rows = np.array([text_figures(t or "") for t in texts], float).reshape(-1, len(FIGURES))
            yield pd.Series(model.scores(rows))

    return score(text)
