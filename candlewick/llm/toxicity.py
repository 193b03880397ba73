"""Toxic spans and document scores from a linear-chain conditional random field.

Labels say whether a document is toxic, not where. Training therefore first labels tokens:
in toxic documents, a token is toxic if its word or its first letters occur almost only in
toxic documents, far more often than chance allows. The random field then learns from
these tokens. It scores a token by its word, prefixes and suffix and by its neighbours'
labels, so it also finds inflected forms that training never saw. A document's score is the
highest forward-backward marginal of its tokens.
"""

from __future__ import annotations

import math
import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.common import WordMemory, labelled_texts, plain_word

FEATURES = 1 << 18
# Labelled documents of each class that the model is fitted on, at most.
SAMPLE_PER_CLASS = 2000
# Characters of these documents, at most: whole texts are read by one process.
CHARACTERS_PER_CLASS = 30_000_000
# Sentences of these documents, with and without a toxic token, that are trained on at most.
SENTENCES_PER_KIND = 6000
# A chain is a sentence; longer runs of words continue as a new chain.
CHAIN = 64
# Log-likelihood ratio that a token's link with toxic documents must reach (p < 1e-6).
EVIDENCE = 25.0
# Tokens that are scored together: each takes up to 64 steps of a padded chain.
TOKENS_AT_ONCE = 40_000
SCORE = "struct<score: double, spans: array<struct<start: int, end: int>>>"


def word_features(word: str) -> list[str]:
    plain = plain_word(word)
    return [f"word {plain}", *(f"start {plain[:n]}" for n in (4, 5, 6) if len(plain) > n), f"end {plain[-3:]}"]


def feature_numbers(word: str) -> list[int]:
    return [crc32(f.encode()) % FEATURES for f in word_features(word)]


@dataclass
class Chains:
    """Token values laid out as steps x chains."""

    step: np.ndarray
    chain: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, ends: np.ndarray) -> Chains:
        """ends: whether a chain must end with this token."""
        first = np.concatenate([[True], ends[:-1]])
        at = np.arange(len(ends))
        since = at - np.maximum.accumulate(np.where(first, at, 0))
        step = since % CHAIN
        chain = np.cumsum(step == 0) - 1
        return cls(step, chain, (int(step.max()) + 1, int(chain[-1]) + 1))

    def lay(self, values: np.ndarray, rest: float) -> np.ndarray:
        out = np.full(self.shape, rest)
        out[self.step, self.chain] = values
        return out


def marginals(odds: np.ndarray, inside: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over all chains at once. odds: each step's own odds of being toxic;
    inside: which steps exist; moves: weights of going from one label to the next. Returns the
    probability that each step is toxic, and the forward and backward messages."""
    steps, n = odds.shape
    forward, backward = np.empty((steps, n, 2)), np.ones((steps, n, 2))
    for t in range(steps):
        message = forward[t - 1] @ moves if t else np.ones((n, 2))
        message[:, 1] *= odds[t]
        forward[t] = message / message.sum(axis=1, keepdims=True)
    for t in range(steps - 1, 0, -1):
        message = backward[t].copy()
        message[:, 1] *= odds[t]
        message = message @ moves.T
        backward[t - 1] = np.where(inside[t][:, None], message / message.sum(axis=1, keepdims=True), 1.0)
    toxic = forward[..., 1] * backward[..., 1]
    return toxic / (toxic + forward[..., 0] * backward[..., 0]), forward, backward


def expected_moves(odds: np.ndarray, inside: np.ndarray, moves: np.ndarray, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    """The expected number of moves from each label to each, given the messages."""
    total = np.zeros((2, 2))
    for t in range(1, len(odds)):
        after = backward[t].copy()
        after[:, 1] *= odds[t]
        pairs = forward[t - 1][:, :, None] * moves * after[:, None, :]
        pairs /= pairs.sum(axis=(1, 2), keepdims=True)
        total += pairs[inside[t]].sum(axis=0)
    return total


def ends_chain(word: str) -> bool:
    return word[-1] in ".!?"


@dataclass
class ToxicityModel:
    weights: np.ndarray
    moves: np.ndarray

    def word_value(self, word: str) -> complex:
        """The word's log odds, and as the imaginary part whether it ends a chain."""
        return complex(self.weights[0] + sum(self.weights[i] for i in feature_numbers(word)), ends_chain(word))

    def token_scores(self, values: np.ndarray, lengths: list[int]) -> np.ndarray:
        """The probability that each token is toxic. lengths: tokens in each document."""
        ends = values.imag > 0
        ends[np.cumsum(lengths) - 1] = True
        chains = Chains.of(ends)
        odds = chains.lay(np.exp(np.clip(values.real, -30, 30)), 1.0)
        inside = chains.lay(np.ones(len(values)), 0.0) > 0
        return marginals(odds, inside, np.exp(self.moves))[0][chains.step, chains.chain]


def copy_marks(words: list[str]) -> list[int]:
    """The lowest of three hashes over all neighbouring words, which near copies mostly share and
    texts with only a passage in common hardly ever do."""
    pairs = np.array([crc32(f"{a} {b}".encode()) for a, b in zip(words, words[1:])] or [0], np.uint32)
    return [int((pairs * np.uint32(k)).min()) for k in (1, 0x9E3779B1, 0x85EBCA6B)]


def toxic_evidence(texts: list[list[str]], toxic: np.ndarray) -> set[str]:
    """Words and prefixes that occur almost only in toxic documents. Of near copies with the same label
    one counts: their words are no separate evidence."""
    first = [*{(bool(label), *copy_marks(words)): i for i, (words, label) in enumerate(zip(texts, toxic))}.values()]
    texts, toxic = [texts[i] for i in first], toxic[first]
    seen = WordMemory(lambda w: word_features(w)[:-1], limit=50_000)
    in_toxic, in_plain = Counter(), Counter()
    for words in (t for t, label in zip(texts, toxic) if label):
        in_toxic.update({f for w in set(words) for f in seen[w]})
    in_toxic = {f: n for f, n in in_toxic.items() if n > 2}
    for words in (t for t, label in zip(texts, toxic) if not label):
        in_plain.update({f for w in set(words) for f in seen[w] if f in in_toxic})
    n = len(texts)
    share = toxic.sum() / n
    found = set()
    for feature, hits in in_toxic.items():
        others = in_plain[feature]
        if others > 0.02 * hits or not feature.split(" ", 1)[1]:
            continue
        ratio = 2 * hits * math.log(hits / ((hits + others) * share))
        ratio += 2 * others * math.log(others / ((hits + others) * (1 - share))) if others else 0
        if ratio > EVIDENCE:
            found.add(feature)
    return found


def fit(texts: list[str], labels: list[int], rounds: int = 40) -> ToxicityModel:
    """A model from whole labelled texts. Without documents of both classes it scores every
    token, and so every document, near 0."""
    toxic = np.array(labels, bool)
    weights, moves = np.zeros(FEATURES), np.zeros((2, 2))
    weights[0] = -8.0
    split = [[*map(sys.intern, t.split())] for t in texts]
    if not toxic.any() or toxic.all():
        return ToxicityModel(weights, moves)
    evidence = toxic_evidence(split, toxic)
    marked = WordMemory(lambda w: bool(evidence.intersection(word_features(w))))
    chosen = [(words, marked.array(words, bool) & label) for words, label in zip(split, toxic) if words]
    chosen = [(words, marks) for words, marks in chosen if marks.any()] + [c for c, label in zip(chosen, toxic[[bool(w) for w in split]]) if not label]
    if not any(marks.any() for _, marks in chosen):
        return ToxicityModel(weights, moves)
    words = [w for own, _ in chosen for w in own]
    truth = np.concatenate([marks for _, marks in chosen])
    ends = np.concatenate([[*map(ends_chain, own[:-1]), True] for own, _ in chosen])
    chain = Chains.of(ends).chain
    with_toxic = np.bincount(chain, truth) > 0
    kept = np.zeros(len(with_toxic), bool)
    for kind in (with_toxic, ~with_toxic):
        of_kind = np.nonzero(kind)[0]
        kept[of_kind[:: -(-len(of_kind) // SENTENCES_PER_KIND) or 1]] = True
    kept = kept[chain]
    ends = np.concatenate([chain[1:] != chain[:-1], [True]])[kept]
    words, truth = [words[i] for i in np.nonzero(kept)[0]], truth[kept].astype(float)
    chains = Chains.of(ends)
    numbers = WordMemory(feature_numbers)
    sizes = np.array([len(numbers[w]) for w in words])
    token = np.repeat(np.arange(len(words)), sizes)
    feature = np.array([i for w in words for i in numbers[w]])
    inside = chains.lay(np.ones(len(words)), 0.0) > 0
    laid = chains.lay(truth, 0.0).astype(int)
    both = inside[1:]
    real = np.array([[(both & (laid[:-1] == a) & (laid[1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    step_w, step_m = np.full(FEATURES, 1e-8), np.full((2, 2), 1e-8)
    for _ in range(rounds):  # gradient ascent on the likelihood, each weight at its own pace
        own = weights[0] + np.bincount(token, weights[feature], len(words))
        odds = chains.lay(np.exp(np.clip(own, -30, 30)), 1.0)
        toxic_now, *messages = marginals(odds, inside, np.exp(moves))
        pairs = expected_moves(odds, inside, np.exp(moves), *messages)
        missed = truth - toxic_now[chains.step, chains.chain]
        gradient = np.bincount(feature, missed[token], FEATURES) - 0.02 * weights
        gradient[0] = missed.sum()
        step_w += gradient**2
        weights += 0.7 * gradient / np.sqrt(step_w)
        step_m += (real - pairs) ** 2
        moves += 0.2 * (real - pairs) / np.sqrt(step_m)
    return ToxicityModel(weights, moves)


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fits on at most SAMPLE_PER_CLASS labelled documents of each class, and of these on as many as
    have CHARACTERS_PER_CLASS together."""
    texts = labelled_texts(documents, labels, "toxic", SAMPLE_PER_CLASS)
    so_far = F.sum(F.length("text")).over(Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id"))
    rows = texts.withColumn("so_far", so_far).where(F.col("so_far") <= CHARACTERS_PER_CLASS).select("text", "label")
    rows = rows.toPandas().sort_values(["label", "text"])
    return fit(rows["text"].tolist(), rows["label"].tolist())


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """score: the highest probability of a toxic token, 0 for a null or empty text; spans: the
    tokens with a probability of at least one half, as character offsets."""

    def of_slice(texts: list[str], values: list[np.ndarray]) -> list[tuple[float, list]]:
        lengths = [len(v) for v in values]
        full = [n for n in lengths if n]
        tokens = model.token_scores(np.concatenate(values), full) if full else np.empty(0)
        found, at = [], 0
        for t, n in zip(texts, lengths):
            own = tokens[at : at + n]
            at += n
            high = set(np.nonzero(own >= 0.5)[0].tolist())
            spans = [{"start": m.start(), "end": m.end()} for i, m in enumerate(re.finditer(r"\S+", t)) if i in high] if high else []
            found.append((float(own.max()) if n else 0.0, spans))
        return found

    @F.pandas_udf(SCORE)
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        memory = WordMemory(model.word_value)
        for batch in batches:
            out, texts, values, size = [], [], [], 0
            for t in batch:
                texts.append(t or "")
                values.append(memory.array(texts[-1].split(), complex))
                size += len(values[-1])
                if size > TOKENS_AT_ONCE:
                    out += of_slice(texts, values)
                    texts, values, size = [], [], 0
            out += of_slice(texts, values)
            yield pd.DataFrame({"score": [s for s, _ in out], "spans": [p for _, p in out]})

    return score(text)
