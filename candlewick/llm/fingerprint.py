"""Context-triggered piecewise hashing: short fingerprints that stay alike when texts do.

A rolling hash over the last WINDOW bytes decides where a text is cut, so the same passage
is cut in the same places wherever it stands. Each chunk gives one character of a signature.
The block size, the average chunk length, follows the text's length. A fingerprint holds the
signatures for that block size and the next one, so texts whose lengths differ by up to a
factor of two or so can still be compared: `block:signature:signature of twice the block`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW = 7
LEAST_BLOCK = 4
# Characters that a signature has on average, at least half and at most twice as many.
CHARACTERS = 64
# A text that repeats itself may have many more. Then the block size grows until it has no more than this.
MOST_CHARACTERS = 512
ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
MULTIPLIER = 0x9E3779B97F4A7C15
POWERS = np.array([pow(MULTIPLIER, i + 1, 1 << 64) for i in range(WINDOW)], np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def byte_hashes(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The mixed rolling hash that ends at each byte, and a mixed hash of each byte with its
    neighbour, whose sums tell chunks apart."""
    wide = np.concatenate([np.zeros(WINDOW - 1, np.uint64), raw.astype(np.uint64) + np.uint64(1)])
    rolling = np.zeros(len(raw), np.uint64)
    for i in range(WINDOW):
        rolling += wide[i : i + len(raw)] * POWERS[i]
    last_two = wide[WINDOW - 1 :] * POWERS[0] + wide[WINDOW - 2 : -1] * POWERS[1]
    return mixed(rolling), mixed(last_two)


def signature(rolling: np.ndarray, own: np.ndarray, block: int) -> str:
    """One character for each chunk. A chunk ends where the rolling hash is a multiple of the
    block size, which is a power of two."""
    cuts = np.nonzero((rolling & np.uint64(block - 1)) == 0)[0] + 1
    starts = np.concatenate([[0], cuts])
    starts = starts[starts < len(own)]
    chunks = mixed(np.add.reduceat(own, starts)) if len(starts) else np.empty(0, np.uint64)
    return ALPHABET[(chunks >> np.uint64(40)) & np.uint64(63)].tobytes().decode()


def text_fingerprint(text: str) -> str:
    raw = np.frombuffer(text.encode(), np.uint8)
    block = LEAST_BLOCK
    while block * CHARACTERS * 1.5 < len(raw):
        block *= 2
    rolling, own = byte_hashes(raw)
    while len(first := signature(rolling, own, block)) > MOST_CHARACTERS and block < 1 << 60:
        block *= 2  # a repetitive text is cut at every repeat
    return f"{block}:{first}:{signature(rolling, own, 2 * block)}"


def fingerprint(text: Column) -> Column:
    """The fingerprint of a whole text; a null text counts as an empty one. Equal texts have
    equal fingerprints."""

    @F.pandas_udf("string")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t or "") for t in texts], dtype=object)

    return compute(text)


def likeness(one: Column, other: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1: one less the edit distance of their
    signatures at a shared block size, as a share of the longer one. Equal fingerprints give
    1, and block sizes further apart than a factor of two give 0."""
    a, b = F.split(one, ":"), F.split(other, ":")
    size_a, size_b = a[0].cast("long"), b[0].cast("long")

    def alike(x: Column, y: Column) -> Column:
        return 1 - F.levenshtein(x, y) / F.greatest(F.length(x), F.length(y), F.lit(1))

    return (
        F.when(one == other, 1.0)
        .when(size_a == size_b, F.greatest(alike(a[1], b[1]), alike(a[2], b[2])))
        .when(size_a == 2 * size_b, alike(a[1], b[2]))
        .when(size_b == 2 * size_a, alike(a[2], b[1]))
        .otherwise(0.0)
    )
