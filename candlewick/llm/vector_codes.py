"""Short codes for vectors: each part of a vector is named by the nearest entry of a codebook.

Vectors become whole numbers in steps of 1 / STEPS and are cut into equal parts, each position
with a codebook of its own. The codebooks are found by Lloyd's algorithm over all parts. A
part is a member of its nearest entry and resides with that entry's owner, a task that holds
members of one (position, entry, salt). In each round the owners add up their members to move the
entries; then members look for their nearest entry again, and only those that change it
go through a shuffle. Salts grow with the table, so an entry with a third of all members has many
owners. The driver sees the codebooks and their sums, never members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.common import stored

STEPS = 1024
PARTS, ENTRIES, ROUNDS = 4, 256, 4
MEMBERS_PER_OWNER = 100_000
MEMBER = "position int, entry int, salt int, part array<long>, moves boolean"
# Sums of products below this are exact in floating point.
EXACT = 1 << 53


def whole_parts(vector: Column, parts: int) -> Column:
    """The vector in whole steps, cut into equal consecutive parts."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * STEPS))
    size = (F.size(vector) / parts).cast("int")
    return F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda i: F.slice(whole, i * size + 1, size))


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and each component is a finite number."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest entry, the lower of equally near ones, and its squared distance."""
    peak = max(int(np.abs(parts).max(initial=0)), int(np.abs(book).max(initial=0)))
    kind = float if 4 * peak * peak * max(1, parts.shape[1]) < EXACT else object
    parts, book = parts.astype(kind), book.astype(kind)
    ahead = (book * book).sum(axis=1) - 2 * (parts @ book.T)
    entry = ahead.argmin(axis=1)
    return entry, (ahead[np.arange(len(parts)), entry] + (parts * parts).sum(axis=1)).astype(np.int64)


def stacked(parts: pd.Series) -> np.ndarray:
    return np.concatenate(parts.to_numpy()).reshape(len(parts), -1)


def settle(members: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """Every member with its nearest entry, and in `moves` whether that is a new one."""

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for position, own in batch.groupby("position"):
                entry = nearest(stacked(own["part"]), books[position])[0]
                yield own.assign(entry=entry, moves=entry != own["entry"].to_numpy())

    return stored(members.mapInPandas(assign, MEMBER), "members")


def moved_books(members: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks with each entry at its members' mean, rounded down; unused entries stay."""
    width = books[0].shape[1]
    sums = [F.sum(F.get("part", F.lit(i))) for i in range(width)]
    books = [book.copy() for book in books]
    for row in members.groupBy("position", "entry").agg(F.count(F.lit(1)).alias("n"), F.array(*sums).alias("sums")).toLocalIterator():
        books[row["position"]][row["entry"]] = [total // row["n"] for total in row["sums"]]
    return books


def fit_codebooks(vectors: DataFrame, key: str, vector: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> list[np.ndarray]:
    """One codebook a position, begun with the vectors of the lowest keys. vectors: no nulls, all
    of one length that `parts` divides. An empty table gives no codebooks."""
    cut = vectors.select(F.col(key).alias("key"), whole_parts(F.col(vector), parts).alias("parts"))
    first = cut.orderBy("key", "parts").limit(entries).collect()
    if not first:
        return []
    books = [np.array([row["parts"][i] for row in first], np.int64) for i in range(parts)]
    salts = vectors.count() // MEMBERS_PER_OWNER + 1
    salt = F.pmod(F.xxhash64("key", "parts"), F.lit(salts)).cast("int").alias("salt")
    members = cut.select(salt, F.posexplode("parts").alias("position", "part"))
    members = members.select("position", F.lit(-1).alias("entry"), "salt", "part", F.lit(True).alias("moves"))
    for _ in range(rounds):
        members = settle(members, books)
        books = moved_books(members, books)
        movers = members.where("moves").repartition("position", "entry", "salt")
        members = members.where("NOT moves").union(movers)
    return books


def codebooks_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all entries' components in order, joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()


def encode(vector: Column, books: list[np.ndarray]) -> Column:
    """code: the entry of each part as two hexadecimal digits; error: the squared distance."""

    @F.pandas_udf("struct<code: string, error: long>")
    def find(vectors: pd.Series) -> pd.DataFrame:
        if not len(vectors):
            return pd.DataFrame({"code": [], "error": []})
        whole = stacked(vectors).reshape(len(vectors), len(books), -1)
        found = [nearest(whole[:, i], book) for i, book in enumerate(books)]
        codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
        return pd.DataFrame({"code": [row.tobytes().hex() for row in codes], "error": sum(distance for _, distance in found)})

    return find(F.flatten(whole_parts(vector, len(books))))


def compress(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, list[np.ndarray]]:
    """The rows with `code` and `error` instead of their vector, and the codebooks.

    Rows whose vector is null, or holds a null or a number that isn't finite, are left out. Rows
    with a null or repeated key are kept like others. Columns named code or error are replaced.
    An empty table gives an empty result. Vectors must have one length that PARTS divides.
    """
    kept = vectors.where(is_finite(F.col(vector)))
    books = fit_codebooks(kept, key, vector)
    others = [c for c in vectors.columns if c not in (vector, "code", "error")]
    if not books:
        return kept.limit(0).select(*others, F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), books
    found = kept.select(*others, encode(F.col(vector), books).alias("_found"))
    return found.select(*others, "_found.code", "_found.error"), books
