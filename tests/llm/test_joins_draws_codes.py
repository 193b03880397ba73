"""The overlap join, the importance draw and vector codes against plain versions that look at every
pair, sort everything at once or keep all vectors in one place."""

from __future__ import annotations

import hashlib
import math
import random
import re
from zlib import crc32

import pandas as pd
import pytest

from candlewick.llm import overlap_join, queries, radix_sort, resampling, vector_codes


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    size = min(3, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if size else set()


def plain_components(rows):
    """rows: (doc_id, text). Compares every two texts."""
    sets = [shingles(text) for _, text in rows]
    root = [*range(len(rows))]

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= 90 * len(sets[i] | sets[j]):
                root[find(i)] = find(j)
    lowest = {}
    for i, (doc_id, _) in enumerate(rows):
        lowest[find(i)] = min(lowest.get(find(i), doc_id), doc_id)
    return sorted((doc_id, len(sets[i]), lowest[find(i)]) for i, (doc_id, _) in enumerate(rows))


def edited_texts():
    """Made-up texts: copies with 0 to 6 % of their words replaced, chains of edits, a passage that
    most share, short, empty and repeated ones, and one that is very long."""
    pick = random.Random(3)
    word = lambda: pick.choice("aeiou") + pick.choice("bdfgklmnprst") + str(pick.randrange(40))
    texts, passage = [], [word() for _ in range(60)]
    for size in (4, 9, 12, 25, 60, 150, 400):
        for _ in range(4):
            base = [word() for _ in range(size)]
            if size > 100 and pick.random() < 0.7:
                base[20:80] = passage
            for _ in range(9):
                copy = [word() if pick.random() < pick.choice([0, 0.005, 0.02, 0.03]) else w for w in base]
                texts.append(" ".join(copy))
                base = copy if pick.random() < 0.3 else base
    longest = " ".join(word() for _ in range(30_000))
    texts += [None, "", " \t\n", "One", "one", "ONE two", "one two", "É a b", "é a b", "x x x x x", longest, longest + " end"]
    return [*enumerate(texts)] + [(0, texts[0]), (5, "another text under the same number")]


def test_links_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(overlap_join, "SETS_AT_ONCE", 5)  # families and buckets in several parts
    rows = edited_texts()
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS key", "'x' AS bucket", "2 AS at")
    found = overlap_join.components(frame)
    assert sorted(map(tuple, found.collect())) == plain_components(rows)
    assert len({c for *_, c in plain_components(rows)}) < 0.7 * len(rows)


def test_links_of_a_large_group_of_edited_copies(spark):
    pick = random.Random(8)
    base = [f"w{pick.randrange(10**6)}" for _ in range(120)]
    rows = []
    for i in range(900):  # at these rates some copies link with few others, some with none
        rows.append((i, " ".join(f"e{pick.randrange(10**6)}" if pick.random() < pick.choice([0.01, 0.02, 0.03]) else w for w in base)))
    found = overlap_join.components(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == plain_components(rows)


def test_join_of_odd_and_empty_tables(spark, odd_folder):
    documents = queries.table(spark, odd_folder, "documents")
    rows = [(r.doc_id, r.text) for r in documents.select("doc_id", "text").collect()]
    found = overlap_join.components(documents)
    assert sorted(map(tuple, found.collect())) == plain_components(rows)
    assert overlap_join.components(documents.limit(0)).isEmpty()
    unnamed = spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (None, None)], "doc_id long, text string")
    assert [*map(tuple, overlap_join.components(unnamed).orderBy("n_shingles", "doc_id").collect())] == [(None, 0, None), (None, 2, None), (7, 2, None)]


def plain_draw(documents, target):
    def features(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return [crc32(w.encode()) % 10_000 for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)]

    of = [(doc_id, features(text)) for doc_id, text in documents]
    corpus, wanted = ([0] * 10_000 for _ in range(2))
    for counts, all_features in ((corpus, [f for _, f in of]), (wanted, map(features, target))):
        for own in all_features:
            for b in own:
                counts[b] += 1
    size, target_size = sum(corpus), sum(wanted)
    gain = [math.floor(1000 * math.log((t + 1) * (size + 10_000) / ((s + 1) * (target_size + 10_000)))) for s, t in zip(corpus, wanted)]
    rows = []
    for doc_id, own in of:
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        rows.append((doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    order = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: i for i, r in enumerate(order[: len(order) * 10 // 100], 1)}
    return sorted((*r, ranks.get(r[0])) for r in rows)


@pytest.mark.parametrize("folder", ["small_folder", "odd_folder"])
def test_draw_equals_a_plain_sort(spark, request, folder):
    folder = request.getfixturevalue(folder)
    documents, target = queries.table(spark, folder, "documents"), queries.table(spark, folder, "benchmark")
    found = resampling.resample(documents.withColumns({"rank": documents.doc_id, "_place": documents.doc_id}), target)
    want = plain_draw([(r.doc_id, r.text) for r in documents.select("doc_id", "text").collect()], [r.text for r in target.collect()])
    assert sorted(map(tuple, found.collect())) == want


def test_draw_from_odd_rows(spark):
    rows = [(None, "a " * 20), (None, "a " * 20), (3, None), (4, "")] + [(i, "word " * 30) for i in range(10, 28)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = resampling.resample(documents, documents.limit(0)).toPandas()
    assert len(found) == len(rows) and sorted(found["rank"].dropna()) == [1, 2]
    assert resampling.resample(documents.limit(0), documents).isEmpty()


def test_runs_of_several_words_are_features():
    buckets, words = resampling.Features(3)("One two, THREE")
    runs = [b"one", b"two", b"three", b"one two", b"two three", b"one two three"]
    assert words == 3 and buckets.tolist() == [crc32(run) % 10_000 for run in runs]


def test_radix_ranks_equal_a_sort(spark, monkeypatch):
    monkeypatch.setattr(radix_sort, "ROWS_PER_BLOCK", 50)
    pick = random.Random(1)
    rows = [(pick.choice([-5, 0, 7, 1 << 40, -(1 << 63)]), pick.randrange(-3000, 3000), i) for i in range(2000)]
    found = radix_sort.ranked(spark.createDataFrame(rows, "a long, b long, i int").repartition(7), ["a", "b"]).toPandas().sort_values("rank")
    assert found["rank"].tolist() == [*range(1, 2001)]
    assert [*zip(found["a"], found["b"])] == sorted((a, b) for a, b, _ in rows)


def plain_codes(rows):
    """rows: (vec_id, embedding, label)."""
    kept = sorted((i, [math.floor(1024 * x) for x in v], label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // 4
    part = lambda v, p: v[p * width : (p + 1) * width]
    books = [[part(v, p) for _, v, _ in kept[:256]] for p in range(4)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v, book: min((distance(v, entry), i) for i, entry in enumerate(book))
    for _ in range(4):
        for p, book in enumerate(books):
            members = {}
            for _, v, _ in kept:
                members.setdefault(nearest(part(v, p), book)[1], []).append(part(v, p))
            for i, own in members.items():
                book[i] = [sum(column) // len(own) for column in zip(*own)]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    coded = []
    for i, v, label in kept:
        found = [nearest(part(v, p), books[p]) for p in range(4)]
        coded.append((i, "".join(f"{entry:02x}" for _, entry in found), sum(d for d, _ in found), label))
    totals = {}
    for _, _, error, label in coded:
        totals[label] = totals.get(label, 0) + error
    return [(i, code, error, totals[label], digest) for i, code, error, label in coded]


def test_codes_equal_lloyds_algorithm_in_one_place(spark, odd_folder, tmp_path):
    vectors = queries.table(spark, odd_folder, "embeddings").limit(400)
    # Made-up additions: repeated and unusable vectors, and a label that most rows share.
    added = [(10**6 + i, [0.25] * 64, None) for i in range(40)] + [(1, None, 1), (2, [float("nan")] * 64, 1), (3, [None] * 64, 1), (4, [float("inf")] + [0.0] * 63, 1)]
    vectors = vectors.where("vec_id > 4").unionByName(spark.createDataFrame(added, vectors.schema))
    vectors.write.parquet(str(tmp_path / "embeddings.parquet"))
    found = queries.coded_vectors(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == plain_codes([(r.vec_id, r.embedding, r.label) for r in vectors.collect()])


def test_vectors_that_are_few_large_or_missing(spark):
    rows = [(1, [1e6, -2.0]), (2, [-1e6, 2.0]), (None, [1e6, -2.0]), (2, [-1e6, 2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "'mine' AS code", "1 AS part")
    books = vector_codes.fit_codebooks(vectors, "vec_id", "embedding", parts=2)
    found = vectors.select("vec_id", vector_codes.encode(vectors.embedding, books).alias("c")).select("vec_id", "c.*").collect()
    assert {r.error for r in found} == {0} and len({r.code for r in found}) == 2
    nothing, books = vector_codes.compress(vectors.limit(0))
    assert nothing.columns == ["vec_id", "part", "code", "error"] and nothing.isEmpty() and not books
