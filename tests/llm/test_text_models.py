"""Classifiers by held-out accuracy, and the operators that compare texts against plain
versions that look at every pair."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candlewick.llm import contamination, fingerprint, language_model, near_duplicates, queries, toxicity
from candlewick.llm.common import labelled_texts
from candlewick.llm.tokens import default_tokenizer

WORDS = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("n", "r", "st", "l")]


def made_up(seed, n, words=WORDS):
    pick = random.Random(seed)
    return [pick.choice(words) for _ in range(n)]


@pytest.mark.parametrize("query, label, least", [(queries.toxicity_scores, "toxic", 0.9), (queries.quality_scores, "quality", 0.97)])
def test_held_out_accuracy(spark, small_folder, query, label, least):
    scored = query(spark, small_folder)
    assert scored.count() == queries.table(spark, small_folder, "documents").count()
    held = scored.where("held_out").join(queries.table(spark, small_folder, "labels"), "doc_id").toPandas()
    assert (held.predicted == held[label]).mean() > least and held.score.between(0, 1).all()


def test_classifiers_take_odd_and_empty_tables(spark, odd_folder):
    documents, labels = queries.table(spark, odd_folder, "documents"), queries.table(spark, odd_folder, "labels")
    model = toxicity.fit_toxicity(documents, labels.limit(0))
    assert documents.where(toxicity.toxicity(F.col("text"), model)["score"] >= 0.5).count() == 0
    assert queries.quality_scores(spark, odd_folder).where("score IS NULL").count() == 0


def test_a_passage_in_common_does_not_make_texts_copies():
    passage, one, other = made_up(1, 30), made_up(2, 300), made_up(3, 300)
    marks = toxicity.copy_marks(passage + one)
    assert marks == toxicity.copy_marks(passage + one) != toxicity.copy_marks(passage + other)
    assert len(toxicity.copy_marks([])) == len(toxicity.copy_marks(["one"])) == 3


def test_labelled_texts_are_few_however_often_they_repeat(spark):
    documents = spark.createDataFrame([(i % 5, None if i % 5 == 4 else f"text {i % 5}") for i in range(100)], "doc_id long, text string")
    labels = spark.createDataFrame([(0, 1), (1, 0), (1, 0), (2, 0), (4, 1), (9, 1), (None, 1)], "doc_id long, good int")
    got = sorted(tuple(r) for r in labelled_texts(documents, labels, "good", 10).collect())
    assert got == [(0, 1, "text 0"), (1, 0, "text 1"), (2, 0, "text 2"), (4, 1, "")]
    assert labelled_texts(documents, labels, "good", 1).count() <= 2


def test_marginals_equal_the_sum_over_all_labellings():
    odds, moves = np.array([[0.5], [3.0], [0.2], [1.5]]), np.array([[2.0, 0.5], [0.7, 3.0]])
    total, toxic, moved = 0.0, np.zeros(4), np.zeros((2, 2))
    for path in np.ndindex(2, 2, 2, 2):
        weight = np.prod([odds[t, 0] if y else 1.0 for t, y in enumerate(path)]) * np.prod([moves[a, b] for a, b in zip(path, path[1:])])
        total, toxic = total + weight, toxic + weight * np.array(path)
        np.add.at(moved, (path[:-1], path[1:]), weight)
    inside = np.ones((4, 1), bool)
    found, *messages = toxicity.marginals(odds, inside, moves)
    assert np.allclose(found[:, 0], toxic / total)
    assert np.allclose(toxicity.expected_moves(odds, inside, moves, *messages), moved / total)


def test_toxic_spans_are_offsets(spark, small_folder):
    documents = queries.table(spark, small_folder, "documents")
    found = queries.toxicity_scores(spark, small_folder).where("predicted = 1").join(documents, "doc_id").head(5)
    assert found and all(r.text[s.start : s.end].strip() and " " not in r.text[s.start : s.end] for r in found for s in r.spans)


def test_near_duplicates_equal_all_pairs(spark):
    texts = [made_up(i, 120) for i in range(40)]
    for i in range(40, 80):  # copies with up to four words replaced
        copy = list(texts[i - 40])
        for k in range(i % 5):
            copy[20 + 25 * k] = "changed"
        texts.append(copy)
    rows = [(i, " ".join(t), 1) for i, t in enumerate(texts)] + [(80, None, 1), (81, "", 1), (82, "one two", 1), (82, "one two", 1), (None, "one two", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, key int")
    runs = [{tuple(t[j : j + 5]) for j in range(len(t) - 4)} for t in texts]
    want = {i: i - 40 if i >= 40 and len(runs[i] & runs[i - 40]) / len(runs[i] | runs[i - 40]) >= 0.8 else i for i in range(80)}
    got = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(documents).collect()}
    assert {i: got[i] for i in want} == want and got[80] == got[81] == 80
    kept = near_duplicates.one_per_class(documents)
    assert kept.columns == documents.columns and kept.count() == len(set(want.values())) + 2
    assert near_duplicates.duplicate_classes(documents.limit(0)).count() == 0


def test_frequent_runs_do_not_depend_on_partitions(spark):
    shared = [made_up(i, 9) for i in range(12)]
    texts = [" ".join(made_up(i + 100, 20) + [w for k, s in enumerate(shared) if i % (20 * k + 1) == 0 for w in s * 2]) for i in range(900)]
    documents = spark.createDataFrame([(t,) for t in [*texts, "", "one"]], "text string")
    memory = near_duplicates.WordMemory(near_duplicates.word_hash)
    held = Counter(run for t in texts for run in near_duplicates.shingles(t, memory)[0].tolist())
    want = {run: 1 - 0.25 * math.log(n / 9.02) / math.log(100) for run, n in sorted(held.items()) if n >= 9.02}
    spread, together = (near_duplicates.frequent_shingles(d) for d in (documents.repartition(40), documents.orderBy("text").coalesce(1)))
    assert spread[0].tolist() == together[0].tolist() == [*want] and len(want) > 20
    assert spread[1].tolist() == together[1].tolist() == pytest.approx([*want.values()])


def test_a_large_group_of_edited_copies_equals_all_pairs(spark):
    text, pick, texts = made_up(50, 300), random.Random(51), []
    for i in range(600):  # made-up edits: each copy has other words replaced
        copy = list(text)
        for k in pick.sample(range(300), 4 + i % 5):
            copy[k] = f"new{i}x{k}"
        texts.append(" ".join(copy))
    documents = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    weigh = near_duplicates.Weigher(near_duplicates.frequent_shingles(documents))
    weighed = [weigh(t) for t in texts]
    every, column = np.unique(np.concatenate([runs for runs, _ in weighed]), return_inverse=True)
    held, weight = np.zeros((600, len(every)), np.float32), np.zeros(len(every), np.float32)
    held[np.repeat(np.arange(600), [len(runs) for runs, _ in weighed]), column] = 1
    weight[column] = np.concatenate([weights for _, weights in weighed])
    shared, total = (held * weight) @ held.T, held @ weight
    near, want = shared / (total[:, None] + total - shared) >= near_duplicates.THRESHOLD, np.arange(600)
    while (lower := np.where(near, want, 600).min(axis=1)).tolist() != want.tolist():
        want = lower
    got = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(documents).collect()}
    assert len(set(want)) < 600 and [got[i] for i in range(600)] == want.tolist()


def test_replaced_words_do_not_hide_a_benchmark_passage(spark):
    passages = [made_up(1000 + i, 30) for i in range(5)]
    altered = list(passages[0])
    altered[7] = altered[19] = "other"
    texts = [made_up(1, 50) + altered + made_up(2, 50), made_up(3, 200), made_up(4, 9) + passages[1][:9] + made_up(5, 9), [w.upper() + "," for w in passages[2]]]
    documents = spark.createDataFrame([*((i, " ".join(t)) for i, t in enumerate(texts)), (4, None), (5, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([*((i, " ".join(p)) for i, p in enumerate(passages)), (9, None), (8, "a b")], "item_id long, text string")
    found = contamination.find_overlaps(documents, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.start, r.words, r.agreeing) for r in found) == [(0, 0, 50, 30, 28), (3, 2, 0, 30, 30)]
    assert sorted(r.doc_id for r in contamination.without_overlaps(documents, benchmark).collect()) == [1, 2, 4, 5]
    assert contamination.find_overlaps(documents, benchmark.limit(0)).count() == 0


def test_words_replaced_near_the_ends_do_not_hide_a_short_passage(spark):
    passage = made_up(2000, 15)
    places = [(2, 12), (1, 7, 13), *((i, i + 5, i + 10) for i in range(5)), (3, 7, 11)]
    texts = []
    for replaced in places:  # made-up edits
        altered = ["other" if i in replaced else w for i, w in enumerate(passage)]
        texts.append(" ".join(made_up(1, 20) + altered + made_up(2, 20)))
    documents = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(passage))], "item_id long, text string")
    found = {r.doc_id: (r.start, r.words, r.agreeing) for r in contamination.find_overlaps(documents, benchmark).collect()}
    assert found[0] == (20, 15, 13) and found[1] == (20, 15, 12) and len(found) == len(places)


def test_fingerprints_stay_alike_when_texts_do(spark):
    text = " ".join(made_up(7, 600))
    others = [text, text[:2000] + "inserted " + text[2000:], " ".join(made_up(8, 600)), "", None]
    rows = spark.createDataFrame([(i, text, t) for i, t in enumerate(others)], "i int, a string, b string")
    alike = fingerprint.likeness(fingerprint.fingerprint(F.col("a")), fingerprint.fingerprint(F.col("b")))
    near = [r.n for r in rows.select("i", alike.alias("n")).orderBy("i").collect()]
    assert near[0] == 1 and near[1] > 0.9 and near[2] < 0.3 and near[3] == near[4] == 0


def test_fingerprints_of_repetitive_texts_are_short():
    for text in ("na" * 500_000, "la la la, " * 100_000, "x" * 1_000_000, "One line.\n" * 90_000):
        assert len(fingerprint.text_fingerprint(text)) < 1100


def test_short_passages_are_found_as_they_stand(spark):
    words = made_up(5, 400)
    passages = [" ".join(words[i : i + n]) for i, n in [(0, 3), (10, 4), (20, 5), (30, 6), (40, 12), (60, 40)]]
    documents = spark.createDataFrame([(1, " ".join(words)), (1, " ".join(words)), (2, " ".join(words[21:25]))], "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(passages)], "item_id long, text string")
    found = sorted((r.doc_id, r.item_id, r.start, r.words) for r in contamination.find_overlaps(documents, benchmark).collect())
    assert found == sorted([(1, 1, 10, 4), (1, 2, 20, 5), (1, 3, 30, 6), (1, 4, 40, 12), (1, 5, 60, 40)] * 2)


def test_wanted_texts_have_lower_loss_differences(spark):
    texts = [" ".join(made_up(i, 200, WORDS[:9] if i % 2 else WORDS[-9:])) for i in range(60)]
    documents = spark.createDataFrame([*enumerate(texts), (60, None), (61, "")], "doc_id long, text string")
    wanted = documents.where("doc_id < 30 AND doc_id % 2 = 1")
    got = {r.doc_id: r.score for r in language_model.loss_differences(documents, wanted, default_tokenizer()).collect()}
    assert len(got) == 62 and got[60] == got[61] == 0
    assert max(got[i] for i in range(31, 60, 2)) < min(got[i] for i in range(30, 60, 2))


def plain_loss_differences(rows, wanted):
    """The same two models, counted in dictionaries."""
    encoder = Tokenizer.from_file(default_tokenizer())
    pairs = []
    for key, text in rows:
        ids = encoder.encode(text or "", add_special_tokens=False).ids
        pairs.append((key, list(zip([-1, *ids], ids))))
    total, good = Counter(p for _, ps in pairs for p in ps), Counter(p for key, ps in pairs if key in wanted for p in ps)
    size, words = total.total(), encoder.get_vocab_size()

    def loss(counts, pair):
        share = (sum(n for (_, t), n in total.items() if t == pair[1]) + 1) / (size + words)
        return -math.log((counts[pair] + 20 * share) / (sum(n for (b, _), n in counts.items() if b == pair[0]) + 20))

    differences = {p: loss(good, p) - loss(total, p) for p in total}
    return sorted((key or 0, len(ps), round(sum(map(differences.get, ps)) / max(1, len(ps)), 4)) for key, ps in pairs)


@pytest.mark.parametrize("common", [1, 60, 1_000_000])
def test_losses_equal_a_plain_count_of_all_token_pairs(spark, common):
    # Each text has rare words of its own topic besides those that all share.
    rows = [(i, " ".join(made_up(i, 12, WORDS[:6]) + made_up(i + 100, 4, WORDS[6 * i + 6 : 6 * i + 12]))) for i in range(12)]
    rows += [rows[3], (3, "Another text."), (None, rows[5][1]), (20, None), (21, ""), (22, "once")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit("x")).withColumn("wanted", F.lit("y"))
    wanted = spark.createDataFrame([(3,), (3,), (4,), (None,), (99,)], "doc_id long")
    scored = language_model.loss_differences(documents, wanted, default_tokenizer(), common)
    got = sorted((r.doc_id or 0, r.tokens, round(r.score, 4)) for r in scored.collect())
    expected = plain_loss_differences(rows, {3, 4})
    assert [g[:2] for g in got] == [e[:2] for e in expected]
    assert [g[2] for g in got] == pytest.approx([e[2] for e in expected], abs=2e-4)


def test_losses_of_an_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert language_model.loss_differences(none, none, default_tokenizer()).collect() == []
