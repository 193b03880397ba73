"""Small hand-built rows for the rules the loads depend on: blank text, rounding, the
first-come SIC pairing, gap-free ids, the news window choice and text parsing."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from candlewick.functions.numbers import read_double, read_int, round_half_even_long
from candlewick.functions.text import blank_to_null, country_from_location, split_exchanges
from candlewick.functions.time import batch_date_of, parse_published, request_window
from candlewick.operators.keys import first_come_pairs, number_rows
from candlewick.plans import warehouse


def test_blank_text_becomes_null_and_other_text_is_kept(spark):
    values = ["", " ", "\t", "\u00a0", "\u2003\u3000", "\x1f", "a ", " a", "NYSE", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.c for r in df.select(blank_to_null(F.col("v")).alias("c")).collect()]
    assert got == [None, None, None, None, None, None, "a ", " a", "NYSE", None]


def test_volume_rounds_half_to_even_into_64_bits(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (3e9,), (0.5,), (None,)], "v double")
    got = [r.c for r in df.select(round_half_even_long(F.col("v")).alias("c")).collect()]
    assert got == [2, 4, 3_000_000_000, 0, None]


def test_numbers_read_from_text(spark):
    df = spark.createDataFrame([("0.25",), ("-1",), ("1e-3",), ("abc",), ("",), (None,), ("7371",)], "v string")
    got = df.select(read_double(F.col("v")).alias("d"), read_int(F.col("v")).alias("i")).collect()
    assert [r.d for r in got] == [0.25, -1.0, 0.001, None, None, None, 7371.0]
    assert [r.i for r in got] == [None, -1, None, None, None, None, 7371]


def test_exchange_lists_and_locations(spark):
    df = spark.createDataFrame([("NYSE, NASDAQ, ", "CA; USA"), ("LSE", "USA"), ("", ""), (None, None)], "e string, l string")
    got = df.select(split_exchanges(F.col("e")).alias("s"), country_from_location(F.col("l")).alias("c")).collect()
    assert [r.s for r in got] == [["NYSE", "NASDAQ", ""], ["LSE"], [""], None]
    assert [r.c for r in got] == ["USA", "USA", "", None]


def test_feed_paths_and_times(spark):
    rows = [
        ("news/2025_06_20/000/full.json", "20250620T0000", "20250620T2359", "20250620T131500"),
        ("news/2025_06_20/000/am.json", "20250620T0000", "20250620T1200", "2025-06-20 13:15"),
        ("news/2025_06_20/000/pm.json", "20250620T1201", "20250620T2359", "20250231T000000"),
        ("news/2025_06_20/000/odd.json", "20250620T0100", "20250620T2359", ""),
    ]
    df = spark.createDataFrame(rows, "f string, a string, b string, p string")
    got = df.select(
        batch_date_of(F.col("f")).alias("d"),
        request_window(F.col("a"), F.col("b")).alias("w"),
        parse_published(F.col("p")).alias("t"),
    ).collect()
    assert {r.d for r in got} == {dt.date(2025, 6, 20)}
    assert [r.w for r in got] == ["full", "am", "pm", None]
    assert [r.t for r in got] == [dt.datetime(2025, 6, 20, 13, 15), None, None, None]


def greedy_walk(rows):
    codes, labels, kept = set(), set(), []
    for code, label, order in sorted(rows, key=lambda r: r[2]):
        if code not in codes and label not in labels:
            codes.add(code)
            labels.add(label)
            kept.append((code, label))
    return sorted(kept)


def test_first_come_pairing_follows_the_row_walk(spark):
    chain = [(1, "A", 1), (1, "B", 2), (2, "B", 3), (2, "C", 4), (3, "C", 5)]
    rng = random.Random(7)
    randomized = [(rng.randrange(6), rng.choice("ABCDEF"), i) for i in range(40)]
    for rows in (chain, randomized, randomized + randomized):
        df = spark.createDataFrame(rows, "code int, label string, o int")
        got = sorted(map(tuple, first_come_pairs(df, ["code"], ["label"], ["o"]).select("code", "label").collect()))
        assert got == greedy_walk(rows)


def test_ids_are_gap_free_in_order_whatever_the_partitioning(spark):
    rows = [(f"f{i % 5}", i // 5, i) for i in range(200)]
    base = spark.createDataFrame(rows, "file string, pos int, v int")
    for parts in (1, 3, 17):
        df = base.repartition(parts)
        numbered = number_rows(df, ["file", "pos"], "id", [F.col("file")], F.lit(10))
        got = sorted((r.file, r.pos, r.id) for r in numbered.collect())
        assert [g[2] for g in got] == list(range(11, 211))


def test_window_choice_under_and_at_the_cap(spark):
    def record(folder, name, window, pos):
        start, end = {"full": ("T0000", "T2359"), "am": ("T0000", "T1200"), "pm": ("T1201", "T2359")}[window]
        return (f"news/{folder}/{name}.json", pos, dt.datetime(2025, 6, 21), f"20250620{start}", f"20250620{end}")

    rows = [
        # a crawl whose full-day response reached the cap of 2: its halves are kept
        record("2025_06_20/000", "full", "full", 0),
        record("2025_06_20/000", "full", "full", 1),
        record("2025_06_20/000", "am", "am", 0),
        record("2025_06_20/000", "am", "am", 1),
        record("2025_06_20/000", "pm", "pm", 0),
        # a crawl under the cap keeps its full-day response, the copy counted once
        record("2025_06_20/001", "full", "full", 0),
        record("2025_06_20/001", "full", "full", 0),
        record("2025_06_20/001", "am", "am", 0),
        # a crawl without a full-day response keeps everything
        record("2025_06_20/002", "pm", "pm", 0),
    ]
    df = spark.createDataFrame(rows, "src_file string, src_pos int, landed_at timestamp, time_from string, time_to string")
    df = df.select(
        "*",
        batch_date_of(F.col("src_file")).alias("batch_date"),
        F.regexp_extract("src_file", "^(.*)/[^/]*$", 1).alias("crawl"),
        request_window(F.col("time_from"), F.col("time_to")).alias("request_window"),
    )
    got = sorted((r.src_file, r.src_pos, r.cap_reached) for r in warehouse.select_news_windows(df, cap=2).collect())
    assert got == [
        ("news/2025_06_20/000/am.json", 0, True),
        ("news/2025_06_20/000/am.json", 1, True),
        ("news/2025_06_20/000/pm.json", 0, False),
        ("news/2025_06_20/001/full.json", 0, False),
        ("news/2025_06_20/002/pm.json", 0, False),
    ]


def test_constraint_counts(spark):
    from candlewick.operators.quality import fk_violations, unique_violations

    keys = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a"), (2, "b"), (None, "c"), (None, "d")], "k int, v string")
    assert unique_violations(keys, ["k"]).collect()[0].violations == 3
    parents = spark.createDataFrame([(1,), (3,)], "id int")
    refs = spark.createDataFrame([(1, 3), (2, 3), (None, 1), (1, 4)], "a int, b int")
    counted = fk_violations(refs, [(["a"], parents, ["id"]), (["b"], parents, ["id"])])
    assert counted.collect()[0].violations == 3


def test_listing_changes_between_pulls(spark):
    from candlewick.plans.reports import company_pull_changes

    # made-up listings for the test: three monthly pulls
    rows = [
        ("companies/2025_07_01/000/nyse.json", 0, dt.date(2025, 7, 1), "Alpha Corp", "ALPH", False),
        ("companies/2025_07_01/000/nyse.json", 1, dt.date(2025, 7, 1), "Beta Inc", "BETA", False),
        ("companies/2025_07_01/000/nyse.json", 2, dt.date(2025, 7, 1), "Gamma Ltd", "GAMA", False),
        ("companies/2025_08_01/000/nyse.json", 0, dt.date(2025, 8, 1), "Alpha Corporation", "ALPH", False),
        ("companies/2025_08_01/000/nyse.json", 1, dt.date(2025, 8, 1), "Beta Inc", "BETA", True),
        ("companies/2025_08_01/000/nyse.json", 2, dt.date(2025, 8, 1), "Delta Co", "DELT", False),
        ("companies/2025_09_01/000/nyse.json", 0, dt.date(2025, 9, 1), "Alpha Corporation", "ALPH", False),
        ("companies/2025_09_01/000/nyse.json", 1, dt.date(2025, 9, 1), "Beta Inc", "BETA", False),
        ("companies/2025_09_01/000/nyse.json", 2, dt.date(2025, 9, 1), "Gamma Ltd", "GAMA", False),
    ]
    df = spark.createDataFrame(rows, "src_file string, src_pos int, batch_date date, name string, ticker string, is_delisted boolean")
    got = sorted(tuple(r) for r in company_pull_changes(df).collect())
    assert got == sorted([
        (dt.date(2025, 8, 1), "ALPH", "renamed", "Alpha Corp", "Alpha Corporation"),
        (dt.date(2025, 8, 1), "BETA", "delisted", "Beta Inc", "Beta Inc"),
        (dt.date(2025, 8, 1), "DELT", "appeared", None, "Delta Co"),
        (dt.date(2025, 8, 1), "GAMA", "vanished", "Gamma Ltd", None),
        (dt.date(2025, 9, 1), "BETA", "relisted", "Beta Inc", "Beta Inc"),
        (dt.date(2025, 9, 1), "DELT", "vanished", "Delta Co", None),
        (dt.date(2025, 9, 1), "GAMA", "appeared", None, "Gamma Ltd"),
    ])


def test_insert_if_absent_keeps_stored_rows_and_continues_ids(spark):
    from candlewick.operators.keys import insert_if_absent

    stored = spark.createDataFrame([(1, "east", "09:00"), (2, "west", "10:00")], "id long, name string, opens string")
    # made-up candidate rows for the test: a stored name with new hours, new names, a repeat
    rows = [("f2", 0, "west", "11:00"), ("f1", 1, "north", "08:00"), ("f2", 1, "south", "07:00"), ("f1", 0, "south", "06:00")]
    candidates = spark.createDataFrame(rows, "file string, pos int, name string, opens string")
    new = insert_if_absent(candidates, ["name"], ["file", "pos"], "id", [F.col("file")], stored)
    got = sorted((r.id, r.name, r.opens) for r in new.collect())
    assert got == [(3, "south", "06:00"), (4, "north", "08:00")]
