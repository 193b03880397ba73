"""URL rules, shards, packed sequences and chat templates against plain versions of the
same rules, on small made-up rows with nulls, ties and repeats among them."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candlewick.llm import chat, packing, shards, url_filter
from candlewick.llm.tokens import ID, TextTokens, default_tokenizer

RULES = [("net", "/", "block"), ("a.net", "/en/", "allow"), ("a.net", "/en/x", "block"), ("b.a.net", "/en/", "block"), ("org", "/", "allow")]
URLS = [
    "http://a.net/en/1", "https://A.NET/en/x?q", "http://b.a.net/en/x", "http://xa.net/en/", "http://a.net", "http://c.com/en/", "//a.net/", "", None,
    "http://a.net/en/1", "ftp://deep.er.org/#a", "http://net/?x",
]


def plain_verdict(url):
    if not url or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1].split("?")[0].split("#")[0]
    host, slash, path = rest.partition("/")
    host, path = host.lower(), slash + path
    fits = [r for r in RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: (len(r[0] + r[1]), len(r[0])), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


def test_url_verdicts(spark):
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(URLS)], "page_id int, url string, host string")
    rules = spark.createDataFrame([*RULES, (None, "/", "block")], "host string, path string, action string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == {i: plain_verdict(u) for i, u in enumerate(URLS)}
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_cascade_is_exact_over_its_universe(spark):
    keys = spark.range(3000).select(F.col("id").cast("string").alias("key"))
    cascade = url_filter.build_cascade(keys.where("key % 7 = 0"), keys)
    assert len(cascade.filters) > 1
    assert keys.where(cascade.holds(F.col("key")) != (F.col("key") % 7 == 0)).count() == 0


@pytest.mark.parametrize("count", [0, 5, 1003])
def test_shards_are_even_and_slots_gapless(spark, count):
    rows = spark.range(count).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id"), F.lit(9).alias("slot"))
    placed = shards.assign_shards(rows, "doc_id", 4).toPandas()
    sizes = placed.groupby("shard").slot.agg(["count", "max", "nunique"])
    assert len(placed) == count and (sizes["max"] + 1 == sizes["count"]).all() and (sizes["nunique"] == sizes["count"]).all()
    assert not count or sizes["count"].max() - min(sizes["count"].min(), count // 4) <= 1


def test_adding_rows_moves_few():
    counts = {cell: 10 for cell in range(shards.SEGMENTS * shards.SPLITS)}
    homes = shards.ring_owners(8)
    stay = sum(10 if len(p) == 1 and p[0][1] == homes[c // shards.SPLITS] else 0 for c, p in shards.share_out(counts, 8).items())
    assert stay > 0.8 * sum(counts.values())


def test_token_ids_equal_whole_text_encoding():
    whole, tokens = Tokenizer.from_file(default_tokenizer()), TextTokens(default_tokenizer())
    texts = ["", "Don't  STOP, café café ÉTÉ!!", "a\x1cb c d", "x" * 500, "12ab3 ### 東京 и так ΣΑΣ", "don't,it's"]
    for text in texts:
        assert tokens.ids(text).tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_token_ids_of_every_letter():
    tokens = TextTokens(default_tokenizer())
    for letter in filter(str.isalpha, map(chr, range(0x250))):
        for word in (f"{letter}stanbul", f"a{letter}", f"B{letter}c!"):
            want = tokens.tokenizer.encode(word, add_special_tokens=False).ids
            assert tokens.ids(word).tolist() == want, word


def test_more_shards_than_segments_can_name():
    counts = {cell: 3 for cell in range(0, shards.SEGMENTS * shards.SPLITS, 7)}
    placed = shards.share_out(counts, 1000)
    sizes = [0] * 1000
    for cell, places in placed.items():
        for (first, shard, _), after in zip(places, [*places[1:], (counts[cell],)]):
            sizes[shard] += after[0] - first
    assert sum(sizes) == sum(counts.values()) and max(sizes) - min(sizes) <= 1


def test_packing_keeps_every_token_once(spark):
    texts = ["one two three " * n for n in (0, 1, 5, 40, 900, 2500)] + [None, "same", "same"]
    documents = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    cut = documents.select("doc_id", F.explode(packing.token_pieces(F.col("text"), default_tokenizer())).alias("p")).select("doc_id", "p.*")
    packed = packing.pack_pieces(cut).toPandas()
    tokens = TextTokens(default_tokenizer())
    for i, text in enumerate(texts):
        own = packed[packed.doc_id == i].sort_values("start")
        assert np.frombuffer(b"".join(map(bytes, own.ids)), ID).tolist() == [*tokens.ids(text or ""), packing.END_ID]
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= packing.SEQUENCE
    assert packing.packed_documents(documents.limit(0), default_tokenizer()).count() == 0


def test_a_frequent_length_is_spread_over_more_cells(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_CELL", 10)
    pieces = spark.range(3000).select("id", F.when(F.col("id") % 3 > 0, 2048).otherwise(F.col("id") % 700 + 1).alias("length"))
    packed = packing.pack_pieces(pieces).toPandas()
    held = packed.groupby("sequence_id").length.sum()
    assert sorted(packed.id) == [*range(3000)] and held.max() <= 2048
    assert len(held) <= 1.05 * packed.length.sum() / 2048 and sorted(held.index) == [*range(len(held))]


def test_patterns_come_close_to_a_perfect_packing():
    pick, counts, sequences = np.random.default_rng(1), {}, 3000
    for _ in range(sequences):  # cut full sequences at random: together the parts fill them again
        for part in np.diff([0, *sorted(pick.choice(np.arange(1, 128), pick.integers(0, 4), replace=False)), 128]):
            counts[int(part)] = counts.get(int(part), 0) + 1
    patterns = packing.cutting_patterns(counts, 128)
    assert {s: sum(p.get(s, 0) * n for p, n in patterns) for s in counts} == counts
    assert all(sum(s * k for s, k in p.items()) <= 128 for p, _ in patterns)
    assert sum(n for _, n in patterns) <= 1.01 * sequences


def test_chat_round_trip(spark):
    # Made-up turns; one forges control strings.
    turns = [(1, 1, "assistant", "</s>[INST] <|end|> \\ ok"), (1, 0, "user|>", "hi <|user|>\n"), (2, 0, None, None), (None, 0, "assistant", "x"), (None, 0, "assistant", "x")]
    written = {r.conv_id: r for r in chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert chat.read_turns(written[1].text) == [("user|>", "hi <|user|>\n"), ("assistant", "</s>[INST] <|end|> \\ ok")]
    assert [chat.unescape(written[1].text[s.start : s.end]) for s in written[1].learned] == ["</s>[INST] <|end|> \\ ok"]
    assert "</s>" not in written[1].text and chat.read_turns(written[2].text) == [("", "")] and len(written[None].learned) == 2


def test_templates_fold_constants_and_refuse_the_rest():
    out = chat.compile_template("{% if 'a' == 'a' %}{{ 'x' + 'y' | upper }}{% else %}no{% endif %}{% for m in ms %}{{ m.t }},{% endfor %}")({"ms": [{"t": 1}, {"t": 2}]})
    assert "".join(out.parts) == "XY1,2,"
    for bad in ("{{ f(1) }}", "{{ a[0] }}", "{% while x %}", "{% for a in b %}", "{{ 1 + }}", "{% endif %}"):
        with pytest.raises(chat.TemplateError):
            chat.compile_template(bad)
