"""URL rules answered by a cascade of Bloom filters, without joining the pages.

A single Bloom filter over the listed rules sometimes claims a key that is not listed. All
keys that the pages can ask for are known, so those false claims can be found and encoded
in a second filter, the second filter's false claims (all of them listed keys) in a third,
and so on until a filter makes none. Read in turn, the filters then give exact membership
for every key of the pages. The filters hold a few bytes per rule, whatever the number
of pages, and travel inside the query plan.

Everything here is DataFrame work: no Python runs on the executors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.common import stored

# Largest filter, in bits: 16 MB, room for about five million rules. More rules stop with
# an error instead of a plan that no task could hold.
MAX_FILTER_BITS = 1 << 27
# Share of false claims that the second and later filters may make.
LATER_RATE = 1 / 64
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z in lower case;
    empty for a null url or one without ://."""
    return F.translate(_part(url, "^([^/?#]*)"), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ? or #; empty for a null url or one without ://."""
    return _part(url, "^[^/?#]*([^?#]*)")


def _part(url: Column, pattern: str) -> Column:
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url)))
    return F.coalesce(F.regexp_extract(rest, pattern, 1), F.lit(""))


@dataclass(frozen=True)
class Filter:
    """One Bloom filter: its bits as 64-bit words, written as comma-separated text, which
    Spark turns into an array once, when it plans the query."""

    seed: int
    bits: int
    hashes: int
    words: str

    def might_hold(self, key: Column) -> Column:
        words = F.split(F.lit(self.words), ",").cast("array<bigint>")
        found = F.lit(True)
        for position in _positions(key, self.seed, self.bits, self.hashes):
            word = F.get(words, F.floor(position / 64).cast("int"))
            found = found & (word.bitwiseAND(_bit(position)) != 0)
        return found


def _positions(key: Column, seed: int, bits: int, hashes: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(seed * 1000 + i)), F.lit(bits)) for i in range(hashes)]


def _bit(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), (position % 64).cast("int"))


def build_filter(keys: DataFrame, seed: int, rate: float) -> Filter:
    """A Bloom filter over the one column of keys that claims about `rate` of other keys."""
    n = max(1, keys.count())
    hashes = max(1, math.ceil(-math.log2(rate)))
    bits = math.ceil(n * hashes / math.log(2) / 64 + 1) * 64
    if bits > MAX_FILTER_BITS:
        raise ValueError(f"{n} keys need {bits} filter bits; at most {MAX_FILTER_BITS} are allowed")
    positions = keys.select(F.explode(F.array(*_positions(F.col("key"), seed, bits, hashes))).alias("position"))
    parts = positions.groupBy(F.floor(F.col("position") / 64).alias("word")).agg(F.bit_or(_bit(F.col("position"))).alias("bits"))
    words = [0] * (bits // 64)
    for row in parts.collect():
        words[row["word"]] = row["bits"]
    return Filter(seed, bits, hashes, ",".join(map(str, words)))


@dataclass(frozen=True)
class Cascade:
    """Filters that alternately hold listed keys and the false claims of the one before."""

    filters: tuple[Filter, ...]

    def holds(self, key: Column) -> Column:
        """Whether the key is listed: exact for every key of the universe it was built on."""
        answer = F.lit(len(self.filters) % 2 == 1)
        for level, one in reversed(list(enumerate(self.filters))):
            answer = F.when(one.might_hold(key), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """listed, universe: one string column `key`. The first filter's rate follows the sizes
    of both, so that its false claims are about as many as the listed keys."""
    listed = stored(listed.where(F.col("key").isNotNull()).distinct(), "listed-keys")
    asked = universe.select(F.approx_count_distinct("key")).first()[0]
    rate = min(0.5, max(1, listed.count()) / max(1, asked))
    include, exclude = listed, universe.distinct().join(listed, "key", "left_anti")
    filters: list[Filter] = []
    while True:
        filters.append(build_filter(include, len(filters), rate))
        claimed = stored(exclude.where(filters[-1].might_hold(F.col("key"))), "false-claims")
        if claimed.isEmpty():
            return Cascade(tuple(filters))
        include, exclude, rate = claimed, include, LATER_RATE


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """Every page with the host and path of its url, the rule that decides and the verdict.

    rules: host, path and action (allow or block). A rule fits its host and all subdomains
    if the page's path starts with the rule's path. The longest fitting rule decides, of
    equally long ones that with the longer host; a rule listed under both actions blocks.
    A url that no rule fits is not listed, so it is allowed, with a null rule. Null and
    malformed urls have an empty host and path and fit no rule. Rules with a null in them
    are left out. Repeated pages are judged alike. Columns of pages named host, path, rule
    or verdict are replaced; all others are kept.
    """
    rules = rules.where(F.col("host").isNotNull() & F.col("path").isNotNull() & F.col("action").isin("allow", "block"))
    lengths = [r[0] for r in rules.select(F.length("path")).distinct().collect()]
    labels = F.split(url_host(F.col(url)), r"\.")
    path = url_path(F.col(url))
    cuts = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length(path))
    hosts = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))

    def ask(host: Column, cut: Column, action: str) -> Column:
        rule = F.concat(host, F.substring(path, F.lit(1), cut))
        return F.struct(
            F.length(rule).alias("length"), F.length(host).alias("host_length"), F.lit(action).alias("action"),
            rule.alias("rule"), F.concat(F.lit(f"{action} "), host, F.lit(" "), F.substring(path, F.lit(1), cut)).alias("key"),
        )

    asked = F.flatten(F.transform(hosts, lambda h: F.flatten(F.transform(cuts, lambda n: F.array(ask(h, n, "allow"), ask(h, n, "block"))))))
    listed = rules.select(F.concat_ws(" ", "action", "host", "path").alias("key"))
    cascade = build_cascade(listed, pages.select(F.explode(asked["key"]).alias("key")))
    decides = F.array_max(F.filter(asked, lambda a: cascade.holds(a["key"])))
    return pages.withColumns({"host": url_host(F.col(url)), "path": path, "rule": decides["rule"], "verdict": F.coalesce(decides["action"], F.lit("allow"))})
