"""URL filter: host and path rules first, then exact blocklist membership by a cascade of Bloom filters.

The first filter of the cascade encodes the listed keys.  Some keys of the
corpus that aren't listed pass it; the second filter encodes those.  Some
listed keys pass the second; the third encodes those, and so on until no key of
the corpus is wrong.  Because the levels were built over the corpus's complete
set of keys, the first level that a key fails tells exactly whether it is
listed: no join with the blocklist is needed.

Filters are arrays of 64-bit words attached as one value.  Everything is built
from SQL functions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.llm.storage import written

#: Hash functions of a filter, and bits for each key it encodes: about 2 % of other keys pass.
HASHES = 4
BITS_PER_KEY = 9


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty if there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty if there is none."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """(rule as text, its verdict) of the longest rule that fits; nulls where none does."""
    name = verdict = None
    for rule in sorted(rules, key=lambda r: -len(r.host + r.path)):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        name = F.when(fits, rule.host + rule.path) if name is None else name.when(fits, rule.host + rule.path)
        verdict = F.when(fits, rule.verdict) if verdict is None else verdict.when(fits, rule.verdict)
    if name is None:
        return F.lit(None).cast("string"), F.lit(None).cast("string")
    return name, verdict


def _places(key: Column, level: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(k)), F.lit(bits)) for k in range(HASHES)]


def _passes(key: Column, level: int, words: DataFrame, bits: int) -> Column:
    """Whether a filter, the only value of ``words``, holds every place of a key."""
    found = F.lit(True)
    for place in _places(key, level, bits):
        word = F.get(words.scalar(), F.floor(place / 64).cast("int"))
        found = found & (F.getbit(word, (place % 64).cast("int")) == 1)
    return found


def _filter(keys: DataFrame, level: int, bits: int) -> DataFrame:
    """One row with the words of the Bloom filter of ``keys``."""
    places = keys.select(F.explode(F.array(*_places(F.col("key"), level, bits))).alias("place"))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("place") % 64).cast("int"))
    words = places.select(F.floor(F.col("place") / 64).cast("int").alias("at"), bit.alias("word"))
    # Words without a bit are added, so that a word's place in the array is its number.
    empty = keys.sparkSession.range(bits // 64).select(F.col("id").cast("int").alias("at"), F.lit(0).cast("bigint").alias("word"))
    whole = words.unionByName(empty).groupBy("at").agg(F.bit_or("word").alias("word"))
    in_order = F.array_sort(F.collect_list(F.struct("at", "word")))
    return whole.agg(F.transform(in_order, lambda w: w["word"]).alias("words"))


class Cascade:
    """Exact membership of the keys of a corpus in a list.

    A listed key costs about a byte and a half in each executor, all levels
    together: a blocklist of ten million hosts takes 15 MB.
    """

    def __init__(self, universe: DataFrame):
        """``universe`` holds all keys that will be asked for: columns key and listed, in any number of rows.

        Null keys are in no list; a key counts as listed if any of its rows says so.
        """
        named = universe.where("key is not null").groupBy("key").agg(F.coalesce(F.max("listed"), F.lit(False)).alias("listed"))
        keys = written(named, "keys")
        self.levels: list[tuple[DataFrame, int]] = []
        open_keys = {True: keys.where("listed"), False: keys.where("not listed")}
        encoded = open_keys[True]
        while n := encoded.count():
            level, bits = len(self.levels), 64 * math.ceil(n * BITS_PER_KEY / 64)
            words = written(_filter(encoded, level, bits), "filter")
            self.levels.append((words, bits))
            tested = level % 2 == 1
            wrong = open_keys[tested].where(_passes(F.col("key"), level, words, bits))
            encoded = open_keys[tested] = written(wrong, "passed")

    def lists(self, key: Column) -> Column:
        """Whether a key of the corpus is listed."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            answer = F.when(_passes(key, level, *self.levels[level]), answer).otherwise(F.lit(level % 2 == 1))
        return F.coalesce(answer, F.lit(False))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], blocked_host: Column) -> DataFrame:
    """page_id, host, path, rule and verdict of each page's url.

    The longest rule that fits decides; else a page is blocked if its host is
    listed.  ``blocked_host`` says of a column ``host`` whether the list holds it.
    Null urls and urls without ``://`` have an empty host and path, and are allowed.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    hosts = parts.select("host").distinct()
    cascade = Cascade(hosts.select(F.col("host").alias("key"), blocked_host.alias("listed")))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    listed = F.when(cascade.lists(F.col("host")), "block").otherwise("allow")
    return parts.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, listed).alias("verdict"))
