"""URL rules held in a cascade of Bloom filters.

A Bloom filter never misses a listed key but lets some others through.  The
cascade mends that for a known set of keys, the universe: its second level
encodes the unlisted keys that passed the first, its third the listed keys
that passed the second, and so on until no key is mistaken.  Membership is
then exact for every key of the universe, with no join and no copy of the
list: a few bits per listed key, as a constant in the expression.

Here the universe is every key under which a rule could fit a URL of the
table: each domain of its host with each beginning of its path.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits that a filter level may take; beyond this the list is too long for a constant.
MOST_BITS = 2**28


@dataclass(frozen=True)
class Rule:
    """A host with the beginning of a path.  It fits the host and its subdomains."""

    host: str
    path: str
    block: bool

    @property
    def key(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class Level:
    """One Bloom filter: its size in bits, number of hashes and 32-bit words."""

    seed: int
    bits: int
    hashes: int
    words: str

    def contains(self, key: Column) -> Column:
        words = F.split(F.lit(self.words), ",").cast("array<bigint>")
        found = F.lit(True)
        for i in range(self.hashes):
            bit = _bit(key, self.seed, i, self.bits)
            found = found & (F.expr("0") != F.get(words, (bit / 32).cast("int")).bitwiseAND(_power(bit % 32)))
        return found


def _bit(key: Column, seed: int, i: int, bits: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(seed), F.lit(i)), F.lit(bits))


def _power(n: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), n.cast("int"))


def bloom_level(keys: DataFrame, n_keys: int, rate: float, seed: int) -> Level:
    """A filter of the ``key`` column that lets through about ``rate`` of other keys."""
    bits = max(32, math.ceil(-n_keys * math.log(rate) / math.log(2) ** 2))
    if bits > MOST_BITS:
        raise ValueError(f"{n_keys} keys need a filter of {bits} bits; {MOST_BITS} is the most")
    hashes = max(1, round(-math.log2(rate)))
    bit = F.explode(F.array(*[_bit(F.col("key"), seed, i, bits) for i in range(hashes)]))
    set_bits = keys.select(bit.alias("bit")).groupBy((F.col("bit") / 32).cast("int").alias("word"))
    words = {r[0]: r[1] for r in set_bits.agg(F.bit_or(_power(F.col("bit") % 32))).collect()}
    return Level(seed, bits, hashes, ",".join(str(words.get(i, 0)) for i in range(bits // 32 + 1)))


@dataclass(frozen=True)
class Cascade:
    levels: tuple[Level, ...]

    def contains(self, key: Column) -> Column:
        """True for listed keys of the universe, false for its other keys and null."""
        found = F.lit(len(self.levels) % 2 == 1)
        for depth in range(len(self.levels) - 1, -1, -1):
            found = F.when(self.levels[depth].contains(key), found).otherwise(F.lit(depth % 2 == 1))
        return F.coalesce(found, F.lit(False))


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """The cascade of the ``key`` column of ``listed`` over that of ``universe``.

    Both may repeat keys and hold nulls, which are never members.  Only the
    first level reads the universe; what passes it is about as long as the list."""
    inside = listed.where("key IS NOT NULL").distinct()
    n_inside, n_universe = inside.count(), universe.count()
    if not n_inside:
        return Cascade(())
    # This rate lets through about as many unlisted keys as there are listed
    # ones, which makes the levels smallest in sum.
    rate = min(0.5, n_inside * math.sqrt(2) / max(1, n_universe))
    levels = [bloom_level(inside, n_inside, rate, 0)]
    passed = universe.where(levels[0].contains(F.col("key"))).distinct().join(inside, "key", "left_anti").persist()
    encoded, other = passed, inside
    while n := encoded.count():
        level = bloom_level(encoded, n, 0.5, len(levels))
        levels.append(level)
        encoded, other = other.where(level.contains(F.col("key"))), encoded
    passed.unpersist()
    return Cascade(tuple(levels))


def url_host(url: Column) -> Column:
    """Host in lower case (A-Z): what follows the first ``://`` up to ``/``,
    ``?``, ``#`` or the end; empty for a null or other text."""
    return F.coalesce(F.translate(F.regexp_extract(url, _URL, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Path from the host's end up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


_URL = r"(?s)^(?:(?!://).)*://([^/?#]*)([^?#]*)"


def rule_keys(host: Column, path: Column, lengths: Sequence[int]) -> Column:
    """Every key under which a rule with a path of one of ``lengths`` could
    fit, longest first, which is the order in which rules win."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths]), lambda start: start.isNotNull())
    keys = F.flatten(F.transform(domains, lambda domain: F.transform(starts, lambda start: F.concat(domain, start))))
    return F.when(host == "", F.array().cast("array<string>")).otherwise(F.reverse(F.array_sort(keys, _by_length)))


def _by_length(a: Column, b: Column) -> Column:
    return F.when(F.length(a) < F.length(b), -1).when(F.length(a) > F.length(b), 1).otherwise(0)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], key: str = "page_id", url: str = "url") -> DataFrame:
    """Per row: ``key``, ``host``, ``path``, the longest ``rule`` that fits (or
    null) and the ``verdict``, ``block`` or ``allow``.

    A URL that no rule fits is in neither list and so allowed, as is a null
    URL or a text without ``://``."""
    lengths = sorted({len(rule.path) for rule in rules})
    parts = pages.select(F.col(key).alias(key), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    keyed = parts.withColumn("keys", rule_keys(F.col("host"), F.col("path"), lengths))
    universe = keyed.select(F.explode_outer("keys").alias("key"))
    spark = pages.sparkSession
    cascades = [
        build_cascade(spark.createDataFrame([(r.key,) for r in rules if r.block == block], "key string"), universe)
        for block in (True, False)
    ]
    blocked, allowed = cascades
    fitting = F.filter("keys", lambda k: blocked.contains(k) | allowed.contains(k))
    judged = keyed.withColumn("rule", F.get(fitting, F.lit(0)))
    verdict = F.when(blocked.contains(F.col("rule")), "block").otherwise("allow")
    return judged.select(key, "host", "path", "rule", verdict.alias("verdict"))
