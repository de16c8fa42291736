"""Benchmark decontamination by spaced seeds.

A seed is a window of words of which a fixed mask reads only some positions,
so texts that differ at the others still share its hash.  Seeds of all windows
of the benchmark meet those of the documents in a join.  Each hit names an
alignment of a document with an item, and the alignment is then checked word by
word: it is a leak if some stretch of the item agrees in most of its words.

The masks lose nothing: wherever a stretch may differ and still be a leak, some
window reads only words that agree.  Items shorter than a stretch have masks of
their own length, which documents are searched for only if there are such items.

Everything is DataFrame functions; no Python runs on the executors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopline.llm.staging import staged


@dataclass(frozen=True)
class SeedRules:
    #: 1: the position is read, 0: any word may stand there.  For every two
    #: words of a stretch, one of these fits into it without reading them.
    masks: tuple[str, ...] = ("11101011", "110100111")
    #: Words of an item that must appear in a document (all, if it has fewer) ...
    stretch: int = 13
    #: ... and the share of them that must agree.
    agreeing: float = 0.8
    #: Seeds of the benchmark up to which they are broadcast (24 bytes each).
    broadcast_seeds: int = 2_000_000


    def masks_for(self, length: int) -> tuple[str, ...]:
        """The masks for items of ``length`` words.

        Those of short items leave out as many of five groups of words as words
        may differ, in every way, so that one of them reads no such word."""
        if length >= self.stretch:
            return self.masks
        differing = length - math.ceil(self.agreeing * length)
        left_out = combinations(range(min(5, length)), differing)
        return tuple("".join("0" if i * min(5, length) // length in groups else "1" for i in range(length)) for groups in left_out)


def word_hashes(text: Column) -> Column:
    """Hashes of the runs of letters and digits, in lower case."""
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))
    return F.transform(F.split(plain, " "), lambda word: F.xxhash64(word))


def _seeds(rows: DataFrame, masks: tuple[str, ...]) -> DataFrame:
    """(id, seed, at): the hash of every mask at every word of ``words`` where it fits."""

    def hashed(mask: str) -> Column:
        read = [i for i, bit in enumerate(mask) if bit == "1"]
        last = F.size("words") - len(mask)
        starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda s: F.xxhash64(F.lit(mask), *[F.get("words", s + i) for i in read]))

    # One mask's seeds follow the other's, so a seed's place in its own array is its word.
    hashes = rows.select("id", F.explode_outer(F.array(*map(hashed, masks))).alias("seeds"))
    return hashes.select("id", F.posexplode_outer("seeds").alias("at", "seed"))


def leaks(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
    item: str = "item_id", item_text: str = "text", rules: SeedRules = SeedRules(),
) -> DataFrame:
    """One row per document and benchmark item found in it: ``key``, ``item``,
    ``first_word``, where the item's first word falls in the document, counted
    from 0 (below 0 if the document starts inside the item), ``n_compared``
    and ``n_equal`` words of the best alignment.

    Items of any length are searched for, so an item of one word is found in
    every document with this word.  Null and empty texts hold nothing and are
    held by none.  Null ids are ids like others, and rows that share an id are
    judged together."""
    items = benchmark.select(F.col(item).alias("id"), word_hashes(F.col(item_text)).alias("words"))
    items = items.where(F.get("words", F.lit(0)) != F.xxhash64(F.lit("")))
    words = docs.select(F.col(key).alias("id"), word_hashes(F.col(text)).alias("words"))
    length = F.least(F.size("words"), F.lit(rules.stretch))
    lengths = sorted(n for (n,) in items.select(length).distinct().collect())
    masks = {n: rules.masks_for(n) for n in lengths}
    none = _seeds(items.limit(0), rules.masks)
    sought = reduce(DataFrame.unionByName, [_seeds(items.where(length == n), masks[n]) for n in lengths], none)
    sought = sought.select("seed", F.col("id").alias("item"), F.col("at").alias("item_at")).persist()
    small = sought.count() <= rules.broadcast_seeds
    every = tuple(dict.fromkeys(chain.from_iterable(masks.values()))) or rules.masks
    hits = _seeds(words, every).join(F.broadcast(sought) if small else sought, "seed")
    # Hits on one alignment are one case, however many windows agree.
    cases = hits.select(F.col("id").alias("doc"), "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    cases = staged(cases, "alignments")

    suspects = words.join(cases.select("doc").distinct(), F.col("id").eqNullSafe(F.col("doc")), "left_semi")
    suspects = suspects.select(F.col("id").alias("doc_id_"), F.col("words").alias("doc_words"))
    wanted = items.select(F.col("id").alias("item_id_"), F.col("words").alias("item_words"))
    aligned = cases.join(suspects, F.col("doc").eqNullSafe(F.col("doc_id_"))).join(wanted, F.col("item").eqNullSafe(F.col("item_id_")))
    first = F.greatest(F.lit(0), -F.col("shift"))
    last = F.least(F.size("item_words"), F.size("doc_words") - F.col("shift")) - 1
    equal = F.transform(
        F.sequence(first, last),
        lambda i: F.when(F.get("item_words", i) == F.get("doc_words", i + F.col("shift")), 1).otherwise(0),
    )
    stretch = F.least(F.lit(rules.stretch), F.size("item_words"))
    total = lambda flags: F.aggregate(flags, F.lit(0), lambda a, b: a + b)
    compared = aligned.where(last >= first).select("doc", "item", "shift", equal.alias("equal"), stretch.alias("stretch"))
    starts = F.sequence(F.lit(1), F.size("equal") - F.col("stretch") + 1)
    leaked = F.exists(starts, lambda s: total(F.slice("equal", s, F.col("stretch"))) >= rules.agreeing * F.col("stretch"))
    proven = compared.where(F.size("equal") >= F.col("stretch")).where(leaked)
    best = F.max(F.struct(total(F.col("equal")).alias("n_equal"), F.size("equal").alias("n_compared"), F.col("shift").alias("first_word")))
    return (
        proven.groupBy("doc", "item").agg(best.alias("best"))
        .select(F.col("doc").alias(key), F.col("item").alias(item), "best.first_word", "best.n_compared", "best.n_equal")
    )
