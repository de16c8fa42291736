"""Quality rules: per-text measures and lines that recur across documents.

Lines are normalised and hashed, and each host's distinct documents per line
are counted.  Lines above the limits are page furniture.  They are taken out,
and a document that keeps too little of its text is rejected.

Copies of one page also share their lines, without making them furniture.  So
documents are told apart by their own lines, and those without any count as one.
A line is a document's own unless it is shared, or much of its start or end is: then
it is a shared line in which some words were changed, as near copies have them.

A table without rows has no furniture, and equal texts are judged alike.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hopline.llm.staging import staged
from hopline.llm.text import WORDS, words_column

_SYMBOLS = re.compile(r"[#*$%&|<>]")

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class LineLimits:
    """When a line is furniture, and how much of a text must remain."""

    #: Documents of one host that may share a line, copies counted once.
    documents: int = 20
    #: The same for the start or end of a line.
    ends: int = 10
    #: Least share of a document's words outside furniture lines.
    remaining: float = 0.2


def repeated_words(words: list[str], window: int = 5) -> int:
    """Words covered by runs of ``window`` words that occur twice or more."""
    runs = list(zip(*(words[i:] for i in range(window))))
    if len(set(runs)) == len(runs):
        return 0
    seen: set = set()
    repeated = {run for run in runs if run in seen or seen.add(run)}
    covered = end = 0
    for start, run in enumerate(runs):
        if run in repeated:
            covered += start + window - max(start, end)
            end = start + window
    return covered


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    words = WORDS.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORDS.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(_SYMBOLS.findall(text or "")),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in MEASURES]))
def text_measures(texts: pd.Series) -> pd.DataFrame:
    """Words, characters in words, symbols, repeated lines and words in
    repeated five-word runs of each text; all 0 for a null text."""
    return pd.DataFrame([measure(text) for text in texts], columns=MEASURES)


def normal_line(line: Column) -> Column:
    """Lower case, single spaces, and one form for all numbers."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), r"\p{N}+", "0"), r"[\s\p{Z}]+", " "))


def _lines(docs: DataFrame, key: str, text: str, host: str) -> DataFrame:
    """Each document's lines with a word: hashes of the line, its start and its
    end, its number of words, and the hash of all the document's lines, ``page``."""
    lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n")
    counted = F.transform(lines, lambda line: F.struct(normal_line(line).alias("text"), F.size(words_column(line)).alias("words")))
    parted = F.transform(
        F.filter(counted, lambda line: line["words"] > 0),
        lambda line: F.struct(F.xxhash64(line["text"]).alias("line"), line["words"].alias("words"), F.split(line["text"], " ").alias("parts")),
    )

    def hashed(line: Column) -> Column:
        # Half of a short line, so that a common opening doesn't count, and eight words of
        # a long one; mostly the same length for lines that differ by a word.
        size = F.size(line["parts"])
        end = F.least(F.lit(8), 2 * F.ceil(size / 4), size).cast("int")
        first, last = F.slice(line["parts"], F.lit(1), end), F.slice(line["parts"], -end, end)
        return F.struct(line["line"].alias("line"), line["words"].alias("words"), F.xxhash64(F.lit(0), first).alias("first"), F.xxhash64(F.lit(1), last).alias("last"))

    rows = docs.select(F.col(key).alias("key"), F.col(host).alias("host"), F.transform(parted, hashed).alias("lines"))
    page = F.xxhash64(F.array_sort(F.array_distinct(F.col("lines.line"))))
    rows = rows.select("key", "host", page.alias("page"), F.explode_outer("lines").alias("l")).where("l IS NOT NULL")
    return rows.select("key", "host", "page", "l.*")


def _recurring(rows: DataFrame, part: str, document: str, limit: int) -> DataFrame:
    """(host, ``part``) found beside over ``limit`` values of ``document``, marked ``recurs``.

    Each pair is first summed up by itself, so that no task meets all rows of a line."""
    once = rows.groupBy("host", part, document).agg(F.lit(1).alias("one"))
    return once.groupBy("host", part).agg(F.count("one").alias("n")).where(F.col("n") > limit).select("host", part, F.lit(True).alias("recurs"))


def _marked(rows: DataFrame, found: DataFrame, part: str, name: str) -> DataFrame:
    """``rows`` with a column ``name``: whether their ``part`` is in ``found``."""
    found = found.select(F.col("host").alias("host_"), F.col(part).alias("part_"), F.col("recurs").alias(name))
    joined = rows.join(found, F.col("host").eqNullSafe(F.col("host_")) & (F.col(part) == F.col("part_")), "left")
    return joined.select(*rows.columns, F.coalesce(name, F.lit(False)).alias(name))


def _furniture(lines: DataFrame, limits: LineLimits) -> DataFrame:
    """(host, line) of the lines that too many different documents share."""
    pages = _marked(lines, _recurring(lines, "line", "page", limits.documents), "line", "shared")
    pages = pages.groupBy("host", "page", "line").agg(*[F.first(c).alias(c) for c in ("first", "last", "shared")])
    # Only pages with a shared line matter from here on.
    holders = pages.where("shared").select(F.col("host").alias("host_"), F.col("page").alias("page_")).distinct()
    pages = staged(pages.join(holders, F.col("host").eqNullSafe(F.col("host_")) & (F.col("page") == F.col("page_")), "left_semi"), "pages")

    own = pages.where("NOT shared")
    for end in ("first", "last"):
        own = _marked(own, _recurring(pages, end, "page", limits.ends), end, f"{end}_shared")
    own = own.where("NOT first_shared AND NOT last_shared").groupBy(F.col("host").alias("host_"), F.col("page").alias("page_"))
    own = own.agg(F.bit_xor("line").alias("own"))
    known = pages.where("shared").join(own, F.col("host").eqNullSafe(F.col("host_")) & (F.col("page") == F.col("page_")), "left")
    return _recurring(known.select("host", "line", F.coalesce("own", F.lit(0)).alias("own")), "line", "own", limits.documents)


def remaining_words(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source", limits: LineLimits = LineLimits()) -> DataFrame:
    """Per document that holds a furniture line: ``key``, ``line_words``, its
    words, and ``furniture_words``, those in such lines.

    Rows that share a key are judged together, null keys included, and a null
    host is a host.  Documents without a furniture line are left out."""
    lines = staged(_lines(docs, key, text, host), "lines")
    marked = _marked(lines.select("key", "host", "line", "words"), _furniture(lines, limits), "line", "furniture")
    return (
        marked.groupBy("key")
        .agg(F.sum("words").alias("line_words"), F.sum(F.when(F.col("furniture"), F.col("words"))).alias("furniture_words"))
        .where("furniture_words > 0")
    )


def judge(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source", limits: LineLimits = LineLimits()) -> DataFrame:
    """One row per document: ``key``, the text measures, ``furniture_words``,
    ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ten words, or over a fifth of them in repeated
    runs; a null or blank text fails.  ``kept``: not failed, and not depleted
    by the removal of furniture lines."""
    measured = docs.select(F.col(key).alias("key"), text_measures(F.col(text)).alias("m")).select("key", "m.*")
    lines = remaining_words(docs, key, text, host, limits).withColumnRenamed("key", "line_key")
    joined = measured.join(lines, measured["key"].eqNullSafe(lines["line_key"]), "left")
    depleted = F.col("line_words") - F.col("furniture_words") < limits.remaining * F.col("line_words")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return joined.select(
        F.col("key").alias(key),
        *MEASURES,
        F.coalesce("furniture_words", F.lit(0)).alias("furniture_words"),
        failed.alias("base_failed"),
        (~failed & ~F.coalesce(depleted, F.lit(False))).alias("kept"),
    )
