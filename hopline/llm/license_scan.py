"""Licences and rights notices in texts, found by ordered signature rules.

A text is reduced to words in lower case.  A rule is tried only if the text
holds its keyword, so most texts are read once, for keywords.  The words of the
others are numbered, ``all#0 rights#1 ...``, and each match carries its first and
last word.  A match within that of a rule at least as strong gives way to it: of
``gpl version 3`` only the whole counts, not the ``gpl`` in it.

Everything is DataFrame functions; no Python runs on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopline.llm.license_rules import PHRASES, RULES, Rule

#: What each strength of a rule says for the presence of a licence.
CONFIDENCE = {1: 0.4, 2: 0.8, 3: 0.95}

MATCH = "struct<first_word: int, last_word: int, rank: int, strength: int, label: string>"

#: All ASCII characters but letters and digits.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def numbered(pattern: str) -> str:
    """``pattern`` for words that have their number behind them."""
    optional = pattern.replace(" ?", r"(?:#\d+ )?")
    return rf"(?<![^ ])(?:{re.sub('(?<!\\\\d[+]) ', r'#\\d+ ', optional)})#\d+"


def gates(keywords: Iterable[str]) -> list[str]:
    """The fewest keywords of which one is in any text that holds any keyword."""
    found: list[str] = []
    for keyword in sorted({*keywords, "licen"}, key=lambda k: (len(k), k)):
        if not any(gate in keyword for gate in found):
            found.append(keyword)
    return found


def _held(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """``rows`` with a column that is worked out once, however often it is used."""
    return rows.select("*", F.explode_outer(F.array(value)).alias(name))


def matches(words: Column, numbered_words: Column, rules: Sequence[Rule]) -> Column:
    """All matches of the rules whose keyword is among ``words``."""
    values = [{"rank": i, "keyword": rule.keyword, **rule._asdict(), "pattern": numbered(rule.pattern)} for i, rule in enumerate(rules)]
    table = F.array(*[F.struct(*[F.lit(value).alias(name) for name, value in row.items()]) for row in values])
    number = lambda match, place: F.element_at(F.regexp_extract_all(match, F.lit(r"#(\d+)"), 1), place).cast("int")
    found = lambda rule: F.transform(
        F.regexp_extract_all(numbered_words, rule["pattern"], 0),
        lambda match: F.struct(
            number(match, 1).alias("first_word"), number(match, -1).alias("last_word"), rule["rank"].alias("rank"), rule["strength"].alias("strength"), rule["label"].alias("label")
        ),
    )
    return F.flatten(F.transform(F.filter(table, lambda rule: F.contains(words, rule["keyword"])), found))


def unsuppressed(found: Column) -> Column:
    """Those of the matches that lie in no other match at least as strong; of
    equal ones, that of the first rule.

    The matches are passed over from left to right, longer ones first, with the
    furthest end so far of matches of each strength or more."""
    ordered = F.array_sort(found, lambda a, b: F.when(a["first_word"] != b["first_word"], a["first_word"] - b["first_word"]).when(a["last_word"] != b["last_word"], b["last_word"] - a["last_word"]).when(a["strength"] != b["strength"], b["strength"] - a["strength"]).otherwise(a["rank"] - b["rank"]))
    levels = sorted(CONFIDENCE)
    start = F.struct(F.array().cast(f"array<{MATCH}>").alias("kept"), *[F.lit(-1).alias(f"end_{n}") for n in levels])

    def onward(state: Column, match: Column) -> Column:
        end = reduce(lambda rest, n: F.when(match["strength"] == n, state[f"end_{n}"]).otherwise(rest), levels, F.lit(-1))
        kept = F.when(end >= match["last_word"], state["kept"]).otherwise(F.concat(state["kept"], F.array(match)))
        ends = [F.when(match["strength"] >= n, F.greatest(state[f"end_{n}"], match["last_word"])).otherwise(state[f"end_{n}"]).alias(f"end_{n}") for n in levels]
        return F.struct(kept.alias("kept"), *ends)

    return F.aggregate(ordered, start, onward, lambda state: state["kept"])


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: Sequence[Rule] = RULES, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """One row per document: ``key``, ``n_words``, ``phrases`` (every place of a
    phrase: ``first_word``, ``last_word``, ``label``), ``matches`` of the rules
    that no other match suppresses (also with ``strength``), and ``score``, the
    confidence of the strongest, from 0 to 1.

    Words are runs of letters and digits, with all characters outside ASCII
    taken as letters, and counted from 0.  Null and blank texts have none.  Rows
    that share a key, null keys too, each have their own row."""
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = _held(rows, "plain", F.trim(F.regexp_replace("text", _BETWEEN_WORDS, " "))).drop("text")
    as_rules = [Rule(label, 2, phrase) for phrase, label in phrases.items()]
    rows = _held(rows, "lower", F.lower("plain"))
    keywords = F.array(*map(F.lit, gates(rule.keyword for rule in [*rules, *as_rules])))
    may_match = F.exists(keywords, lambda keyword: F.contains("lower", keyword))
    ascii_lower = F.translate("plain", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    with_numbers = F.array_join(F.transform(F.split(ascii_lower, " "), lambda word, i: F.concat(word, F.lit("#"), i.cast("string"))), " ")
    rows = _held(rows, "numbered", F.when(may_match, with_numbers))
    none = F.array().cast(f"array<{MATCH}>")
    rows = _held(rows, "all_phrases", F.when(F.col("numbered").isNotNull(), matches(F.col("lower"), F.col("numbered"), as_rules)).otherwise(none))
    rows = _held(rows, "found", F.when(F.col("numbered").isNotNull(), matches(F.col("lower"), F.col("numbered"), rules)).otherwise(none))
    kept = F.when(F.size("found") > 0, unsuppressed(F.col("found"))).otherwise(none)
    rows = _held(rows, "kept", kept)
    certain = lambda found: F.coalesce(F.array_max(F.transform(found, lambda match: reduce(lambda rest, n: F.when(match["strength"] == n, CONFIDENCE[n]).otherwise(rest), CONFIDENCE, F.lit(0.0)))), F.lit(0.0))
    span = lambda match: F.struct(match["first_word"].alias("first_word"), match["last_word"].alias("last_word"), match["label"].alias("label"))
    return rows.select(
        F.col("key").alias(key),
        F.when(F.col("plain") == "", 0).otherwise(F.length("plain") - F.length(F.replace("plain", F.lit(" "), F.lit(""))) + 1).cast("long").alias("n_words"),
        F.transform("all_phrases", span).alias("phrases"),
        F.transform("kept", lambda match: F.struct(match["first_word"].alias("first_word"), match["last_word"].alias("last_word"), match["label"].alias("label"), match["strength"].alias("strength"))).alias("matches"),
        F.greatest(certain(F.col("all_phrases")), certain(F.col("kept"))).alias("score"),
    )
