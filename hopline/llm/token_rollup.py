"""Token totals kept up to date by signed changes.

The totals per source, language and tokenizer version are never recounted.
Each batch of changes is summed up to one delta per group: inserted texts add,
deleted texts subtract, and a revised count adds the difference.  Deltas are
additive, so the totals are the sum over all committed batches, in any order.

A batch is committed once.  Its deltas go to a folder of their own, and one
small marker file, created only if it doesn't exist, names that folder.  A batch
that is sent again, or that stopped half-way, can neither count twice nor leave
a part of itself behind.
"""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hopline.session import create_marker, list_names, read_text

GROUP = ("source", "lang", "tokenizer")
DELTA_SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long"


def changes_between(before: DataFrame, after: DataFrame, key: str = "doc_id") -> DataFrame:
    """What turned the counts ``before`` into those ``after``.

    Both hold ``key``, the group columns and ``n_tokens``, a row per text and
    tokenizer; rows that share all but ``n_tokens`` are added up first.  Returns
    the group columns with ``old_tokens`` (null: inserted) and ``new_tokens``
    (null: deleted).  A text that changes its group leaves one and enters the
    other.  Nulls in the key or group are values like others."""
    by = [key, *GROUP]

    old = before.select(*by, F.col("n_tokens").cast("long").alias("old"), F.lit(None).cast("long").alias("new"))
    new = after.select(*by, F.lit(None).cast("long").alias("old"), F.col("n_tokens").cast("long").alias("new"))
    both = old.unionByName(new).groupBy(*by).agg(F.sum("old").alias("old_tokens"), F.sum("new").alias("new_tokens"))
    return both.where(~F.col("old_tokens").eqNullSafe(F.col("new_tokens"))).drop(key)


def deltas(changes: DataFrame) -> DataFrame:
    """One signed change of ``documents`` and ``tokens`` per group."""
    number = lambda name: F.coalesce(F.col(name), F.lit(0))
    there = lambda name: F.col(name).isNotNull().cast("int")
    return changes.groupBy(*GROUP).agg(
        F.sum(there("new_tokens") - there("old_tokens")).alias("documents"),
        F.sum(number("new_tokens") - number("old_tokens")).alias("tokens"),
    )


def commit(spark: SparkSession, store: str, batch: str, changes: DataFrame) -> bool:
    """Commit ``changes`` as ``batch``; false, and no effect, if it was already."""
    if batch in list_names(spark, f"{store}/batches"):
        return False
    folder = f"deltas/{uuid.uuid4().hex}"
    deltas(changes).write.parquet(f"{store}/{folder}")
    return create_marker(spark, f"{store}/batches/{batch}", folder)


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens per group over all committed batches; groups whose
    texts are all gone are left out."""
    batches = list_names(spark, f"{store}/batches")
    folders = [f"{store}/{read_text(spark, f'{store}/batches/{batch}')}" for batch in batches]
    if not folders:
        return spark.createDataFrame([], DELTA_SCHEMA)
    added = spark.read.schema(DELTA_SCHEMA).parquet(*folders).groupBy(*GROUP)
    return added.agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0")


def token_count(text: Column, ranks: list[bytes], split_pattern: str) -> Column:
    """Number of tokens of each text in a byte-level BPE vocabulary; 0 for null."""
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encoder = _encoder(tuple(ranks), split_pattern)
        return pd.Series([len(encoder.encode_ordinary(text or "")) for text in texts], dtype="int64")

    return count(text)


_ENCODERS: dict = {}


def _encoder(ranks: tuple[bytes, ...], split_pattern: str):
    import tiktoken

    found = (len(ranks), hash(ranks), split_pattern)
    if found not in _ENCODERS:
        numbers = {token: rank for rank, token in enumerate(ranks)}
        _ENCODERS[found] = tiktoken.Encoding("ranks", pat_str=split_pattern, mergeable_ranks=numbers, special_tokens={})
    return _ENCODERS[found]
