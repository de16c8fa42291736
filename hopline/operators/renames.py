"""Proposals for fields that a source has renamed, from the values they hold.

Each column is reduced to a theta sketch: the least hashes of its distinct
values.  Two sketches tell how many values their columns share, so the rows of
the old and the new data never meet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Binary logarithm of the hashes kept per column; overlaps are then off by well under 0.02.
LOG_HASHES = 15

#: Columns that share less than this by estimate share values by chance.
LEAST_OVERLAP = 0.03


def column_sketches(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: ``column_name``, the ``kind`` of its values and their ``sketch``.

    NULL, NaN and the empty string aren't values.  Numbers of all types are one
    kind.  There are no rows if ``rows`` is empty."""
    sketches, entries = [], []
    for i, name in enumerate(columns):
        type_ = rows.schema[name].dataType
        if isinstance(type_, T.NumericType):
            kind, value = "number", F.col(f"`{name}`").cast("double")
            value = F.when(~F.isnan(value), value)
        else:
            kind, value = type_.typeName(), F.col(f"`{name}`").cast("string")
            value = F.when(value != "", value)
        sketches.append(F.theta_sketch_agg(value, LOG_HASHES).alias(f"sketch_{i}"))
        entries.append(F.struct(F.lit(name).alias("column_name"), F.lit(kind).alias("kind"), F.col(f"sketch_{i}").alias("sketch")))
    schema = "array<struct<column_name: string, kind: string, sketch: binary>>"
    found = rows.agg(F.count(F.lit(1)).alias("n"), *sketches).where("n > 0")
    return found.select(F.inline(F.array(*entries).cast(schema)))


def propose_renames(old: DataFrame, new: DataFrame) -> DataFrame:
    """For each column of ``old`` that ``new`` lacks, the added column of ``new``
    that shares most of its values.

    ``overlap`` is the share of the distinct values of both that both hold.  Of
    equal overlaps the first name wins.  Where no added column of the same kind
    shares values, ``proposed_field`` is NULL and ``overlap`` 0."""
    missing = column_sketches(old, [c for c in old.columns if c not in new.columns])
    added = column_sketches(new, [c for c in new.columns if c not in old.columns])
    pairs = missing.join(added.select(F.col("column_name").alias("field"), "kind", F.col("sketch").alias("other")), "kind", "left")
    both = F.theta_sketch_estimate(F.theta_intersection("sketch", "other"))
    either = F.theta_sketch_estimate(F.theta_union("sketch", "other", LOG_HASHES))
    overlap = F.when(either > 0, both / either).otherwise(0.0)
    best = pairs.select("column_name", "field", overlap.alias("overlap")).groupBy("column_name").agg(
        F.max("overlap").alias("overlap"), F.min_by("field", F.struct(-F.col("overlap"), "field")).alias("field")
    )
    shares = F.col("overlap") >= LEAST_OVERLAP
    return best.select("column_name", F.when(shares, F.col("field")).alias("proposed_field"), F.when(shares, F.col("overlap")).otherwise(0.0).alias("overlap"))
