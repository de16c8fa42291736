"""Structured Streaming versions of the refresh: records and page responses
processed as they arrive instead of once a day.

Every query keeps its progress (source offsets and operator state) in a
checkpoint folder, so a restart resumes where it stopped.  Sinks are either
Spark's file sink (exactly-once through its commit log) or ``foreachBatch``
writers whose effect is idempotent per batch, so a batch replayed after a
failure changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hopline import session as S
from hopline.functions import json as J
from hopline.functions.text import normalise_country
from hopline.operators.paging import RUN_KEY, landing_records
from hopline.plans.landing import LANDING_SCHEMA
from hopline.plans import layers
from hopline.sources.files import overwrite_partitions, read_parquet, read_partitioned
from hopline.spec import BREWERIES, PipelineSpec


@dataclass(frozen=True)
class StreamPaths:
    """Where one streaming query keeps its output and its checkpoint."""

    output: str
    checkpoint: str

    @classmethod
    def under(cls, root: str) -> "StreamPaths":
        r = root.rstrip("/")
        return cls(f"{r}/output", f"{r}/checkpoint")


@dataclass(frozen=True)
class StreamSource:
    """A folder that Parquet files arrive in, optionally only the files whose
    names match ``glob``, read ``max_files`` files per micro-batch."""

    folder: str
    schema: T.StructType
    glob: str | None = None
    max_files: int | None = None


def file_stream(spark: SparkSession, src: StreamSource) -> DataFrame:
    reader = spark.readStream.schema(src.schema)
    if src.glob:
        reader = reader.option("pathGlobFilter", src.glob)
    if src.max_files:
        reader = reader.option("maxFilesPerTrigger", src.max_files)
    return reader.parquet(src.folder)


def run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---- records ----------------------------------------------------------------


def _distinct(rows: DataFrame) -> DataFrame:
    """Each distinct row once over the whole stream.  The state holds a SHA-256
    digest per row, so its size doesn't depend on how long the values are."""
    is_number = lambda f: isinstance(f.dataType, (T.DoubleType, T.FloatType))
    # Minus zero equals zero.
    values = [F.when(F.col(f.name) == 0, 0.0).otherwise(F.col(f.name)).alias(f.name) if is_number(f) else F.col(f.name) for f in rows.schema.fields]
    digest = F.unhex(F.sha2(F.to_json(F.struct(*values)), 256))
    return rows.withColumn("_digest", digest).dropDuplicates(["_digest"]).drop("_digest")


def stream_dedup_records(
    spark: SparkSession, src: StreamSource, paths: StreamPaths
) -> DataFrame:
    """Pass each distinct record on the first time its exact values are seen.
    A digest of each seen row is operator state in the checkpoint, so a restart
    never passes a row twice; the file sink commits each batch once."""
    deduped = _distinct(file_stream(spark, src))
    q = (
        deduped.writeStream.format("parquet")
        .option("path", paths.output)
        .option("checkpointLocation", paths.checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    return read_parquet(spark, paths.output).select(*src.schema.fieldNames())


def _clean_stream(rows: DataFrame, spec: PipelineSpec) -> DataFrame:
    """Silver's cleaning on a stream: whole-stream dedup of the raw projected
    rows first, then fills and the country normalisation."""
    projected = _distinct(rows.select(*[F.col(s).alias(t) for s, t in spec.column_map]))
    exprs = []
    for t in spec.silver_columns:
        c = F.col(t)
        if t == spec.normalised_column:
            exprs.append(normalise_country(c).alias(t))
        elif t in spec.numeric_fill_columns:
            exprs.append(F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c).alias(t))
        else:
            exprs.append(F.coalesce(c, F.lit("")).alias(t))
    return projected.select(*exprs)


def stream_gold_counts(
    spark: SparkSession, src: StreamSource, paths: StreamPaths, spec: PipelineSpec = BREWERIES
) -> DataFrame:
    """Keep gold counts current while bronze records stream in.  Counts are
    stateful (update mode); each batch's changed groups are merged into the
    stored gold table by key, which makes a replayed batch a no-op."""
    counts = _clean_stream(file_stream(spark, src), spec).groupBy(*spec.group_keys).agg(
        F.count(F.lit(1)).alias(spec.count_column)
    )
    keys = list(spec.group_keys)
    part = spec.partition_column

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Counts in update mode are absolute, so merging a replayed batch
        # again gives the same table.  Only the countries the batch touched
        # are read (partition pruning) and rewritten (dynamic overwrite).
        updates = S.cut_lineage(batch.select(*keys, spec.count_column).withColumn(part, F.col(spec.partition_source)))
        touched = [r[0] for r in updates.select(part).distinct().collect()]
        if not touched:
            return
        merged = updates
        if S.path_exists(spark, paths.output):
            named = [c for c in touched if c != ""]
            pick = F.col(part).isin(*named) if named else F.lit(False)
            if "" in touched:
                pick = pick | F.col(part).isNull()
            old = layers.read_gold(spark, paths.output).where(pick)
            old = layers.restore_partition_copy(old, spec)
            merged = old.join(updates.select(*keys), keys, "left_anti").unionByName(updates)
        merged = S.cut_lineage(merged)
        overwrite_partitions(merged, paths.output, [part])

    q = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    return layers.read_gold(spark, paths.output).select(*keys, spec.count_column)


# ---- page responses -----------------------------------------------------------


def stream_page_landing(
    spark: SparkSession, src: StreamSource, paths: StreamPaths
) -> DataFrame:
    """Land records as page responses arrive.  Each batch appends its
    responses to a staged log, then re-decides only the runs it touched from
    everything logged for them so far, replacing those runs' landed records.
    Copies of a fetch_id are ignored, and replaying a batch repeats the same
    decision, so nothing is lost or landed twice."""
    log_path = f"{paths.output.rstrip('/')}_log"

    def land(batch: DataFrame, batch_id: int) -> None:
        # The staged log is partitioned by run, so re-deciding the runs of
        # this batch reads only their folders, however long the log grows.
        batch = S.cut_lineage(batch)
        touched = batch.select(*RUN_KEY).distinct()
        if touched.isEmpty():
            return
        batch.write.mode("append").partitionBy(*RUN_KEY).parquet(log_path)
        log = spark.read.schema(src.schema).parquet(log_path).join(touched, RUN_KEY, "left_semi")
        # A row without a page for each run: one that now has no records is replaced too.
        (
            landing_records(log)
            .unionByName(touched, allowMissingColumns=True)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*RUN_KEY)
            .parquet(paths.output)
        )

    q = (
        file_stream(spark, src)
        .writeStream.option("checkpointLocation", paths.checkpoint)
        .foreachBatch(land)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    out = spark.read.schema(LANDING_SCHEMA).parquet(paths.output).where("page IS NOT NULL")
    return out.select(*RUN_KEY, "page", "pos", *BREWERIES.api_fields)


def stream_page_windows(
    spark: SparkSession,
    src: StreamSource,
    paths: StreamPaths,
    window: str = "1 hour",
    lateness: str = "2 hours",
) -> DataFrame:
    """Responses and errors per feed in hourly event-time windows of
    fetched_at.  The watermark bounds the state: a response fetched more
    than ``lateness`` before the newest fetch time already seen is dropped,
    and copies of a fetch_id are dropped within the same bound.  Window
    counts are emitted in update mode and merged by (feed, window) into the
    output table, so the table holds every window, including ones still
    open when the stream stops, and a replayed batch changes nothing.  The
    table has a folder per day; a batch rewrites only those of its windows."""
    stream = file_stream(spark, src).withWatermark("fetched_at", lateness)
    unique = stream.dropDuplicatesWithinWatermark(["fetch_id"])
    counts = unique.groupBy("feed_id", F.window("fetched_at", window).alias("w")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("status") != 200).alias("http_errors"),
        F.count_if((F.col("status") == 200) & J.body_kind(F.col("body")).isin(J.INVALID, J.OBJECT)).alias(
            "bad_bodies"
        ),
    )
    keys = ["feed_id", "window_start", "window_end"]

    def merge(batch: DataFrame, batch_id: int) -> None:
        updates = S.cut_lineage(
            batch.select(
                "feed_id",
                F.col("w.start").alias("window_start"),
                F.col("w.end").alias("window_end"),
                "responses",
                "http_errors",
                "bad_bodies",
                F.to_date("w.start").alias("day"),
            )
        )
        days = [day for (day,) in updates.select("day").distinct().collect()]
        if not days:
            return
        merged = updates
        if S.path_exists(spark, paths.output):
            old = read_partitioned(spark, paths.output, updates.schema).where(F.col("day").isin(days))
            merged = S.cut_lineage(old.join(updates.select(*keys), keys, "left_anti").unionByName(updates))
        overwrite_partitions(merged, paths.output, ["day"])

    q = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    return read_parquet(spark, paths.output).drop("day")
