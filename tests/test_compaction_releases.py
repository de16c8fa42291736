"""Compaction of partitioned tables, and releases that change all layers at once."""

import pytest
from pyspark.sql import functions as F

from hopline import session as S
from hopline.plans import compaction, layers, refresh, releases

SCHEMA = layers.SILVER_SCHEMA
COLUMN = "country_value"
ODD_NAMES = ["", "A/B=c %2F+d", "Ünland", "007", "x"]


def silver(spark, rows_per_country=400):
    rows = spark.range(rows_per_country * len(ODD_NAMES)).withColumn("country", F.element_at(F.lit(ODD_NAMES), (F.col("id") % len(ODD_NAMES)).cast("int") + 1))
    columns = {f.name: F.lit(None).cast(f.dataType) for f in SCHEMA}
    columns |= {"id_brewery": (F.floor(F.col("id") / 10)).cast("string"), "name": F.sha2(F.col("id").cast("string"), 256), "country": F.col("country"), COLUMN: F.col("country")}
    return rows.select(*[c.alias(name) for name, c in columns.items()])


def content(spark, path):
    return sorted(map(str, layers.restore_partition_copy(layers.read_silver(spark, path)).collect()))


def files_of(spark, path):
    return {r.partition_value: (r.row_count, r.files) for r in compaction.partition_files(spark, path, SCHEMA, COLUMN).collect()}


def test_small_files_become_one_per_partition_and_no_row_changes(spark, scratch):
    path = f"{scratch}/silver"
    silver(spark).repartition(7).write.partitionBy(COLUMN).parquet(path)
    before = content(spark, path)
    assert len(compaction.compact(spark, path, SCHEMA, COLUMN)) == len(ODD_NAMES)
    assert content(spark, path) == before
    assert files_of(spark, path) == {name or None: (400, 1) for name in ODD_NAMES}
    times = S.modification_time(spark, f"{path}/{COLUMN}=x")
    assert compaction.compact(spark, path, SCHEMA, COLUMN) == [] and S.modification_time(spark, f"{path}/{COLUMN}=x") == times


def test_large_partitions_get_files_of_about_the_target_size(spark, scratch):
    path = f"{scratch}/silver"
    big = silver(spark, 6000).withColumn(COLUMN, F.when(F.col(COLUMN) == "x", "x").otherwise("rest")).withColumn("country", F.col(COLUMN))
    big.repartition(1).write.partitionBy(COLUMN).parquet(path)
    before, target = content(spark, path), 300_000
    compaction.compact(spark, path, SCHEMA, COLUMN, target)
    sizes = {}
    for row in compaction.data_files(spark, path, SCHEMA).collect():
        sizes.setdefault(row.folder, []).append(row["size"])
    assert all(len(own) > 1 and max(own) < 1.6 * target for own in sizes.values()) and content(spark, path) == before
    assert compaction.compact(spark, path, SCHEMA, COLUMN, target) == []


def test_only_partitions_that_need_it_are_rewritten(spark, scratch):
    path = f"{scratch}/silver"
    rows = silver(spark)
    rows.where("country_value = '007'").coalesce(1).write.partitionBy(COLUMN).parquet(path)
    rows.where("country_value = 'x'").repartition(3).write.mode("append").partitionBy(COLUMN).parquet(path)
    assert compaction.compact(spark, path, SCHEMA, COLUMN) == [f"{COLUMN}=x"]


@pytest.mark.parametrize("failing", ["_merge", "_replace"])
def test_a_failed_compaction_leaves_all_rows_readable(spark, scratch, monkeypatch, failing):
    path = f"{scratch}/silver"
    silver(spark).repartition(3).write.partitionBy(COLUMN).parquet(path)
    before, work, calls = content(spark, path), getattr(compaction, failing), []

    def stop(*args):
        calls.append(args)
        if len(calls) == (1 if failing == "_merge" else 3):
            raise OSError("stopped")
        return work(*args)

    monkeypatch.setattr(compaction, failing, stop)
    with pytest.raises(OSError, match="stopped"):
        compaction.compact(spark, path, SCHEMA, COLUMN)
    assert content(spark, path) == before
    monkeypatch.undo()
    compaction.compact(spark, path, SCHEMA, COLUMN)
    assert content(spark, path) == before and all(files == 1 for _, files in files_of(spark, path).values())


def test_a_partition_left_aside_by_a_lost_job_is_put_back(spark, scratch):
    path = f"{scratch}/silver"
    silver(spark).repartition(3).write.partitionBy(COLUMN).parquet(path)
    before = content(spark, path)
    S.rename(spark, f"{path}/{COLUMN}=x", f"{path}/{compaction.ASIDE}/lost/{COLUMN}=x")
    compaction.compact(spark, path, SCHEMA, COLUMN)
    assert content(spark, path) == before


def build(spark, text):
    def write(paths):
        for layer in refresh.LAYERS:
            spark.range(1).select(F.lit(text).alias("run")).write.parquet(paths.of(layer))

    return write


def layers_of(spark, release):
    return {spark.read.parquet(release.paths.of(layer)).first().run for layer in refresh.LAYERS}


def test_readers_see_one_release_wherever_a_refresh_stops(spark, scratch):
    store = f"{scratch}/store"
    assert releases.current(spark, store) is None
    first = releases.publish(spark, store, build(spark, "one"))

    for layer in range(1, 5):  # stops after so many layers
        def stopped(paths):
            for name in refresh.LAYERS[:layer]:
                spark.range(1).select(F.lit("half").alias("run")).write.parquet(paths.of(name))
            assert layers_of(spark, releases.current(spark, store)) == {"one"}
            raise OSError("stopped")

        with pytest.raises(OSError):
            releases.publish(spark, store, stopped)
        assert releases.current(spark, store) == first

    second = releases.publish(spark, store, build(spark, "two"))
    assert layers_of(spark, releases.current(spark, store)) == {"two"} and second.number == 2
    assert layers_of(spark, releases.release(spark, store, 1)) == {"one"} and releases.published(spark, store) == [1, 2]


def test_an_empty_or_incomplete_refresh_publishes_nothing(spark, scratch):
    store = f"{scratch}/store"
    pages = spark.createDataFrame([], "fetch_id long, feed_id long, run_day date, attempt int, page long, status int, body string")
    assert releases.publish(spark, store, lambda paths: refresh.full_refresh(spark, pages, paths)) is None
    with pytest.raises(FileNotFoundError):
        releases.publish(spark, store, lambda paths: None)
    assert releases.current(spark, store) is None


def test_two_refreshes_at_once_get_two_numbers(spark, scratch):
    store = f"{scratch}/store"

    def build_while_another_publishes(paths):
        releases.publish(spark, store, build(spark, "other"))
        build(spark, "own")(paths)

    own = releases.publish(spark, store, build_while_another_publishes)
    assert own.number == 2 and layers_of(spark, own) == {"own"}


def test_a_marker_is_whole_and_written_once(spark, scratch):
    assert S.create_marker(spark, f"{scratch}/m/1", "one") and not S.create_marker(spark, f"{scratch}/m/1", "two")
    assert S.read_text(spark, f"{scratch}/m/1") == "one" and S.list_names(spark, f"{scratch}/m") == ["1"]
