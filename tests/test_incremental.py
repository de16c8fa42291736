"""Gold refreshed day by day, the merged directory, and the daily upsert's reads."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from hopline.operators import metrics
from hopline.operators.cleaning import silver_rows
from hopline.operators.history import PartialSnapshotError
from hopline.plans import directory, incremental, layers, reports
from hopline.spec import API_FIELDS
from tests.oracle import diff, spark_rows

SCHEMA = ", ".join(f"{c} {'double' if c in ('longitude', 'latitude') else 'string'}" for c in API_FIELDS) + ", landed_day date"
MONDAY, TUESDAY = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def landed(spark, day, *breweries):
    """Made-up records: (id, country) with a city and type."""
    rows = [{"id": i, "country": c, "city": "Town", "brewery_type": "micro", "landed_day": day} for i, c in breweries]
    return spark.createDataFrame([tuple(r.get(f) for f in [*API_FIELDS, "landed_day"]) for r in rows], SCHEMA)


def partitions(table):
    """Partition folder -> its files."""
    return {os.path.basename(f): sorted(os.listdir(f)) for f in glob.glob(f"{table}/country_value=*")}


def test_a_day_landed_again_replaces_its_rows(spark, scratch):
    history, gold = f"{scratch}/history", f"{scratch}/gold"
    monday = landed(spark, MONDAY, ("a", "Norvania"), ("b", "são+ %land"), ("e", None))
    incremental.start(monday, history, gold)

    def check(*days):
        whole = days[0]
        for day in days[1:]:
            whole = whole.unionByName(day)
        want = metrics.gold_counts(silver_rows(whole))
        got = layers.read_gold(spark, gold).select(*want.columns)
        assert sorted(map(repr, spark_rows(got)[1])) == sorted(map(repr, spark_rows(want)[1]))

    first = partitions(gold)
    tuesday = landed(spark, TUESDAY, ("a", "Norvania"), ("c", "Sudland"), ("c", "Sudland"))
    incremental.land_day(spark, tuesday, TUESDAY, history, gold)
    check(monday, tuesday)
    second = partitions(gold)
    assert {k: second[k] for k in first} == first and len(second) == len(first) + 1

    incremental.land_day(spark, tuesday, TUESDAY, history, gold)
    assert partitions(gold) == second

    # Countries that only this day had lose their partitions, the odd names included.
    again = landed(spark, MONDAY, ("a", "Norvania"), ("d", "Norvania"))
    incremental.land_day(spark, again, MONDAY, history, gold)
    check(again, tuesday)
    assert set(partitions(gold)) == {"country_value=Norvania", "country_value=Sudland"}

    incremental.land_day(spark, again.limit(0), MONDAY, history, gold)
    check(tuesday)


def test_a_partial_day_leaves_gold_and_history_as_they_were(spark, scratch):
    history, gold = f"{scratch}/history", f"{scratch}/gold"
    ten = [(f"n{i}", "Norvania") for i in range(10)] + [("s", "Sudland")]
    incremental.start(landed(spark, MONDAY, *ten), history, gold)
    before = partitions(gold)
    for partial in (ten[3:], ten[:10], []):  # three of ten missing, a country missing, nothing at all
        with pytest.raises(PartialSnapshotError):
            incremental.land_day(spark, landed(spark, TUESDAY, *partial), TUESDAY, history, gold, require_full=True)
        assert partitions(gold) == before and spark.read.parquet(history).where(F.col("landed_day") == F.lit(TUESDAY)).isEmpty()
    incremental.land_day(spark, landed(spark, TUESDAY, *ten[2:], ("new", "Norvania")), TUESDAY, history, gold, require_full=True)
    assert partitions(gold) != before


def test_master_directory(spark, data_dir):
    for tables in (os.path.join(data_dir, "sf0.01"), os.path.join(data_dir, "odd")):
        if os.path.isdir(tables):
            assert diff(reports.master_directory(spark, tables), tables, directory.MASTER_DIRECTORY_SQL) == ""


def test_directory_fills_gaps_from_other_captures(spark):
    old = landed(spark, MONDAY, ("a", "norvania"), (" ", "x"), (None, "x")).withColumn("latitude", F.lit(0.0)).withColumn("longitude", F.lit(5.0))
    new = landed(spark, TUESDAY, ("a", None)).withColumn("city", F.lit("  ")).withColumn("latitude", F.lit(99.0))
    day = F.col("landed_day")
    (row,) = directory.merged_directory([old.withColumn("day", day), new.withColumn("day", day)]).collect()
    assert (row.id_brewery, row.country, row.city, row.name, row.latitude, row.longitude) == ("a", "Norvania", "Town", "", 0.0, 5.0)
    assert (row.first_seen, row.last_seen, row.captures) == (MONDAY, TUESDAY, 2)
