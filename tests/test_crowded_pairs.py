from pyspark.sql import functions as F

from hopline.operators import geo, matching, pairs


def test_crowded_keys_give_the_same_pairs(spark):
    left = spark.createDataFrame([(i, "hot" if i % 3 else f"k{i}") for i in range(300)], "a int, k string")
    right = left.select(F.col("a").alias("b"), "k").unionByName(spark.createDataFrame([(7, "other")], "b int, k string"))
    found = sorted(map(tuple, pairs.join_crowded(left, right, ["k"], rows_per_part=9).select("k", "a", "b").collect()))
    assert found == sorted(map(tuple, left.join(right, "k").select("k", "a", "b").collect()))


def test_one_common_name_and_one_dense_spot_are_split(spark, monkeypatch):
    """Every pair of 120 listings that share a name, and of 120 in one building."""
    monkeypatch.setattr(pairs.join_crowded, "__defaults__", (10,))
    n = 120
    rows = spark.range(n).select(F.concat(F.lit("b"), F.lpad("id", 3, "0")).alias("id"), F.lit("Hop House").alias("name"), F.lit("Elb").alias("city"), F.lit("Ötland").alias("country"))
    assert matching.near_duplicate_pairs(rows).count() == n * (n - 1) // 2
    # Half of them on one point, the others within a few metres.
    spot = rows.select("id", (50 + F.greatest(F.lit(0), F.substr("id", F.lit(2)).cast("int") - 60) * 1e-7).alias("latitude"), F.lit(8.0).alias("longitude"))
    near = geo.breweries_within_radius(spot)
    assert near.count() == near.select("id_a", "id_b").distinct().count() == n * (n - 1) // 2
    assert near.where("id_a >= id_b").count() == 0
