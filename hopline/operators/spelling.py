"""City names that are probably misspellings of a commoner city nearby.

Two names at most two edits apart become equal when each loses at most two
letters.  So every name is listed under all its forms with up to two letters
left out, names that share a form meet, and only these are compared.  Long names
have too many such forms.  They are cut into three parts instead: two edits leave
one part as it is, moved by at most two letters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopline.functions.text import loose_form

EDITS = 2

#: Letters up to which names are compared by what is left without two of them.
SHORT = 32


def city_sizes(records: DataFrame) -> DataFrame:
    """(country, city, breweries): distinct ids per city, names without regard to case and spacing."""
    places = records.select(loose_form("country").alias("country"), loose_form("city").alias("city"), "id").where("city <> ''")
    return places.groupBy("country", "city").agg(F.count_distinct("id").alias("breweries"))


def _without_one(word: Column) -> Column:
    """The word without each of its letters in turn."""
    places = F.when(F.length(word) > 0, F.sequence(F.lit(1), F.length(word))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substr(word, F.lit(1), i - 1), F.substr(word, i + 1)))


def _short_keys(cities: DataFrame) -> DataFrame:
    one = F.array_distinct(_without_one(F.col("city")))
    near = cities.where(F.length("city") <= SHORT).select("country", "city", F.explode_outer(F.array(one)).alias("one"))
    forms = F.concat(F.array("city"), F.col("one"), F.flatten(F.transform("one", _without_one)))
    return near.select("country", "city", F.explode(F.array_distinct(forms)).alias("form"))


def _part(length: Column, i: int) -> Column:
    """Where part ``i`` of a word of that length starts."""
    return F.floor(length * i / (EDITS + 1)).cast("int")


def _long_pairs(cities: DataFrame) -> DataFrame:
    # A pair of which one name is short is no more than two letters above the limit.
    names = cities.where(F.length("city") > SHORT - EDITS).select("country", "city")
    size = F.length("city")
    cut = lambda i: F.substr("city", _part(size, i) + 1, _part(size, i + 1) - _part(size, i))
    own = F.array(*[F.struct(size.alias("length"), F.lit(i).alias("i"), cut(i).alias("part")) for i in range(EDITS + 1)])
    shifts = range(-EDITS, EDITS + 1)
    moved = []
    for other in shifts:
        for i in range(EDITS + 1):
            length = size + other
            for shift in shifts:
                start = _part(length, i) + shift
                text = F.when(start >= 0, F.substr("city", start + 1, _part(length, i + 1) - _part(length, i)))
                moved.append(F.struct(length.alias("length"), F.lit(i).alias("i"), text.alias("part")))
    held = names.select("country", F.col("city").alias("a"), F.explode(own).alias("key"))
    sought = names.select("country", F.col("city").alias("b"), F.explode(F.array_distinct(F.array(*moved))).alias("key"))
    return held.join(sought, ["country", "key"]).where("a < b").select("country", "a", "b")


def misspelled_cities(records: DataFrame) -> DataFrame:
    """Pairs of cities of one country that are one or two edits apart: ``city``,
    the one with fewer breweries (on a tie the later), ``likely_city``, ``edits``
    and both numbers of breweries."""
    cities = city_sizes(records)
    keys = _short_keys(cities)
    a, b = keys.withColumnRenamed("city", "a"), keys.withColumnRenamed("city", "b")
    short = a.join(b, ["country", "form"]).where("a < b").select("country", "a", "b")
    edits = F.levenshtein("a", "b", EDITS)
    pairs = short.unionByName(_long_pairs(cities)).distinct().withColumn("edits", edits).where("edits > 0")
    sized = lambda name: cities.select("country", F.col("city").alias(name), F.struct("breweries", F.col("city").alias("name")).alias(f"{name}_size"))
    both = pairs.join(sized("a"), ["country", "a"]).join(sized("b"), ["country", "b"])
    # a comes before b, so on a tie b is the less likely name.
    fewer = F.col("a_size.breweries") < F.col("b_size.breweries")
    rare, common = F.when(fewer, F.col("a_size")).otherwise(F.col("b_size")), F.when(fewer, F.col("b_size")).otherwise(F.col("a_size"))
    return both.select(
        "country", rare["name"].alias("city"), common["name"].alias("likely_city"), "edits",
        rare["breweries"].alias("breweries"), common["breweries"].alias("likely_breweries"),
    )
