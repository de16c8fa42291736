"""Submitted listings merged into one record per place.

Editors' verdicts bind.  All other grouping follows the matcher's scores: listings
are linked from a probability of one half, and where such links chain together
listings that editors hold to be different places, that group alone is linked anew
from a higher probability.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopline import session as S
from hopline.functions.geo import usable_location
from hopline.operators.learning import duplicate_listing_matcher
from hopline.operators.matching import connected_components

TEXT_FIELDS = ("name", "brewery_type", "street", "city", "state_province", "postal_code", "country", "phone", "website_url")

#: Probabilities from which listings are linked, each tried where the one before joined different places.
LEAST_SCORES = (0.5, 0.8, 0.95, 0.99, 0.999)


def _label(edges: DataFrame, name: str) -> DataFrame:
    """Per node of ``edges`` (u, v) the least node that it is connected to."""
    return S.cut_lineage(connected_components(edges).select(F.col("id").alias("node"), F.col("cluster_id").alias(name)))


def _relabel(pairs: DataFrame, labels: DataFrame, name: str) -> DataFrame:
    """``pairs`` with the nodes ``u`` and ``v`` replaced by their label, where they have one."""
    for side in "uv":
        own = labels.select(F.col("node").alias(side), F.col(name).alias("_label"))
        pairs = pairs.join(own, side, "left").withColumn(side, F.coalesce("_label", side)).drop("_label")
    return pairs


def group_listings(scored: DataFrame) -> DataFrame:
    """Per listing that shares its place with others, ``listing_id`` and ``place_id``,
    the place's least listing.

    ``scored`` has ``listing_a``, ``listing_b``, ``score`` and ``same_place``, the
    editors' verdict or NULL.  Listings of a true pair share a place.  Those of a
    false pair don't, unless true pairs connect them."""
    pairs = scored.select(F.col("listing_a").alias("u"), F.col("listing_b").alias("v"), "score", "same_place")
    certain = _label(pairs.where("same_place"), "certain")
    # From here on a node stands for listings that true pairs connect.
    apart = S.cut_lineage(_relabel(pairs.where("NOT same_place").select("u", "v"), certain, "certain").where("u != v").distinct())
    likely = pairs.where(F.col("same_place").isNull() & (F.col("score") >= LEAST_SCORES[0]))
    links = _relabel(likely.select("u", "v", "score"), certain, "certain").where("u != v")
    links = links.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"), "score")
    links = links.join(apart.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")), ["u", "v"], "left_anti")
    links = S.cut_lineage(links)

    settled = None
    for least in LEAST_SCORES:
        groups = _label(links.where(F.col("score") >= least), "place")
        joined = _relabel(apart.select("u", "v"), groups, "place")
        wrong = S.cut_lineage(joined.where("u = v").select(F.col("u").alias("place")).distinct())
        right = groups.join(wrong, "place", "left_anti")
        settled = right if settled is None else settled.unionByName(right)
        if wrong.isEmpty():
            break
        again = groups.join(wrong, "place", "left_semi").select(F.col("node").alias("u"))
        links = S.cut_lineage(links.join(again, "u", "left_semi"))

    # Listings of groups that no score could part stay with their true pairs alone.
    listings = certain.select(F.col("node").alias("listing_id"), F.col("certain").alias("node")).unionByName(
        settled.join(certain, "node", "left_anti").select(F.col("node").alias("listing_id"), "node")
    )
    return listings.join(settled, "node", "left").select("listing_id", F.coalesce("place", "node").alias("place_id"))


def _filled(value: Column) -> Column:
    return F.when(~value.rlike(r"^[\s\p{Z}]*$"), value)


def merge_listings(listings: DataFrame, places: DataFrame) -> DataFrame:
    """One row per place: ``place_id``, its ``listings`` and its commonest value of
    each text field, the greatest in binary order on a tie.

    NULL, empty and blank values don't count.  The location is that of the first
    listing that has one, a usable one if there is any.  Listings that ``places``
    doesn't hold are places of their own."""
    placed = S.cut_lineage(
        listings.join(places, "listing_id", "left").withColumn("place_id", F.coalesce("place_id", "listing_id"))
    )
    entries = F.array(*[F.struct(F.lit(c).alias("field"), _filled(F.col(c)).alias("value")) for c in TEXT_FIELDS])
    values = placed.select("place_id", F.inline(entries)).where("value IS NOT NULL")
    counts = values.groupBy("place_id", "field", "value").agg(F.count(F.lit(1)).alias("n"))
    commonest = lambda c: F.max(F.when(F.col("field") == c, F.struct("n", "value")))["value"].alias(c)
    texts = counts.groupBy("place_id").agg(*[commonest(c) for c in TEXT_FIELDS])
    both = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    usable = F.coalesce(usable_location(F.col("latitude"), F.col("longitude")), F.lit(False))
    spot = F.min(F.when(both, F.struct(~usable, "listing_id", "latitude", "longitude")))
    rows = placed.groupBy("place_id").agg(F.array_sort(F.collect_list("listing_id")).alias("listings"), spot.alias("spot"))
    return rows.join(texts, "place_id", "left").select("place_id", "listings", *TEXT_FIELDS, "spot.latitude", "spot.longitude")


def listing_directory(listings: DataFrame, reviewed: DataFrame) -> DataFrame:
    """The listings as one record per place, learned from the ``reviewed`` pairs."""
    scored = S.cut_lineage(duplicate_listing_matcher(listings, reviewed).predictions.select("listing_a", "listing_b", "score", "same_place"))
    return merge_listings(listings, group_listings(scored))
