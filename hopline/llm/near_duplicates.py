"""Near-duplicate documents by SimHash fingerprints searched in BK-trees.

Fingerprints that differ in at most r of 64 bits agree in at least one of
r + 1 blocks of bits.  So every distinct fingerprint goes to one shard per
block, named by the block's value, and each shard is searched on its own: its
fingerprints form a BK-tree, whose children are keyed by their Hamming distance
to the parent, and a search follows only the edges within r of its own distance.

A shard too large for one task, as a large group of near copies makes it, is cut
into parts: each part's tree is sent to the tasks that search it for the other
parts.  A task returns only the links that join texts not yet joined, so the
number of links grows with the number of fingerprints, not with their pairs,
and no connection is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopline.llm.staging import staged
from hopline.llm.text import lower_words
from hopline.operators.matching import connected_components

#: Most fingerprints of one part of a shard.
PART = 20_000


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64 bits, each the majority among the text's shingle hashes; 0 without words."""
    import xxhash

    words = lower_words(text)
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, 2**16):
        shingles = (b" ".join(words[i : i + shingle_words]) for i in range(start, min(n, start + 2**16)))
        hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The SimHash of each text as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(text, shingle_words) for text in texts], dtype="int64")

    return fingerprints(text)


def bk_tree(values: np.ndarray) -> tuple:
    """(place of the root value, {distance to the root: subtree}) of distinct values."""
    root = (0, {})
    unplaced = [(root, np.arange(1, len(values)))]
    while unplaced:
        (parent, children), rest = unplaced.pop()
        distance = np.bitwise_count(values[rest] ^ values[parent])
        for d in np.unique(distance):
            own = rest[distance == d]
            children[int(d)] = child = (int(own[0]), {})
            if len(own) > 1:
                unplaced.append((child, own[1:]))
    return root


def search(tree: tuple, values: np.ndarray, queries: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each tree value near some queries, its place and theirs."""
    open_nodes = [(tree, np.arange(len(queries)))]
    while open_nodes:
        (node, children), asking = open_nodes.pop()
        distance = np.bitwise_count(queries[asking] ^ values[node]).astype(np.int16)
        if len(near := asking[distance <= radius]):
            yield node, near
        for d, child in children.items():
            if len(onward := asking[np.abs(distance - d) <= radius]):
                open_nodes.append((child, onward))


def joining_links(members: np.ndarray, queries: np.ndarray | None, radius: int) -> list[tuple[int, int]]:
    """Links within ``radius`` among ``members``, or between them and
    ``queries``: enough to connect all that any such links connect."""
    values = members if queries is None else np.concatenate([members, queries])
    offset = 0 if queries is None else len(members)
    if len(values) < 2:
        return []
    group, links = np.arange(len(values)), []
    for node, near in search(bk_tree(members), members, values[offset:], radius):
        near = near + offset
        others = near[group[near] != group[node]]
        for g, i in zip(*np.unique(group[others], return_index=True)):
            links.append((int(values[node]), int(values[others[i]])))
            group[group == g] = group[node]
    return links


def _search_shards(batches: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Links of each shard part; a part's rows come one after the other."""
    keys = ["block", "value", "tree", "other"]

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        new = np.flatnonzero((rows[keys].to_numpy()[1:] != rows[keys].to_numpy()[:-1]).any(1)) + 1
        bounds = [0, *new.tolist(), len(rows)]
        prints, parts = rows["print"].to_numpy(), rows["part"].to_numpy()
        tree, other = rows["tree"].to_numpy(), rows["other"].to_numpy()
        found = []
        for a, b in zip(bounds, bounds[1:]):
            if b - a > 1:
                own = parts[a:b] == tree[a]
                queries = None if tree[a] == other[a] else prints[a:b][~own]
                if queries is None or len(queries) and own.any():
                    found += joining_links(prints[a:b][own], queries, radius)
        return pd.DataFrame(found, columns=["u", "v"], dtype="int64")

    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        if held and (held[0][keys].iloc[0] == batch[keys].iloc[-1]).all():
            held.append(batch)
            continue
        last = (batch[keys] == batch[keys].iloc[-1]).all(axis=1)
        yield links(pd.concat([*held, batch[~last]]))
        held = [batch[last]]
    if held:
        yield links(pd.concat(held))


def near_links(prints: DataFrame, radius: int = 3, part: int = PART) -> DataFrame:
    """Links (u, v) between the distinct values of ``print`` that differ in at
    most ``radius`` bits, enough of them to connect all that are connected."""
    bits = -(-64 // (radius + 1))
    blocks = [
        F.struct(F.lit(b).alias("block"), F.shiftrightunsigned("print", b * bits).bitwiseAND(F.lit(2**bits - 1)).alias("value"))
        for b in range(radius + 1)
    ]
    dealt = prints.select("print", F.explode(F.array(*blocks)).alias("s")).select("print", "s.*")
    large = dealt.groupBy("block", "value").count().where(F.col("count") > part)
    large = large.select("block", "value", F.ceil(F.col("count") / part).cast("int").alias("n_parts"))
    parted = dealt.join(large, ["block", "value"], "left").withColumn("n_parts", F.coalesce("n_parts", F.lit(1)))
    parted = parted.withColumn("part", F.pmod(F.xxhash64("print"), "n_parts").cast("int"))
    met = parted.withColumn("met", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)))
    tiles = met.select(
        "block", "value", F.least("part", "met").alias("tree"), F.greatest("part", "met").alias("other"), "part", "print"
    )
    keys = ["block", "value", "tree", "other"]
    ordered = tiles.repartition(*keys).sortWithinPartitions(*keys)
    return ordered.mapInPandas(lambda batches: _search_shards(batches, radius), "u long, v long")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` (signed 64-bit) and
    ``component_id``, the least key that links of at most ``radius`` bits reach.

    Texts without words, null ones included, share fingerprint 0.  A null key
    gets its group's least key, which is null only if all keys of the group are."""
    prints = docs.select(F.col(key).alias("key"), fingerprint(F.col(text), shingle_words).alias("print"))
    prints = staged(prints, "fingerprints")
    distinct = prints.groupBy("print").agg(F.min("key").alias("first"))
    joined = connected_components(near_links(distinct.select("print"), radius))
    joined = joined.select(F.col("id").alias("print"), F.col("cluster_id").alias("group"))
    grouped = distinct.join(joined, "print", "left").withColumn("group", F.coalesce("group", "print"))
    least = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    names = grouped.join(least, "group").select("print", "component_id")
    return prints.join(names, "print").select(F.col("key").alias(key), F.col("print").alias("fingerprint"), "component_id")
