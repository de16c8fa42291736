"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many virtual nodes on a ring of 64-bit positions.  A row
belongs to the first node at or after its key's position.  When that node's
shard is full, the row continues clockwise to the next shard with room, so
balance is guaranteed while most rows stay where plain consistent hashing
puts them, also when the number of shards changes.

The ring is cut into equal segments.  How many rows overflow, and whither,
depends only on the number of rows per segment, and these counts are all that
the driver sees.  The rows of a segment are then dealt in the order of their
positions.
"""

from __future__ import annotations

import bisect
from collections.abc import Sequence
from dataclasses import dataclass

import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


SEGMENT_BITS = 13
SEGMENTS = 2**SEGMENT_BITS


@dataclass(frozen=True)
class Piece:
    """Rows ``first`` to ``last`` - 1 of a segment, which go to ``shard`` from ``slot`` on."""

    segment: int
    first: int
    last: int
    shard: int
    slot: int


def segment_owners(shards: int, virtual_nodes: int) -> list[int]:
    """The shard that each segment meets first, clockwise.

    A shard's nodes don't depend on the number of shards, so a new shard only
    takes segments over."""
    nodes = sorted(
        (xxhash.xxh64_intdigest(f"shard {s} node {v}") % SEGMENTS, s) for s in range(shards) for v in range(virtual_nodes)
    )
    at = [segment for segment, _ in nodes]
    return [nodes[bisect.bisect_left(at, segment) % len(nodes)][1] for segment in range(SEGMENTS)]


def capacities(rows: int, shards: int, slack: float) -> list[int]:
    """Most rows per shard.  Without slack they add up to ``rows``, so that
    shard sizes differ by one at most."""
    if slack:
        return [-int(-rows * (1 + slack) // shards)] * shards
    return [rows // shards + (s < rows % shards) for s in range(shards)]


def deal(segment_rows: dict[int, int], owners: Sequence[int], room: Sequence[int]) -> list[Piece]:
    """Fill the shards: first each shard from its own segments, then each
    segment's overflow into the next shards clockwise that have room."""
    room, used, dealt = list(room), [0] * len(room), dict.fromkeys(segment_rows, 0)
    pieces = []

    def give(segment: int, shard: int) -> None:
        n = min(segment_rows[segment] - dealt[segment], room[shard])
        if n:
            pieces.append(Piece(segment, dealt[segment], dealt[segment] + n, shard, used[shard]))
            dealt[segment] += n
            room[shard] -= n
            used[shard] += n

    for segment in sorted(segment_rows):
        give(segment, owners[segment])
    for segment in sorted(segment_rows):
        onward = segment
        while dealt[segment] < segment_rows[segment]:
            onward = (onward + 1) % len(owners)
            give(segment, owners[onward])
    return pieces


def shard_rows(
    rows: DataFrame, key: str, carry: Sequence[str] = (), shards: int = 8, virtual_nodes: int = 256, slack: float = 0.0
) -> DataFrame:
    """Put every row into one of ``shards`` shards by its ``key``, a row id.

    Returns the key, the ``carry`` columns, ``shard`` and ``slot``, the row's
    place in its shard, counted from 0 without gaps.  With ``slack`` 0 the
    shards' row counts differ by one at most; 0.1 lets a shard hold a tenth
    more than its share and moves fewer rows when shards are added.  A null
    key is a key like any other, equal rows can trade places, and an empty
    table gives an empty result."""
    position = F.xxhash64(F.col(key))
    segment = (F.shiftright(position, 64 - SEGMENT_BITS) + SEGMENTS // 2).cast("int")
    counts = {r[0]: r[1] for r in rows.groupBy(segment.alias("segment")).count().collect()}
    pieces = deal(counts, segment_owners(shards, virtual_nodes), capacities(sum(counts.values()), shards, slack))
    # A row per segment and one more per shard that an overflow fills: a few
    # thousand rows, however large the table.
    table = rows.sparkSession.createDataFrame(
        [(p.segment, p.first, p.last, p.shard, p.slot) for p in pieces],
        "segment int, first_rank long, last_rank long, shard int, first_slot long",
    )
    carried = [f"carry_{i}" for i in range(len(carry))]
    order = Window.partitionBy("segment").orderBy("position", "key", *carried)
    ranked = rows.select(
        F.col(key).alias("key"),
        position.alias("position"),
        segment.alias("segment"),
        *[F.col(c).alias(name) for c, name in zip(carry, carried)],
    ).withColumn("rank", F.row_number().over(order) - 1)
    placed = ranked.join(F.broadcast(table), "segment").where("rank >= first_rank AND rank < last_rank")
    return placed.select(
        F.col("key").alias(key),
        *[F.col(name).alias(c) for c, name in zip(carry, carried)],
        "shard",
        F.expr("first_slot + rank - first_rank").alias("slot"),
    )
