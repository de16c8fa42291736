"""Merkle manifest of a table: one digest that changes with any of its rows.

The rows' digests are the leaves of one tree per group, and the groups' roots
those of a tree above.  A parent is the hash of its children's digests, one
after the other.  It retains a copy of the hash state before each child, so a
changed child is folded in by resuming that state with the new digest and the
siblings to the right; nothing to the left is hashed again.

Trees are built from segments of consecutive nodes, each worked on by one task:
a group of any size takes one shuffle of digests per ``Shape.levels`` levels.
What lies above a segment comes as the siblings along its path to the root, from
which its hash states are made once for all rows of the segment.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopline.llm.staging import staged
from hopline.operators.metrics import with_positions

NODES = "tree string, at long, size long, digest string"
PATHS = "tree string, at long, path array<struct<left: string, right: string>>"


@dataclass(frozen=True)
class Shape:
    #: Children of a parent; the last one of a level may have fewer.
    children: int = 2
    #: Levels that one task builds, so that a segment has children ** levels nodes.
    levels: int = 12

    @property
    def segment(self) -> int:
        return self.children**self.levels

    def height(self, size: int) -> int:
        """Levels that a segment of a level with ``size`` nodes builds."""
        levels = 0
        while levels < self.levels and self.children**levels < size:
            levels += 1
        return levels


class Slot(NamedTuple):
    """A child's place in its parent: the hash state before it, and the digests beside it."""

    state: object
    left: str
    right: str

    @classmethod
    def after(cls, left: str, right: str) -> Slot:
        return cls(sha256(left.encode()), left, right)

    def fold(self, digest: str) -> str:
        """The parent's digest with ``digest`` in this place."""
        resumed = self.state.copy()
        resumed.update((digest + self.right).encode())
        return resumed.hexdigest()


def climb(digests: list[str], levels: int, children: int) -> tuple[str, list[list[Slot]]]:
    """The node ``levels`` above consecutive nodes, and each level's slots, lowest first."""
    slots = []
    for _ in range(levels):
        parents, own = [], []
        for start in range(0, len(digests), children):
            run = digests[start : start + children]
            state = sha256()
            for i, digest in enumerate(run):
                own.append(Slot(state.copy(), "".join(run[:i]), "".join(run[i + 1 :])))
                state.update(digest.encode())
            parents.append(state.hexdigest())
        slots.append(own)
        digests = parents
    return digests[0], slots


def row_digest(*columns: str) -> Column:
    """Hash of a row's values in turn: each ``-`` if null, else its text's number
    of bytes, ``:`` and the text, so that no two rows run together alike."""
    text = [F.col(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]
    return F.sha2(F.concat(*parts), 256)


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their place ``at`` in their ``tree`` by ``order``, and the tree's ``size``."""
    placed = with_positions(nodes, ["tree", *order])
    trees = placed.groupBy("tree").agg(F.min("position").alias("first"), F.count("*").alias("size"))
    return placed.join(trees, "tree").withColumn("at", F.col("position") - F.col("first")).drop("position", "first")


def _segments(nodes: DataFrame, shape: Shape):
    return nodes.withColumn("segment", F.floor(F.col("at") / shape.segment)).groupBy("tree", "segment")


def _levels(nodes: DataFrame, shape: Shape) -> list[DataFrame]:
    """``nodes``, and above them the top nodes of their segments, up to one node per tree."""

    def top(keys: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        size = int(rows["size"].iloc[0])
        digest, _ = climb(rows["digest"].tolist(), shape.height(size), shape.children)
        return pd.DataFrame({"tree": [keys[0]], "at": [keys[1]], "size": [-(-size // shape.segment)], "digest": [digest]})

    found = [nodes.select("tree", "at", "size", "digest")]
    while len(found) == 1 or not found[-1].where("size > 1").isEmpty():
        found.append(staged(_segments(found[-1], shape).applyInPandas(top, NODES), "nodes"))
    return found


def _paths(levels: list[DataFrame], above: DataFrame, shape: Shape) -> DataFrame:
    """The siblings on each node's path to the root, for the nodes of the first of
    ``levels``; ``above`` has the paths of the nodes above the last."""

    def extend(rows: pd.DataFrame, parent: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        upper = [{"left": p["left"], "right": p["right"]} for p in parent["path"].iloc[0]]
        _, slots = climb(rows["digest"].tolist(), shape.height(int(rows["size"].iloc[0])), shape.children)
        own = lambda i: [{"left": s.left, "right": s.right} for level, row in enumerate(slots) for s in [row[i // shape.children**level]]]
        return pd.DataFrame({"tree": rows["tree"], "at": rows["at"], "path": [own(i) + upper for i in range(len(rows))]})

    for nodes in reversed(levels):
        above = _segments(nodes, shape).cogroup(above.withColumnRenamed("at", "segment").groupBy("tree", "segment")).applyInPandas(extend, PATHS)
        above = staged(above, "paths")
    return above


def manifest(rows: DataFrame, key: str, group: str, leaf: str, claimed: str | None = None, shape: Shape = Shape()) -> DataFrame:
    """One row per row: ``key``, ``leaf``, ``subroot`` of its group's tree,
    ``root`` of the table, ``proof``, ``folded_root`` and ``verified``.

    Leaves are in order of ``key`` and, for equal keys, of their digest; groups
    in binary order of their text; nulls come first in both.  ``proof`` is the
    hash of the siblings along the leaf's path, from the lowest level to the root
    and left to right.  ``folded_root`` is the root with the digest in column
    ``claimed``, by default the leaf itself, in the leaf's place: it is ``verified``
    if this is still the root.  An empty table has no rows and no root."""
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    named = rows.select(F.col(key).alias("key"), tree.alias("tree"), F.col(leaf).alias("digest"), F.col(claimed or leaf).alias("claimed"))
    leaves = staged(_placed(staged(named, "leaves"), ["key", "digest"]), "placed-leaves")
    levels = _levels(leaves, shape)
    subroots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    subroots = staged(_placed(subroots, ["name"]), "subroots")
    upper = _levels(subroots, shape)
    root = upper[-1].select("digest").first()
    whole = upper[-1].select("tree", "at", F.expr("CAST(array() AS array<struct<left: string, right: string>>)").alias("path"))
    trees = _paths(upper[:-1], whole, shape)
    trees = trees.select("at", "path").join(subroots, "at").select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), "path")
    paths = _paths(levels[1:-1], trees, shape).join(levels[-1].select("tree", F.col("digest").alias("subroot")), "tree")
    top = root["digest"] if root else None

    def check(rows: pd.DataFrame, parent: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        upper = [Slot.after(p["left"], p["right"]) for p in parent["path"].iloc[0]]
        beside = [(s.left + s.right).encode() for s in upper]
        _, slots = climb(rows["digest"].tolist(), shape.height(int(rows["size"].iloc[0])), shape.children)
        roots: dict[str, str] = {}
        proofs, folded = [], []
        for i, digest in enumerate(rows["claimed"]):
            proof = sha256()
            for level, row in enumerate(slots):
                slot = row[i // shape.children**level]
                proof.update((slot.left + slot.right).encode())
                digest = slot.fold(digest)
            proof.update(b"".join(beside))
            if digest not in roots:
                node = digest
                for slot in upper:
                    node = slot.fold(node)
                roots[digest] = node
            proofs.append(proof.hexdigest())
            folded.append(roots[digest])
        return pd.DataFrame({"key": rows["key"], "leaf": rows["digest"], "subroot": parent["subroot"].iloc[0], "proof": proofs, "folded_root": folded})

    kind = named.schema["key"].dataType.simpleString()
    parents = paths.withColumnRenamed("at", "segment").groupBy("tree", "segment")
    found = _segments(leaves, shape).cogroup(parents).applyInPandas(check, f"key {kind}, leaf string, subroot string, proof string, folded_root string")
    return found.select(
        F.col("key").alias(key), "leaf", "subroot", F.lit(top).cast("string").alias("root"), "proof", "folded_root",
        (F.col("folded_root") == F.lit(top)).alias("verified"),
    )
