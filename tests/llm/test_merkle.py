"""The Merkle manifest against trees built in one piece; the rows are made up."""

from hashlib import sha256

import pytest

from hopline.llm import merkle
from hopline.llm.merkle import Shape


def joined(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def tree(digests, children):
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([joined(*levels[-1][i : i + children]) for i in range(0, len(levels[-1]), children)])
    return levels


def expected(rows, children):
    """{id: (leaf, subroot, root, proof, folded root)} of (id, group, leaf, claimed)."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0])):
        groups.setdefault(row[1], []).append(row)
    trees = [tree([row[2] for row in group], children) for group in groups.values()]
    top, out = tree([t[-1][0] for t in trees], children), {}
    for g, (group, own) in enumerate(zip(groups.values(), trees)):
        for i, (key, _, leaf, claimed) in enumerate(group):
            beside, node = [], claimed
            for levels, at in ((own, i), (top, g)):
                for level in levels[:-1]:
                    first = at // children * children
                    run = level[first : first + children]
                    beside += run[: at - first] + run[at - first + 1 :]
                    node = joined(*run[: at - first], node, *run[at - first + 1 :])
                    at //= children
            out[key] = (leaf, own[-1][0], top[-1][0], joined(*beside), node)
    return out


@pytest.mark.parametrize("shape", [Shape(2, 2), Shape(3, 1), Shape()])
def test_manifest_equals_trees_built_in_one_piece(spark, shape):
    names = [None, "b", "b", "b", "", "é", "Z", "single"]
    rows = [(i, names[i % 7], joined(str(i)), joined(str(i), "x" if i % 6 == 0 else "")) for i in range(90)] + [(91, "single", joined("91"), joined("91"))]
    docs = spark.createDataFrame(rows, "id long, tree string, digest string, claimed string")
    found = {r.id: r for r in merkle.manifest(docs, "id", "tree", "digest", "claimed", shape).collect()}
    assert {k: (r.leaf, r.subroot, r.root, r.proof, r.folded_root) for k, r in found.items()} == expected(rows, shape.children)
    assert all(r.verified == (k % 6 != 0) for k, r in found.items())


def test_repeated_and_missing_keys_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, None, "a"), (None, None, "a"), (1, "x", "b"), (1, "x", "b"), (1, None, None)], "id long, lang string, text string")
    docs = docs.withColumn("leaf", merkle.row_digest("id", "lang", "text"))
    found = merkle.manifest(docs, "id", "lang", "leaf").collect()
    assert len(found) == 5 and all(r.verified for r in found) and len({r.root for r in found}) == 1
    assert {r.leaf for r in found if r.id is None} == {joined("-", "-", "1:a")}
    assert merkle.manifest(docs.limit(0), "id", "lang", "leaf").count() == 0


def test_rows_never_run_together_alike(spark):
    rows = [("ab", "c"), ("a", "bc"), ("abc", ""), ("abc", None), (None, "abc"), ("-", "abc"), ("é", "x")]
    digests = spark.createDataFrame(rows, "a string, b string").select(merkle.row_digest("a", "b").alias("d")).collect()
    assert len({r.d for r in digests}) == len(rows) and digests[-1].d == joined("2:é1:x")
