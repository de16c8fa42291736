"""What counts as valid JSON in page bodies and landing lines."""

import pytest
from pyspark.sql import functions as F

from hopline.functions import json as J
from hopline.operators import paging

# Made-up bodies, some broken on purpose.
KINDS = [
    ('[{"id":"a"}]', J.RECORDS),
    (' [{"id":"a"},{"id":null}] ', J.RECORDS),
    ('[{"id":"a","id":"b"}]', J.RECORDS),
    ("[]", J.EMPTY),
    ("{}", J.EMPTY),
    ("null", J.EMPTY),
    ('[{"id":"a"},1]', J.MIXED_ARRAY),
    ('{"error":"busy"}', J.OBJECT),
    ("12", J.SCALAR),
    ("", J.INVALID),
    ("<html>", J.INVALID),
    ('[{"id":"a"}] trailing', J.INVALID),
    ('[{"id":"a"}],[]', J.INVALID),
    ('[{"id":"a"}] ] more', J.INVALID),
    ("[{'id':'a'}]", J.INVALID),
    ('[{"id":NaN}]', J.INVALID),
    ("{} x", J.INVALID),
    ("null x", J.INVALID),
    ('[{"id":"a"', J.INVALID),
]


def test_body_kinds(spark):
    rows = spark.createDataFrame([(b, k) for b, k in KINDS], "body string, expected string")
    found = rows.select("body", "expected", J.body_kind(F.col("body")).alias("kind")).collect()
    assert [(r.body, r.kind) for r in found if r.kind != r.expected] == []


def test_flatten_keeps_objects_that_repeat_a_key(spark):
    # Made-up page bodies.
    log = spark.createDataFrame([(1, 200, '[{"id":"a","id":"b"}]'), (2, 200, '[{"id":"c"},7,{"id":8}]'), (3, 200, "[{'id':'x'}]")], "fetch_id long, status int, body string")
    rows = sorted((r.fetch_id, r.pos, r.is_object, r.id if r.fetch_id > 1 else "") for r in paging.json_page_flatten(log).collect())
    assert rows == [(1, 1, True, ""), (2, 1, True, "c"), (2, 2, False, None), (2, 3, True, None)]
