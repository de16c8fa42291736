"""Column expressions against plain-Python statements of the same rules, on
generated text (one Spark job per batch of examples)."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hopline.functions import text

_ALPHABET = st.sampled_from(list("aAbB\u00f6\u00d6\u00e7\u00c7 '-\t.x9/:?#w\u00a0"))
_WORDS = st.lists(st.text(alphabet=_ALPHABET, max_size=12), min_size=1, max_size=40)


def _title(s):
    if s is None:
        return None
    parts = s.strip(" ").split(" ")
    return " ".join(p[:1].upper() + p[1:].lower() for p in parts)


def _loose(s):
    # Java's \s plus the Unicode space separators.
    s = re.sub("[ \t\n\x0b\f\r\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+", " ", s or "")
    return s.strip(" ").lower()


def _run(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(_WORDS)
def test_title_case_matches_rule(spark, values):
    assert _run(spark, values, text.title_case) == [_title(v) for v in values]
    twice = _run(spark, _run(spark, values, text.title_case), text.title_case)
    assert twice == [_title(v) for v in values]


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(_WORDS)
def test_trim_only_strips_spaces(spark, values):
    assert _run(spark, values, text.trim_spaces) == [v.strip(" ") for v in values]


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(_WORDS)
def test_loose_form_ignores_case_and_spacing(spark, values):
    assert _run(spark, values, text.loose_form) == [_loose(v) for v in values]


def test_url_host_examples(spark):
    urls = ["http://www.Brew.example/x", "https://a.b:8080/", "ftp://h?q", "no-scheme.example", "", None, "http://#x", "HTTP://WWW.X.EXAMPLE"]
    assert _run(spark, urls, text.url_host) == ["brew.example", "a.b", "h", None, None, None, None, "x.example"]
    assert _run(spark, ["(555) 010-0000 x1", "+1 555", "none"], text.digits_only) == ["55501000001", "1555", ""]
