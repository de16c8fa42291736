"""Column expressions for text cleaning.  All are built-in Spark functions, so
they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip U+0020 only, at both ends; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def title_case(c: Column | str) -> Column:
    """Trim U+0020, then upper-case the first character of every space-separated
    word and lower-case the rest.  NULL stays NULL."""
    return F.initcap(F.trim(_col(c)))


def normalise_country(c: Column | str = "country") -> Column:
    """Country as silver stores it: NULL to '', trimmed and title-cased."""
    return F.initcap(F.trim(F.coalesce(_col(c), F.lit(""))))


def null_to_empty(c: Column | str) -> Column:
    return F.coalesce(_col(c), F.lit(""))


def loose_form(c: Column | str) -> Column:
    """Case- and spacing-insensitive form: NULL as '', any Unicode white space
    trimmed at the ends, inner runs made one space, lower-cased."""
    s = F.regexp_replace(null_to_empty(c), r"[\p{Z}\s]+", " ")
    s = F.regexp_replace(s, r"^ | $", "")
    return F.lower(s)


def is_blank(c: Column | str) -> Column:
    """Non-NULL text that is empty or only U+0020 spaces."""
    return _col(c).isNotNull() & (F.trim(_col(c)) == F.lit(""))


def url_host(c: Column | str) -> Column:
    """Host of a URL: text after '://' up to '/', ':', '?' or '#', lower-cased,
    a leading 'www.' removed.  NULL when there is no '://' or no host."""
    raw = F.regexp_extract(_col(c), r"://([^/:?#]*)", 1)
    host = F.regexp_replace(F.lower(raw), r"^www\.", "")
    has = _col(c).contains("://")
    return F.when(has & (host != F.lit("")), host)


def digits_only(c: Column | str) -> Column:
    return F.regexp_replace(_col(c), r"[^0-9]", "")


# DuckDB spelling of the silver country normalisation, for SQL oracles: fill
# NULL, trim U+0020, then upper-case the first character of each
# space-separated word and lower-case the rest.
def title_case_sql(expr: str) -> str:
    return (
        f"array_to_string(list_transform(string_split(lower(trim({expr}, ' ')), ' '), "
        f"lambda w: upper(w[1:1]) || w[2:]), ' ')"
    )


def normalise_country_sql(expr: str = "country") -> str:
    return title_case_sql(f"coalesce({expr}, '')")
