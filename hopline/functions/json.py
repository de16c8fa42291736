"""JSON classification and extraction as Spark column expressions.

Bodies and landing lines are parsed JVM-side: ``from_json(..., 'array<variant>')``
yields the elements of a JSON array (NULL for anything that is not one valid
array), and ``try_parse_json`` classifies the rest.  No Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hopline.spec import API_FIELDS

# Kinds of a page body, as the scan rules need them.
RECORDS = "records"  # non-empty array whose elements are all objects
EMPTY = "empty"  # [] or {} or null: the end of the listing
MIXED_ARRAY = "mixed_array"  # non-empty array holding a non-object
OBJECT = "object"  # object with keys, such as an error message
SCALAR = "scalar"  # a lone string, number or boolean
INVALID = "invalid"  # not valid JSON (HTML, truncated text, '')

# A JSON string counts as a coordinate only if it holds a plain decimal number.
_NUMBER_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


# By default Spark takes single quotes and NaN, and ignores what follows the
# first value.  So a text is parsed between brackets, with one more element at
# the end: it is one valid JSON value only if exactly these two come out.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _only_value(c: Column, end: str, element: str) -> Column:
    values = F.from_json(F.concat(F.lit("["), c, F.lit(f",{end}]")), f"array<{element}>", _STRICT)
    return F.when(F.size(values) == 2, F.get(values, F.lit(0)))


def json_array(c: Column) -> Column:
    """Elements of a JSON array as variants; NULL unless ``c`` is one valid array."""
    return _only_value(c, "[]", "array<variant>")


def json_records(c: Column) -> Column:
    """A JSON array of objects parsed in one pass into maps of field ->
    variant.  NULL unless ``c`` is one valid array whose elements are all
    objects (or JSON null, which gives a NULL element)."""
    return _only_value(c, "[]", "array<map<string,variant>>")


def json_object(c: Column) -> Column:
    """One JSON object as a map of field -> variant; NULL for anything else."""
    return _only_value(c, "{}", "map<string,variant>")


def json_value(c: Column) -> Column:
    """Any one JSON value as a variant; NULL if ``c`` isn't valid JSON."""
    values = F.try_parse_json(F.concat(F.lit("["), c, F.lit(",0]")))
    second, third = (F.try_variant_get(values, f"$[{i}]", "variant") for i in (1, 2))
    return F.when(second.isNotNull() & third.isNull(), F.try_variant_get(values, "$[0]", "variant"))


def element_fields(c: Column, names: tuple[str, ...]) -> Column:
    """Elements of a JSON array as structs of ``is_object`` and the named
    fields, each NULL unless it is a JSON string.  Objects that repeat a key count."""

    def text(v: Column) -> Column:
        return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))

    records = F.transform(
        json_records(c), lambda m: F.struct(m.isNotNull().alias("is_object"), *[text(map_value(m, n)).alias(n) for n in names])
    )
    others = F.transform(
        json_array(c), lambda v: F.struct(is_object(v).alias("is_object"), *[field_string(v, n).alias(n) for n in names])
    )
    return F.coalesce(records, others)


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def body_kind(body: Column) -> Column:
    """Classify a response body into one of the kinds above.  The common
    cases (an array of objects, an empty array) are settled by one parse
    into maps; the other parses run only for the rest."""
    recs = json_records(body)
    arr = json_array(body)
    parsed = json_value(body)
    shape = F.schema_of_variant(parsed)
    return (
        F.when(recs.isNotNull() & (F.size(recs) == 0), F.lit(EMPTY))
        .when(recs.isNotNull() & F.forall(recs, lambda m: m.isNotNull()), F.lit(RECORDS))
        .when(arr.isNotNull() & (F.size(arr) == 0), F.lit(EMPTY))
        .when(arr.isNotNull(), F.lit(MIXED_ARRAY))
        .when(parsed.isNull(), F.lit(INVALID))
        .when(F.is_variant_null(parsed), F.lit(EMPTY))
        .when(shape == F.lit("OBJECT<>"), F.lit(EMPTY))
        .when(shape.startswith("OBJECT"), F.lit(OBJECT))
        .otherwise(F.lit(SCALAR))
    )


def element_count(body: Column) -> Column:
    """Number of array elements, NULL when the body is not a JSON array."""
    recs = json_records(body)
    arr = json_array(body)
    # Guarded so a non-array gives NULL whatever the session's size-of-null rule.
    return F.when(recs.isNotNull(), F.size(recs)).when(arr.isNotNull(), F.size(arr)).cast("int")


def field_text(v: Column, name: str) -> Column:
    """A field of a JSON object as text: strings exactly, other scalars as
    their JSON text, NULL when absent, JSON null or ``v`` is not an object."""
    return F.try_variant_get(v, f"$.{name}", "string")


def field_string(v: Column, name: str) -> Column:
    """A field only when it is a JSON string (NULL for numbers, null, absent)."""
    kind = F.schema_of_variant(F.try_variant_get(v, f"$.{name}", "variant"))
    return F.when(kind == F.lit("STRING"), field_text(v, name))


def field_number(v: Column, name: str) -> Column:
    """A numeric field as double: JSON numbers, and strings holding a plain
    decimal number; any other string, null or absence gives NULL."""
    text = field_text(v, name)
    return F.when(text.rlike(_NUMBER_TEXT), F.trim(text).cast("double"))


def api_record_columns(v: Column, numeric: tuple[str, ...] = ("longitude", "latitude")) -> list[Column]:
    """The 16 API fields of one record object, coordinates as numbers."""
    return [
        (field_number(v, f) if f in numeric else field_text(v, f)).alias(f) for f in API_FIELDS
    ]


def map_value(m: Column, name: str) -> Column:
    """A field of a parsed object (map of field -> variant); NULL if absent."""
    return F.try_element_at(m, F.lit(name))


def map_text(m: Column, name: str) -> Column:
    """A field of a parsed object as text (strings exactly); NULL when absent or JSON null."""
    return F.try_variant_get(map_value(m, name), "$", "string")


def map_number(m: Column, name: str) -> Column:
    """A numeric field of a parsed object: JSON numbers, and strings holding a
    plain decimal number; any other value gives NULL."""
    text = map_text(m, name)
    return F.when(text.rlike(_NUMBER_TEXT), F.trim(text).cast("double"))


def map_record_columns(m: Column, numeric: tuple[str, ...] = ("longitude", "latitude")) -> list[Column]:
    """The 16 API fields of one parsed record object, coordinates as numbers."""
    return [(map_number(m, f) if f in numeric else map_text(m, f)).alias(f) for f in API_FIELDS]
