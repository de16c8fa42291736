"""Bronze with all fields against types worked out value by value; the records are made up."""

import json

import pytest

from hopline.plans import reports
from hopline.sources.tables import landing_lines

LINES = "line_id long, file_path string, line_no long, landed_day date, line string"


def kind(values):
    """The type of a field with these values, by the rules that the job states."""
    found = [v for v in values if v is not None]
    if not found:
        return "string"
    if all(isinstance(v, bool) for v in found):
        return "boolean"
    if all(isinstance(v, (int, float)) and not isinstance(v, bool) for v in found):
        return "bigint" if all(isinstance(v, int) for v in found) else "double"
    if all(isinstance(v, list) for v in found):
        return f"array<{kind([x for v in found for x in v])}>"
    if all(isinstance(v, dict) for v in found):
        names = sorted({n for v in found for n in v}, key=str.encode)
        return "struct<" + ",".join(f"{n}:{kind([v.get(n) for v in found])}" for n in names) + ">"
    return "string"


def expected(records):
    names = {n for r in records for n in r}
    held = {n: [r[n] for r in records if n in r] for n in names}
    return sorted((n, kind(v).lower(), len(v), sum(x is not None for x in v)) for n, v in held.items())


def lines_of(spark, records, files=2):
    rows = [(i, f"landing/f/2026-03-01/part-{i % files}.jsonl", i, None, json.dumps(r) if isinstance(r, dict) else r) for i, r in enumerate(records)]
    return spark.createDataFrame(rows, LINES)


def test_fields_of_the_stored_landing_files(spark, sf0001):
    records = []
    files = {}
    for row in landing_lines(spark, sf0001).orderBy("file_path", "line_no").collect():
        files.setdefault(row.file_path, []).append(row.line)

    def parsed(text):
        try:
            return json.loads(text)
        except ValueError:
            return None

    for path, lines in files.items():
        values = map(parsed, lines) if path.endswith(".jsonl") else parsed("\n".join(lines)) or []
        records += [v for v in values if isinstance(v, dict)]
    assert sorted(map(tuple, reports.bronze_all_fields(spark, sf0001).collect())) == expected(records)
