"""Person-line jobs, compared with DuckDB, and the line parser's edge cases."""

from __future__ import annotations

import pytest

from keyed_analytics.operators.records import entries_to_rows, parse_delimited, rows_to_entries
from keyed_analytics.plans import record_jobs as r
from keyed_analytics.session import new_run_dir
from tests.conftest import assert_same_rows

CASES = [
    ("parse_delimited", r.parse_person_lines, r.PARSE_DELIMITED_SQL, ["line_id", "name", "age", "city"]),
    ("external_view", r.external_view, r.EXTERNAL_VIEW_SQL, ["name", "age", "city"]),
    ("keyed_rows_write", r.keyed_rows_write, r.KEYED_ROWS_WRITE_SQL, ["key", "field", "value"]),
    ("keyed_rows_read", r.keyed_rows_read, r.KEYED_ROWS_READ_SQL, ["name", "age", "city"]),
    ("person_records_job", r.person_records_job, r.PERSON_RECORDS_JOB_SQL, ["name", "age", "city"]),
]


@pytest.mark.parametrize("name,job,sql,columns", CASES, ids=[x[0] for x in CASES])
@pytest.mark.parametrize("folder_fixture", ["odd", "medium"])
def test_job_matches_duckdb(spark, request, folder_fixture, name, job, sql, columns):
    folder = request.getfixturevalue(folder_fixture)
    df = job(spark, folder)
    assert df.columns == columns
    assert_same_rows(df, folder, sql)


def test_parser_edges(spark):
    # Person lines made up for the test, one per parsing rule.
    lines = spark.createDataFrame([
        (1, "Ada 31 oslo  "), (2, "Ada x oslo"), (3, "Ada 31"), (4, "Ada 2147483648 oslo"),
        (5, "Bo +31 rome"), (6, "Cy 007 nice"), (7, "Di  31 rome"), (8, " Ed 31 rome"), (9, "Fa\t31 rome"),
        (10, "Gu 3.5 rome"), (11, "Hu ٣٤ rome"), (12, ""), (13, None), (14, "Ik -2147483648 rome"),
        (15, "Jo 31 rome extra"),
    ], "line_id bigint, line string")
    good, bad = parse_delimited(lines, r.PERSON_SCHEMA, " ")
    assert sorted(tuple(x) for x in good.collect()) == [
        (1, "Ada", 31, "oslo"), (5, "Bo", 31, "rome"), (6, "Cy", 7, "nice"), (14, "Ik", -2147483648, "rome")]
    reasons = {x["line_id"]: x["reason"] for x in bad.collect()}
    assert reasons == {2: "bad_age", 3: "field_count", 4: "bad_age", 7: "field_count", 8: "field_count",
                       9: "field_count", 10: "bad_age", 11: "bad_age", 12: "field_count", 13: "null_line",
                       15: "field_count"}


def test_entries_round_trip_keeps_null_fields(spark):
    # Rows made up for the test: a key containing the separator, and null fields.
    rows = spark.createDataFrame([("a:b", None, None), ("c", 5, "x")], r.PERSON_SCHEMA)
    entries = rows_to_entries(rows, "person", "name")
    back = entries_to_rows(entries, "person", r.PERSON_SCHEMA, "name")
    assert sorted(tuple(x) for x in back.collect()) == [("a:b", None, None), ("c", 5, "x")]
    assert back.schema == r.PERSON_SCHEMA


def test_writing_again_replaces_only_the_named_rows(spark):
    # People made up for the test.
    root = new_run_dir(spark, "keyed-rows")
    people = lambda *rows: spark.createDataFrame(rows, r.PERSON_SCHEMA)
    r.write_keyed_rows(spark, people(("Ada", 31, "oslo"), ("Bo", 40, "rome")), root)
    r.write_keyed_rows(spark, people(("Bo", 41, None), ("Cy", 5, "nice")), root)
    r.write_keyed_rows(spark, people(("Ada", 1, "x")), root, table="pet")
    back = entries_to_rows(r.stored_entries(spark, root), "person", r.PERSON_SCHEMA, "name")
    assert sorted(map(tuple, back.collect())) == [("Ada", 31, "oslo"), ("Bo", 41, None), ("Cy", 5, "nice")]
