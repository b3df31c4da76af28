"""Jobs over the string, list and hash logs, each compared with its DuckDB statement."""

from __future__ import annotations

import pytest

from keyed_analytics.plans import collection_jobs as c
from tests.conftest import assert_same_rows, duckdb_rows

CASES = [
    ("kv_lookup_job", c.kv_lookup_job, c.KV_LOOKUP_JOB_SQL, ["key", "value"]),
    ("kv_read", c.kv_read, c.KV_READ_SQL, ["lookup_id", "db", "key", "value"]),
    ("kv_write", c.kv_write, c.KV_WRITE_SQL, ["db", "key", "value"]),
    ("list_read", c.list_read, c.LIST_READ_SQL, ["value"]),
    ("list_write", c.list_write, c.LIST_WRITE_SQL, ["db", "key", "item_no", "value"]),
    ("list_materialize", c.list_materialize, c.LIST_MATERIALIZE_SQL, ["db", "key", "items"]),
    ("hash_read", c.hash_read, c.HASH_READ_SQL, ["field", "value"]),
    ("hash_write", c.hash_write, c.HASH_WRITE_SQL, ["db", "key", "field", "value"]),
    ("hash_materialize", c.hash_materialize, c.HASH_MATERIALIZE_SQL, ["db", "key", "fields"]),
    ("key_pattern_filter", c.key_pattern_filter, c.KEY_PATTERN_FILTER_SQL, ["pattern_id", "key"]),
    ("kv_collections_job", c.kv_collections_job, c.KV_COLLECTIONS_JOB_SQL, ["kind", "db", "key", "item", "value"]),
]


@pytest.mark.parametrize("name,job,sql,columns", CASES, ids=[x[0] for x in CASES])
def test_job_matches_duckdb_on_odd_rows(spark, odd, name, job, sql, columns):
    df = job(spark, odd)
    assert df.columns == columns
    assert_same_rows(df, odd, sql)


@pytest.mark.parametrize("name,job,sql,columns", CASES, ids=[x[0] for x in CASES])
def test_job_matches_duckdb_at_scale(spark, medium, name, job, sql, columns):
    assert_same_rows(job(spark, medium), medium, sql)


@pytest.mark.parametrize("folder_fixture", ["odd", "medium"])
def test_distinct_keys_estimate_within_bounds(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    _, exact = duckdb_rows(folder, "SELECT db, count(DISTINCT key) FROM kv_ops GROUP BY db")
    got = {r["db"]: r["keys_estimate"] for r in c.approx_distinct_keys_per_db(spark, folder).collect()}
    assert set(got) == {db for db, _ in exact}
    for db, n in exact:
        if n <= 100:
            assert got[db] == n
        else:
            assert abs(got[db] - n) <= 0.05 * n
