"""Keyed table sources: catalogs, save modes, views, positional inserts and unions."""

from __future__ import annotations

import pytest
from pyspark.sql.types import LongType, StringType

from keyed_analytics.operators.ranges import union_queries
from keyed_analytics.plans import meter_jobs as m
from keyed_analytics.plans.inputs import READINGS_CATALOG, READINGS_SCHEMA, readings_table
from keyed_analytics.session import new_run_dir
from keyed_analytics.sources.tables import (
    KeyedTable, catalog_schema, create_empty_table, insert_by_position, insert_into, register_view, scan_table, stored_view,
    write_table,
)


def test_catalog_schema_in_document_order():
    schema = catalog_schema(READINGS_CATALOG)
    assert schema.names == ["salt", "data_date", "mp_id"]
    assert [f.dataType for f in schema.fields] == [LongType(), StringType(), LongType()]
    with pytest.raises(ValueError):
        catalog_schema('{"columns": {"x": {"type": "GEOMETRY"}}}')


def test_partitioned_table_reads_back_in_catalog_order(spark, odd):
    table = readings_table(new_run_dir(spark, "order-test"), full=True)
    rows = spark.read.schema(READINGS_SCHEMA).parquet(f"{odd}/meter_days.parquet")
    write_table(rows, table, mode="errorifexists")
    back = scan_table(spark, table)
    assert back.columns == READINGS_SCHEMA.names
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)


def test_save_modes(spark, odd):
    table = readings_table(new_run_dir(spark, "modes-test"), full=True)
    rows = spark.read.schema(READINGS_SCHEMA).parquet(f"{odd}/meter_days.parquet").limit(50)
    create_empty_table(spark, table)
    assert scan_table(spark, table).count() == 0
    write_table(rows, table, mode="append")
    write_table(rows, table, mode="append")
    assert scan_table(spark, table).count() == 100
    write_table(rows, table, mode="overwrite")
    assert scan_table(spark, table).count() == 50
    with pytest.raises(Exception):
        write_table(rows, table, mode="errorifexists")


def test_insert_by_position_ignores_names_and_widens(spark):
    table = KeyedTable(new_run_dir(spark, "insert-test"), catalog_schema(READINGS_CATALOG),
                       keys=("salt", "data_date", "mp_id"))
    create_empty_table(spark, table)
    query = spark.sql("SELECT CAST(7 AS INT) AS a, '2020-08-06' AS b, CAST(42 AS BIGINT) AS c")
    insert_by_position(query, table)
    assert [tuple(r) for r in scan_table(spark, table).collect()] == [(7, "2020-08-06", 42)]
    with pytest.raises(ValueError):
        insert_by_position(query.select("a", "b"), table)


def test_insert_into_a_view_matches_catalog_order(spark):
    table = readings_table(new_run_dir(spark, "insert-into"))
    create_empty_table(spark, table)
    with pytest.raises(ValueError):
        stored_view(spark, table, "empty_target_for_test")
    write_table(spark.sql("SELECT 1L AS salt, 'd' AS data_date, 5L AS mp_id"), table)
    view = stored_view(spark, table, "target_for_test")
    assert spark.table(view).columns == ["data_date", "mp_id", "salt"]
    insert_into(spark, view, "SELECT CAST(7 AS INT) AS mp_id, NULL AS x, 42L AS salt UNION ALL SELECT 7, 'e', 1", table)
    assert sorted(map(tuple, scan_table(spark, table).collect()), key=str) == [(1, "d", 5), (7, "e", 1), (7, None, 42)]
    with pytest.raises(Exception):
        insert_into(spark, view, "SELECT 1, 'd'", table)


def test_view_name_cannot_be_replaced(spark):
    df = spark.range(3)
    name = register_view(df, "unique_view_for_test")
    with pytest.raises(Exception):
        register_view(df, name)
    assert spark.sql("SELECT * FROM unique_view_for_test").count() == 3


def test_sql_over_view_answers_other_queries(spark, odd):
    got = m.sql_over_view(spark, odd, "SELECT count(*) AS n FROM {view} WHERE salt = 1").first()["n"]
    assert got == spark.read.parquet(f"{odd}/meter_days.parquet").where("salt = 1").count()


def test_union_of_no_one_and_repeated_queries(spark):
    schema = catalog_schema(READINGS_CATALOG)
    empty = union_queries(spark, [], schema)
    assert empty.count() == 0 and empty.schema == schema
    one = "SELECT 1L AS x, 'd' AS y, 2L AS z"
    assert union_queries(spark, [one], schema).columns == schema.names
    assert union_queries(spark, [one, one], schema).count() == 2
