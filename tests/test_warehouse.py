"""Catalog jobs: databases, tables, views, inserts, the delimited table and the sales ETL."""

from __future__ import annotations

import tempfile

import pytest

from tessera.plans import sales, warehouse as W
from tests.compare import assert_same, duck


def test_show_tables_lists_three_objects(spark, odd_dir):
    got = sorted(tuple(r) for r in W.run_show_tables(spark, odd_dir).collect())
    want = sorted(duck(odd_dir).execute(W.SHOW_TABLES_SQL).fetchall())
    assert got == want


def test_employees_load_is_safe_to_rerun(spark, odd_dir):
    assert_same(W.run_employees_load(spark, odd_dir), odd_dir, "SELECT * FROM employees")
    assert_same(W.run_employees_load(spark, odd_dir), odd_dir, "SELECT * FROM employees")
    names = {r.table_name for r in W.list_tables(spark, W.COMPANY).collect()}
    assert {"employees", "high_earners"} <= names
    rows = [tuple(r) for r in spark.table("company.high_earners").collect()]
    want = duck(odd_dir).execute("SELECT name, salary, department_id FROM employees WHERE salary > 70000 "
                                 "ORDER BY salary DESC, name ASC NULLS LAST").fetchall()
    assert rows == [tuple(r) for r in want]


def test_view_sees_the_overwritten_table(spark, odd_dir):
    assert_same(W.run_view_after_overwrite(spark, odd_dir), odd_dir, W.VIEW_AFTER_OVERWRITE_SQL)


def test_insert_rows_twice(spark, odd_dir):
    assert_same(W.run_insert_rows(spark, odd_dir), odd_dir, W.INSERT_ROWS_SQL)


@pytest.mark.parametrize("folder", ["odd_dir", "mid_dir"])
def test_delimited_table_round_trip(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(W.run_delimited_table(spark, path), path, W.DELIMITED_SQL)


def test_delimited_table_keeps_awkward_text(spark):
    # Made-up names with commas, quotes, spaces, accents, an empty string and a NULL.
    names = ['Smith, Ann', 'say "hi"', '  lead', 'trail  ', 'Zoë', '', None, 'two\nlines']
    df = spark.createDataFrame([(i, n, 30, 1, 100) for i, n in enumerate(names)], W.EMPLOYEE_TABLE_SCHEMA)
    scratch = W.fresh_database(spark, "awkward")
    back = {r.id: r.name for r in W.delimited_table(spark, df, f"`{scratch}`.t").collect()}
    assert back == dict(enumerate(names))


def test_databases_create_show_drop(spark, small_dir):
    assert [r[0] for r in W.run_create_database(spark, small_dir).collect()] == ["company"]
    assert W.run_drop_database(spark, small_dir).count() == 0
    assert "company" in [r[0] for r in W.run_show_databases(spark, small_dir).collect()]


def test_sales_etl_twice(spark, mid_dir):
    for _ in range(2):
        assert_same(sales.run_etl(spark, mid_dir), mid_dir, sales.ENRICHED_SQL)
    assert_same(spark.table("sales_db.sales_by_region"), mid_dir, sales.BY_REGION_SQL)
    assert_same(spark.table("sales_db.sales_by_product"), mid_dir, sales.BY_PRODUCT_SQL)
    assert_same(spark.table("sales_db.rejected_lines"), mid_dir, sales.FEED_REJECTS_SQL)
    got = [tuple(r) for r in spark.table("sales_db.sales_by_region").collect()]
    assert got == [tuple(r) for r in sales.run_by_region(spark, mid_dir).collect()]


def test_merge_latest_is_idempotent(spark, mid_dir):
    kept = tempfile.mkdtemp(prefix="tessera-kept-") + "/kept"
    feed = sales.read_feed(spark, mid_dir)
    first = sorted(map(tuple, sales.merge_latest_job(spark, feed, kept).collect()))
    half = feed.where("line_id % 2 = 0")
    second = sorted(map(tuple, sales.merge_latest_job(spark, half, kept).collect()))
    assert first == second
    want = duck(mid_dir).execute(sales.LATEST_BY_TRANSACTION_SQL).fetchall()
    assert len(first) == len(want)


def test_merge_in_two_parts_equals_one_merge(spark, mid_dir):
    feed = sales.read_feed(spark, mid_dir)
    whole = sorted(map(tuple, sales.merge_latest_job(
        spark, feed, tempfile.mkdtemp(prefix="tessera-kept-") + "/kept").collect()))
    kept = tempfile.mkdtemp(prefix="tessera-kept-") + "/kept"
    sales.merge_latest_job(spark, feed.where("line_id % 2 = 1"), kept).collect()
    parts = sorted(map(tuple, sales.merge_latest_job(spark, feed.where("line_id % 2 = 0"), kept).collect()))
    assert parts == whole


def test_delimited_text_keeps_line_breaks_and_marker_like_names(spark):
    # Made-up names with every kind of line break and the usual text for NULL.
    odd = ["a\rb", "a\r\nb", "a\nb", "\\N", "", None, ' "q", ', "NULL"]
    rows = [(i, odd[i % len(odd)], 30, 1, 100) for i in range(50)]
    staff = spark.createDataFrame(rows, "id bigint, name string, age int, department_id int, salary int")
    database = W.fresh_database(spark, "odd_names")
    back = W.delimited_table(spark, staff.coalesce(1), f"{database}.staff")
    assert sorted((r.id, r.name) for r in back.collect()) == [(r[0], r[1]) for r in rows]
