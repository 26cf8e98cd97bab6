"""Retail answers against reference SQL, and the CSV load round trip."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest

from tessera.plans import retail as R
from tessera.sources.files import write_csv
from tests.compare import assert_same, duck

CASES = [
    (R.run_total_revenue, R.TOTAL_REVENUE_SQL),
    (R.run_top_products, R.TOP_PRODUCTS_SQL),
    (R.run_revenue_by_category_city, R.REVENUE_BY_CATEGORY_CITY_SQL),
    (R.run_best_city, R.BEST_CITY_SQL),
    (R.run_schema, R.SCHEMA_SQL),
]


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), path, sql)


def test_top_products_order(spark, mid_dir):
    got = [tuple(r) for r in R.run_top_products(spark, mid_dir).collect()]
    assert got == [tuple(r) for r in duck(mid_dir).execute(R.TOP_PRODUCTS_SQL).fetchall()]


def test_preview_rows_come_from_input(spark, odd_dir):
    rows = Counter(tuple(r) for r in R.run_preview(spark, odd_dir).collect())
    source = Counter(tuple(r) for r in R.read_sales(spark, odd_dir).collect())
    assert sum(rows.values()) == min(10, sum(source.values()))
    assert all(source[r] >= n for r, n in rows.items())


@pytest.mark.parametrize("folder", ["odd_dir"])
def test_csv_load_job_keeps_every_row(spark, request, folder):
    path = request.getfixturevalue(folder)
    scratch = tempfile.mkdtemp(prefix="tessera-retail-")
    source = R.read_sales(spark, path)
    write_csv(source, f"{scratch}/csv")
    loaded = R.run_load_job(spark, f"{scratch}/csv", f"{scratch}/out")
    assert Counter(map(tuple, loaded.collect())) == Counter(map(tuple, source.collect()))
    best = spark.read.parquet(f"{scratch}/out/best_city").collect()
    assert [tuple(r) for r in best] == [tuple(r) for r in R.best_city(source).collect()]
