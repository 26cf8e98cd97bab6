"""Sales ETL: parsing, enrichment and the two revenue reports against reference SQL."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tessera.plans import sales
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_parse_matches_reference(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(sales.run_parse(spark, path), path, sales.PARSED_FEED_SQL)


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_rejects_and_parsed_cover_every_line(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(sales.run_rejects(spark, path), path, sales.FEED_REJECTS_SQL)
    feed = sales.read_feed(spark, path)
    parsed_ids = sales.run_parse(spark, path).select("line_id")
    rejected_ids = sales.run_rejects(spark, path).select("line_id")
    assert parsed_ids.union(rejected_ids).distinct().count() == feed.count()
    assert parsed_ids.join(rejected_ids, "line_id").count() == 0


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_enrich_and_reports_match_reference(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(sales.run_enrich(spark, path), path, sales.ENRICHED_SQL)
    assert_same(sales.run_by_region(spark, path), path, sales.BY_REGION_SQL)
    assert_same(sales.run_by_product(spark, path), path, sales.BY_PRODUCT_SQL)
    assert_same(sales.run_latest_by_transaction(spark, path), path, sales.LATEST_BY_TRANSACTION_SQL)


def test_enrich_rules_on_made_up_lines(spark):
    # Made-up feed lines covering each rule and odd value.
    lines = [
        (1, '{"transaction_id": "B-6", "date": "2026-03-08", "product": "Laptop", "quantity": 1, "price": 830, "region": "Dunes"}'),
        (2, '{"transaction_id": "B-7", "date": "2026-03-09", "product": "Keyboard", "quantity": "6", "price": "12.5", "region": "Quay"}'),
        (3, '{"transaction_id": 3, "date": "2026-02-30", "product": "mouse", "quantity": 3, "price": 0.125, "region": null}'),
        (4, '{"date": "04-03-2026", "product": null, "quantity": -4, "price": 10}'),
        (5, '{}'),
        (6, '[1, 2, 3]'),
        (7, 'null'),
        (8, '{"transaction_id": "T8", "quantity": 2.5, "price": "abc"'),
    ]
    feed = spark.createDataFrame(
        [(i, "f.json", None, p) for i, p in lines], sales.FEED_SCHEMA)
    rows = {r.line_id: r for r in sales.enrich(sales.parse_feed(feed)).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    assert rows[1].category == "Electronics" and rows[1].discount == 0
    assert rows[2].quantity == 6 and rows[2].final_amount == Decimal("71.25")
    assert rows[3].transaction_id == "3" and rows[3].date is None and rows[3].category == "Other"
    assert rows[3].price == Decimal("0.13") and rows[3].discount == Decimal("0.0195")
    assert rows[4].total_amount == Decimal("-40.00") and rows[4].discount == 0
    assert rows[5].final_amount is None and rows[5].discount == 0
    rejected = {r.line_id for r in sales.feed_rejects(feed).collect()}
    assert rejected == {6, 7, 8}


def test_region_report_order(spark, mid_dir):
    rows = sales.run_by_region(spark, mid_dir).collect()
    revenues = [r.total_revenue for r in rows if r.total_revenue is not None]
    assert revenues == sorted(revenues, reverse=True)


def test_feed_from_json_lines_files(spark):
    # A made-up JSON Lines file with one broken line.
    import tempfile

    folder = tempfile.mkdtemp(prefix="tessera-feed-")
    with open(f"{folder}/sales.json", "w", encoding="utf-8") as out:
        out.write('{"transaction_id": "T1", "product": "Laptop", "quantity": 3, "price": 10, "region": "N"}\n')
        out.write('{"transaction_id": "T2", "produ\n')
        out.write('{"transaction_id": "T3", "product": "Mouse", "quantity": 1, "price": 2.5, "region": "S"}\n')
    feed = sales.feed_from_text(spark, folder)
    assert feed.select("line_id").distinct().count() == 3
    rows = {r.transaction_id: r for r in sales.enrich(sales.parse_feed(feed)).collect()}
    assert sorted(rows) == ["T1", "T3"] and rows["T1"].final_amount == Decimal("28.5")
    assert sales.feed_rejects(feed).first().payload == '{"transaction_id": "T2", "produ'


@pytest.mark.parametrize("payload", [
    '{"transaction_id": "B1"} trailing', '{"transaction_id": "B1"}{"transaction_id": "B2"}',
    '{"transaction_id": "B1"}, {"transaction_id": "B2"}', "{'transaction_id': 'B1'}", '{"transaction_id": "B1"', ""])
def test_lines_that_are_not_exactly_one_object_are_rejected(spark, payload):
    feed = spark.createDataFrame([(1, "f.json", None, payload)], sales.FEED_SCHEMA)
    assert sales.parse_feed(feed).count() == 0
    assert sales.feed_rejects(feed).count() == 1


def test_line_breaks_and_huge_quantities(spark):
    # Made-up lines: values that end in a line break, and quantities near the largest bigint.
    lines = ['{"transaction_id": "B1", "date": "2026-01-05\\n", "quantity": "5\\n", "price": 1, "region": "Quay"}',
             *['{"quantity": 9000000000000000000, "price": 1, "region": "Dunes"}'] * 2]
    feed = spark.createDataFrame([(i, "f.json", None, p) for i, p in enumerate(lines)], sales.FEED_SCHEMA)
    enriched = sales.enrich(sales.parse_feed(feed))
    first = enriched.where("line_id = 0").first()
    assert first.quantity is None and first.date is None
    assert {r.region: r.total_quantity for r in sales.by_region(enriched).collect()} == {"Quay": None, "Dunes": None}


def test_numbers_in_text_fields_keep_their_own_text(spark):
    # Made-up lines: numbers where text is expected, numbers inside strings and nested objects, a very long string.
    long = r'\\\"' * 50_000
    payloads = ['{"product": 1.50, "region": -1e2, "quantity": 3, "price": 1.50}',
                '{"note": "\\"region\\": 7.10", "meta": {"region": 2.50}, "region": "2.5", "date": 20260101, "price": "1e1"}',
                f'{{"note": "{long}", "transaction_id": 0.10, "quantity": 3.0}}']
    feed = spark.createDataFrame([(i, "f", None, p) for i, p in enumerate(payloads)], sales.FEED_SCHEMA)
    got = sales.parse_feed(feed).orderBy("line_id").collect()
    assert [(r.transaction_id, r.date, r.product, r.quantity, r.price, r.region) for r in got] == [
        (None, None, "1.50", 3, Decimal("1.50"), "-1e2"), (None, "20260101", None, None, Decimal(10), "2.5"),
        ("0.10", None, None, None, None, None)]
