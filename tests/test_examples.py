"""Small worked examples: staff, departments, a short sales feed and wide-column rows.

All rows here are made up for the tests; the expected answers were worked out by hand.
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from tessera.operators import cells as C
from tessera.plans import sales, workforce as W

STAFF = [(11, "Oona", 41, 7, 52000), (12, "Piet", 36, 9, 71000), (13, "Ravi", 29, 7, 88000),
         (14, "Sanna", 52, 12, 93000), (15, "Tomas", 33, 9, 66000), (16, "Ulla", 45, 9, 70000)]
DEPTS = [(7, "Workshop", "Riga"), (9, "Harbour", "Oslo"), (12, "Archive", "Turku")]


@pytest.fixture()
def staff(spark):
    return spark.createDataFrame(STAFF, "id bigint, name string, age int, department_id int, salary int")


@pytest.fixture()
def depts(spark):
    return spark.createDataFrame(DEPTS, "id int, name string, location string")


def test_high_earners_drop_the_boundary(staff):
    assert [r.name for r in W.high_earners(staff).collect()] == ["Sanna", "Ravi", "Piet"]


def test_department_stats(staff):
    got = {r.department_id: (r.employee_count, r.avg_salary) for r in W.headcount_and_salary(staff).collect()}
    assert got == {7: (2, 70000.0), 9: (3, 69000.0), 12: (1, 93000.0)}


def test_joins_without_fill_ins(staff, depts):
    for join in (W.employees_with_departments, W.employees_left_departments,
                 W.departments_with_employees, W.employees_full_departments):
        assert join(staff, depts).count() == 6


def test_top_three(staff, depts):
    got = [tuple(r) for r in W.top_salaries(staff, depts).collect()]
    assert got == [("Sanna", "Archive", 93000), ("Ravi", "Workshop", 88000), ("Piet", "Harbour", 71000)]


FEED = [
    '{"transaction_id": "K1", "date": "2026-02-02", "product": "Monitor", "quantity": 4, "price": 210, "region": "Coast"}',
    '{"region": "Hills", "transaction_id": "K2", "date": "2026-02-02", "product": "Mouse", "quantity": 2, "price": 18.5}',
    '{"transaction_id": "K3", "date": "2026-02-05", "product": "Laptop", "quantity": 3, "price": 990, "region": "Coast"}',
    '{"transaction_id": "K4", "date": "2026-02-07", "product": "Desk lamp", "quantity": 6, "price": 30, "region": "Plain"}',
]


def test_four_sales(spark):
    feed = spark.createDataFrame([(i, "feed.json", None, p) for i, p in enumerate(FEED)], sales.FEED_SCHEMA)
    enriched = sales.enrich(sales.parse_feed(feed))
    amounts = {r.transaction_id: (r.category, r.discount, r.final_amount) for r in enriched.collect()}
    assert amounts["K1"] == ("Peripherals", Decimal("42"), Decimal("798"))
    assert amounts["K2"] == ("Accessories", Decimal("0"), Decimal("37"))
    assert amounts["K4"] == ("Other", Decimal("9"), Decimal("171"))
    regions = [(r.region, r.num_transactions, r.total_quantity, r.total_revenue) for r in sales.by_region(enriched).collect()]
    assert regions == [("Coast", 2, 7, Decimal("3619.50")), ("Plain", 1, 6, Decimal("171.00")), ("Hills", 1, 2, Decimal("37.00"))]


def _cells(spark, rows):
    return spark.createDataFrame(rows, "table_name string, row_key binary, family string, qualifier string, value binary, seq bigint")


def test_wide_rows_update_and_delete(spark):
    boats = [("boat04", "Lumi", "12", "300", "Oslo"), ("boat17", "Tern", "9", "140", "Riga"), ("boat31", "Skua", "15", "420", "Turku")]
    rows, seq = [], 0
    for key, name, length, power, port in boats:
        for fam, qual, val in [("hull", "name", name), ("hull", "length", length),
                               ("engine", "power", power), ("engine", "port", port)]:
            seq += 1
            rows.append(("fleet", bytearray(key.encode()), fam, qual, bytearray(val.encode()), seq))
    store = _cells(spark, rows)
    tables = spark.createDataFrame([("fleet", ["hull", "engine"])], "table_name string, families array<string>")
    changes = spark.createDataFrame(
        [(100, "fleet", bytearray(b"boat04"), "engine", "power", bytearray(b"340"), "put"),
         (101, "fleet", bytearray(b"boat31"), None, None, None, "delete_row"),
         (102, "fleet", bytearray(b"boat99"), None, None, None, "delete_row")],
        "seq bigint, table_name string, row_key binary, family string, qualifier string, value binary, op string")
    live = C.apply_changes(store, changes, C.declared_families(tables))
    assert live.count() == 8
    scanned = C.scan_rows(live).collect()
    assert [bytes(r.row_key) for r in scanned] == [b"boat04", b"boat17"]
    assert bytes(scanned[0].cells["engine:power"]) == b"340"
    assert C.scan_families(live, ["hull"]).count() == 2
