"""Kept tables, cleaned tables, trends and exports: against reference SQL, then on made-up edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tessera.operators import cells as C
from tessera.plans import cells, exports, keywords, retail, sales, sensors
from tests.compare import assert_same, spark_rows

CASES = [
    (keywords.run_keywords, keywords.KEYWORDS_SQL),
    (retail.run_clean, retail.CLEAN_SQL),
    (cells.run_put, cells.PUT_SQL),
    (sales.run_monthly_trend, sales.MONTHLY_TREND_SQL),
    (sensors.run_daily_temperatures, sensors.DAILY_SQL),
    (exports.run_catalogue, exports.CATALOGUE_SQL),
    (exports.run_report_cards, exports.REPORT_CARDS_SQL),
]


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), path, sql)


def test_put_again_changes_nothing(spark, tmp_path):
    rows = spark.createDataFrame([(1, "Zoé", 9), (1, None, 10), (2, "", None), (None, "no key", 1)], "id int, name string, age int")
    columns = {"who:name": "name", "who:age": "age", "extra:age": "age"}
    first = cells.put_job(spark, rows, "id", columns, ("who",), str(tmp_path))
    want = {(b"1", "who", "name", "Zoé".encode()), (b"1", "who", "age", b"10"), (b"2", "who", "name", b"")}
    assert {(bytes(r[0]), r[1], r[2], bytes(r[3])) for r in first.collect()} == want
    assert spark_rows(cells.put_job(spark, rows, "id", columns, ("who",), str(tmp_path))) == spark_rows(first)
    refused = spark.read.parquet(f"{tmp_path}/refused/v=0").collect()
    assert [(bytes(r.row_key), r.family, bytes(r.value)) for r in refused] == [(b"1", "extra", b"10")]
    later = cells.put_job(spark, rows.where("age = 9"), "id", {"who:name": "name", "who:age": "age"}, ("who",), str(tmp_path))
    assert {(bytes(r[0]), r[2], bytes(r[3])) for r in later.collect()} == {(b"1", "name", "Zoé".encode()), (b"1", "age", b"9"), (b"2", "name", b"")}


def test_sensor_table_keeps_newest_whatever_the_order(spark, small_dir, tmp_path):
    readings = sensors.read_readings(spark, small_dir)
    late, early = readings.where("reading_id % 2 = 0"), readings.where("reading_id % 2 = 1")
    sensors.load_job(spark, late, f"{tmp_path}/a")
    both = sensors.load_job(spark, early, f"{tmp_path}/a")
    assert spark_rows(both) == spark_rows(sensors.load(readings))
    assert spark_rows(sensors.load_job(spark, readings, f"{tmp_path}/a")) == spark_rows(both)


def test_daily_temperatures(spark):
    when = dt.datetime(2026, 2, 1, 23, 59)
    rows = [(i, "s", "c", "b", "r", t, "1", when + dt.timedelta(minutes=i // 8))
            for i, t in enumerate(["21", "+4.5", "21,4", "", None, "-999.0", "-273.15", "err", "1" * 50, "7", "7"])]
    table = spark.createDataFrame(rows, "reading_id bigint, sensor_id string, city string, building string, room string,"
                                        " temperature string, humidity string, measured_at timestamp")
    got = sensors.daily_temperatures(table).orderBy("day").collect()
    assert [(r.readings, r.unusable, r.min_temperature, r.max_temperature) for r in got] == [
        (8, 5, -273.15, 21.0), (2, 0, 7.0, float("1" * 50))]


def test_cleaning_clean_sales_changes_nothing(spark, odd_dir):
    raw = retail.read_sales(spark, odd_dir)
    once = retail.clean(raw)
    assert spark_rows(retail.clean(once)) == spark_rows(once)
    assert spark_rows(retail.total_revenue(once)) == spark_rows(retail.total_revenue(raw))
    assert once.count() == raw.count()


def test_trend_compares_calendar_months(spark):
    # Made-up amounts: February has no sale, December belongs to the year before.
    rows = [("2025-12-31", "a", "10"), ("2026-01-01", "a", "20"), ("2026-01-02", "a", None), ("2026-03-01", "a", "5"),
            ("2026-01-09", "b", "0"), ("2026-02-09", "b", "3"), (None, "b", "9")]
    table = spark.createDataFrame([(d and dt.date.fromisoformat(d), c, a and Decimal(a)) for d, c, a in rows],
                                  "date date, category string, final_amount decimal(38,4)")
    got = {(r.category, r.month.isoformat()[:7]): r for r in sales.monthly_trend(table).collect()}
    assert len(got) == 5
    january = got["a", "2026-01"]
    assert (january.transactions, january.previous_revenue, january.change_percent, january.year_to_date) == (2, 10, 100.0, 20)
    assert (got["a", "2026-03"].previous_revenue, got["a", "2026-03"].year_to_date) == (None, 25)
    assert (got["b", "2026-02"].previous_revenue, got["b", "2026-02"].change_percent) == (0, None)


def cell(key: str, name: str, value: bytes | None) -> tuple:
    return (key.encode(), *name.split(":"), value)


def test_exports_read_what_they_can(spark, tmp_path):
    schema = "row_key binary, family string, qualifier string, value binary"
    products = spark.createDataFrame([
        cell("p1", "pricing:price", b"10.05"), cell("p1", "pricing:discount", b"50%"), cell("p2", "pricing:price", b"1e3"),
        cell("p2", "pricing:discount", b"101%"), cell("p2", "info:name", b"\xff"), cell("p3", "other:x", b"1"),
        cell("p4", "pricing:price", b"7"), cell("p4", "pricing:discount", b"5%%"), cell("p5", "pricing:price", b"\xfe")], schema)
    got = {bytes(r.row_key): (r.price, r.discount, r.net_price, r.name) for r in exports.catalogue_job(products, str(tmp_path)).collect()}
    assert got == {b"p1": (Decimal("10.05"), 50, Decimal("5.03"), None), b"p2": (None,) * 4, b"p3": (None,) * 4,
                   b"p4": (7, None, 7, None), b"p5": (None,) * 4}
    apart = {(bytes(r.row_key), r.column, bytes(r.value)) for r in spark.read.parquet(f"{tmp_path}/unreadable").collect()}
    assert apart == {(b"p2", "pricing:price", b"1e3"), (b"p2", "pricing:discount", b"101%"), (b"p4", "pricing:discount", b"5%%"),
                     (b"p5", "pricing:price", b"\xfe")}
    students = spark.createDataFrame([
        *[cell(k, "info:course", b"x") for k in "abcd"], cell("a", "grades:m", b"10"), cell("a", "grades:p", b"abs"),
        cell("b", "grades:m", b"5"), cell("b", "grades:p", b"15"), cell("c", "grades:new", b"7"), cell("e", "grades:m", b"1")], schema)
    ranks = {bytes(r.row_key).decode(): (r.grades, r.mean_grade, r.course_rank) for r in exports.report_cards(students).collect()}
    assert ranks == {"a": (1, 10.0, 1), "b": (2, 10.0, 1), "c": (1, 7.0, 3), "d": (0, None, None), "e": (1, 1.0, 1)}


def test_keywords_strip_punctuation(spark):
    lines = spark.createDataFrame([("a", "«L'été, (été) ÉTÉ! -- 2°"), ("b", "2 ... l'hiver"), ("c", " -- ")], "doc string, text string")
    got = {(r.doc, r.word): r.occurrences for r in keywords.words_per_doc(lines).collect()}
    assert got == {("a", "l'été"): 1, ("a", "été"): 2, ("a", "2"): 1, ("b", "2"): 1, ("b", "l'hiver"): 1}
    scores = {(r.doc, r.word): r.score for r in keywords.keywords(keywords.words_per_doc(lines), 2).collect()}
    assert scores == {("a", "été"): 1.386294, ("a", "l'été"): 0.693147, ("b", "l'hiver"): 0.693147, ("b", "2"): 0.0}


def test_row_cells_skip_nulls(spark):
    rows = spark.createDataFrame([(1, "x", None)], "id int, a string, b string")
    assert [tuple(r) for r in C.row_cells(rows, {"f:a": "a", "f:b:c": "b"}, ["id"]).collect()] == [(1, "f", "a", "x")]
