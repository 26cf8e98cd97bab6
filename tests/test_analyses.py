"""Page flow, reply times, pay review, sales history, outliers and search: against reference SQL, then on made-up edge cases."""

from __future__ import annotations

import datetime as dt
import random
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators.medians import middle_sums
from tessera.operators.timelines import with_neighbour, with_position
from tessera.plans import contacts, keywords, sales, sensors, visits, workforce
from tests.compare import assert_same, spark_rows

CASES = [
    (visits.run_page_flow, visits.PAGE_FLOW_SQL),
    (contacts.run_reply_times, contacts.REPLY_TIMES_SQL),
    (workforce.run_pay_review, workforce.PAY_REVIEW_SQL),
    (sales.run_history, sales.HISTORY_SQL),
    (sensors.run_outliers, sensors.OUTLIERS_SQL),
    (keywords.run_search, keywords.SEARCH_SQL),
]
START = dt.datetime(2026, 3, 1, 23, 50)


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), path, sql)


def test_neighbours_and_positions_across_slots(spark):
    rng = random.Random(4)
    rows = [(rng.choice("aaaab"), rng.randrange(60), i) for i in range(300)]
    table = spark.createDataFrame(rows, "k string, t int, i int").withColumn("slot", F.floor(F.col("t") / 7))
    order = ["t", "i"]
    placed = with_position(with_neighbour(with_neighbour(table, ["k"], "slot", order, F.col("i"), "before"),
                                          ["k"], "slot", order, F.col("i"), "after", following=True), ["k"], "slot", order, "at")
    want = set()
    for key in "ab":
        ids = [i for k, t, i in sorted(rows, key=lambda r: r[1:]) if k == key]
        want |= {(i, before, after, n) for n, (before, i, after) in enumerate(zip([None, *ids], ids, [*ids[1:], None]), 1)}
    assert {(r.i, r.before, r.after, r["at"]) for r in placed.collect()} == want


def test_medians_of_many_sizes(spark):
    rng = random.Random(5)
    groups = {n: [rng.choice([rng.randrange(-5, 5), rng.randrange(-10**12, 10**12)]) for _ in range(n)]
              for n in [*range(1, 60), 99, 100, 101, 1000, 1001, 20_000]}
    groups[0] = [7] * 500 + [8] * 500
    table = spark.createDataFrame([(n, v) for n, vs in groups.items() for v in vs] + [(3, None), (-1, None)], "g int, v bigint")
    got = {r.g: r.m for r in middle_sums(table, ["g"], "v", "m").collect()}
    assert got == {n: round(2 * median(vs)) for n, vs in groups.items()}


def test_visits_end_on_a_page(spark, mid_dir):
    flow = visits.run_page_flow(spark, mid_dir)
    assert flow.where("next_page is null").agg(F.sum("moves")).first()[0] == visits.run_visits(spark, mid_dir).count()
    assert all(abs(r[1] - 1) < 1e-9 for r in flow.groupBy("page").agg(F.sum("share")).collect())


def test_replies_end_waits(spark, tmp_path, mid_dir):
    # Made-up messages: (sender, recipient, minutes); 2 answers 1 after 20 and 2000 minutes, 3 is never answered.
    sent = [(1, 2, 0), (1, 2, 5), (2, 1, 20), (2, 1, 21), (1, 2, 30), (2, 1, 2030), (3, 2, 1), (4, 4, 1)]
    rows = [(i, a, b, START + dt.timedelta(minutes=m)) for i, (a, b, m) in enumerate(sent)]
    table = spark.createDataFrame(rows + rows, "message_id bigint, sender_id bigint, recipient_id bigint, sent_at timestamp")
    got = {tuple(r) for r in contacts.reply_times(table, f"{tmp_path}/out").collect()}
    assert got == {(2, 2, 60 * 1010.0, 1), (1, 1, 600.0, 1)}
    waiting = contacts.run_reply_times(spark, mid_dir).agg(F.sum("waiting")).first()[0]
    assert waiting == contacts.run_conversations(spark, mid_dir).where("awaiting_reply > 0 and user_id <> contact_id").count()


def test_pay_review_is_the_least_squares_fit(spark):
    rng = random.Random(6)
    rows = [(i, None, rng.randrange(20, 60), i % 4, rng.randrange(10**9)) for i in range(60)] + [(99, "alone", 30, 9, 5), (98, "x", None, 9, 5)]
    got = {r.id: r.expected_salary for r in workforce.pay_review(spark.createDataFrame(
        rows + rows, "id bigint, name string, age int, department_id int, salary int")).collect()}
    rows = [r for r in rows if r[2] is not None]
    known = np.array([[r[2], *(r[3] == d for d in (0, 1, 2, 3, 9))] for r in rows], float)
    fit = known @ np.linalg.lstsq(known, np.array([r[4] for r in rows], float), rcond=None)[0]
    assert got == pytest.approx(dict(zip([r[0] for r in rows], fit)), rel=1e-6, abs=1e-3)
    same_age = spark.createDataFrame([(1, "a", 30, 1, 10), (2, "b", 30, 1, 20)], "id bigint, name string, age int, department_id int, salary int")
    assert {r.expected_salary for r in workforce.pay_review(same_age).collect()} == {15.0}


def test_history_in_parts_equals_history_at_once(spark, mid_dir, tmp_path):
    feed = sales.read_feed(spark, mid_dir)
    sales.history_job(spark, feed.where("line_id % 3 = 0"), f"{tmp_path}/parts")
    parts = spark_rows(sales.history_job(spark, feed.where("line_id % 3 <> 1"), f"{tmp_path}/parts"))
    whole = spark_rows(sales.history_job(spark, feed, f"{tmp_path}/parts"))
    assert parts != whole == spark_rows(sales.history_job(spark, feed, f"{tmp_path}/once"))


def test_history_keeps_returns_to_earlier_values(spark, tmp_path):
    # Made-up feed: price 1, 1, 2, 1 over three days, the last two received at the same instant.
    lines = [(i, "f", START + dt.timedelta(days=d), f'{{"transaction_id": "t", "quantity": 1, "price": {p}}}')
             for i, (d, p) in enumerate([(0, 1), (1, 1), (2, 2), (2, 1)])]
    got = sales.history_job(spark, spark.createDataFrame(lines[::-1], sales.FEED_SCHEMA), str(tmp_path)).orderBy("version").collect()
    third = START + dt.timedelta(days=2)
    assert [(r.version, int(r.price), r.valid_from, r.valid_to) for r in got] == [(1, 1, START, third), (2, 2, third, third), (3, 1, third, None)]


def test_outliers_without_spread(spark, tmp_path):
    # Made-up readings: one sensor that always reports 21 but once, one whose far value is exactly at the limit.
    texts = {"flat": ["21"] * 5 + ["21.000001", "21,9", None], "edge": ["0", "1", "2", "3", "4", "6.5", "-3", "7.6"]}
    rows = [(i + 100 * n, s, "c", None, "r", t, "1", START + dt.timedelta(minutes=i)) for n, (s, ts) in enumerate(texts.items())
            for i, t in enumerate(ts)]
    again = [(r[0] + 1000, *r[1:]) for r in rows]
    table = spark.createDataFrame(again + rows, "reading_id bigint, sensor_id string, city string, building string, room string,"
                                                " temperature string, humidity string, measured_at timestamp")
    marked = sensors.mark_outliers(table, f"{tmp_path}/out", 2)
    assert marked.count() == 14
    assert {(r.reading_id, r.usual) for r in marked.where("outlier").collect()} == {(5, 21.0), (107, 2.5), (106, 2.5)}


def test_search_ignores_case_and_punctuation(spark, tmp_path):
    lines = spark.createDataFrame([("a", "L'été, été"), ("b", "ÉTÉ! et l'hiver"), ("c", "ete")], "doc string, text string")
    found = keywords.search_job(lines, f"{tmp_path}/out", ("été", "(Été) été", "rien", " - "), 1).collect()
    assert {(r.search, r.rank, r.doc) for r in found} == {("été", 1, "a"), ("(Été) été", 1, "a")}
