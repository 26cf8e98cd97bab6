"""Conversations, influence and visits against plain-Python versions, over given and made-up rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from tessera.plans import contacts, messages, visits, weblogs

MESSAGES = "message_id bigint, sender_id bigint, recipient_id bigint, sent_at timestamp, body string"
START = dt.datetime(2026, 3, 1, 23, 50)


def at(minutes: float) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes)


def order(row: tuple) -> tuple:
    return row[3], row[0]


def expected_conversations(rows: list[tuple]) -> list[tuple]:
    passed = defaultdict(list)
    for row in rows:
        passed[row[1], row[2]].append(row)
    out = []
    for user, contact in {k for a, b in passed for k in ((a, b), (b, a))}:
        sent, received = passed.get((user, contact), []), passed.get((contact, user), [])
        last = max(sent + received, key=order)
        reply = max(map(order, sent)) if sent else None
        out.append((user, contact, len(sent), len(received), last[0], last[3], last[4],
                    sum(reply is None or order(r) > reply for r in received)))
    return sorted(out)


def exact_influence(rows: list[tuple]) -> dict[int, float]:
    users = sorted({r[1] for r in rows} | {r[2] for r in rows})
    place, n = {u: i for i, u in enumerate(users)}, len(users)
    links = np.zeros((n, n))
    for row in rows:
        if row[1] != row[2]:
            links[place[row[2]], place[row[1]]] = 1
    out = links.sum(axis=0)
    share = np.where(out > 0, links / np.maximum(out, 1), 1 / n)
    return dict(zip(users, np.linalg.solve(np.eye(n) - 0.85 * share, np.full(n, 0.15 / n)), strict=True))


def check_influence(got: list, rows: list[tuple]) -> None:
    want = exact_influence(rows)
    assert {r.user_id for r in got} == set(want)
    assert all(abs(r.score / want[r.user_id] - 1) < 1e-3 for r in got)
    assert sum(r.score for r in got) == pytest.approx(1)


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_contacts_of_given_messages(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = [tuple(r) for r in messages.read_messages(spark, path)
            .select("message_id", "sender_id", "recipient_id", "sent_at", "body").distinct().collect()]
    assert sorted(tuple(r) for r in contacts.run_conversations(spark, path).collect()) == expected_conversations(rows)
    check_influence(contacts.run_influence(spark, path).collect(), rows)


def test_conversations_of_made_up_messages(spark):
    rows = [(1, 1, 2, at(0), "a"), (2, 2, 1, at(0), None), (3, 1, 2, at(20), "after midnight"), (4, 2, 1, at(20), "same instant"),
            (5, 2, 1, at(2000), "next day"), (6, 3, 3, at(1), "note to self"), (7, 4, 1, at(5), "never answered"), (8, 4, 1, at(6), "x")]
    table = spark.createDataFrame(rows + rows[:3], MESSAGES)
    got = sorted(tuple(r) for r in contacts.conversations(table).collect())
    assert got == expected_conversations(rows)
    waiting = {(r[0], r[1]): r[7] for r in got}
    assert (waiting[1, 2], waiting[2, 1], waiting[1, 4], waiting[3, 3]) == (2, 0, 2, 0)


@pytest.mark.parametrize("pairs", [
    [(1, 2), (2, 1)], [(5, 5)], [(1, 2), (2, 3), (3, 4), (4, 5)], [(i, 0) for i in range(1, 40)],
    [(i, (i * 7 + 1) % 50) for i in range(50)] + [(0, i) for i in range(1, 50)]])
def test_influence_of_made_up_networks(spark, tmp_path, pairs):
    rows = [(i, a, b, at(i), None) for i, (a, b) in enumerate(pairs)]
    got = contacts.influence(spark.createDataFrame(rows + rows, MESSAGES), str(tmp_path))
    check_influence(got.collect(), rows)


def test_nobody_has_no_influence(spark, tmp_path):
    none = spark.createDataFrame([], MESSAGES)
    assert contacts.influence(none, str(tmp_path)).count() == 0
    assert contacts.conversations(none).count() == 0


def expected_visits(requests: list[tuple]) -> list[tuple]:
    out, current = [], []
    for row in [*sorted(requests), None]:
        if current and (row is None or row[0] != current[-1][0] or row[1] - current[-1][1] > dt.timedelta(minutes=30)):
            out.append((current[0][0], current[0][1], current[-1][1], len(current), len({r[3] for r in current}),
                        current[0][3], current[-1][3], sum(r[4] >= 400 for r in current)))
            current = []
        current.append(row)
    return sorted(out)


def requests_of(parsed) -> list[tuple]:
    return [(r.ip, r.ts, r.line_id, r.path.split("?")[0], r.status) for r in parsed.where("is_valid").collect()]


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_visits_of_given_log(spark, request, folder):
    path = request.getfixturevalue(folder)
    parsed = weblogs.parse_lines(weblogs.read_lines(spark, path))
    got = sorted(tuple(r) for r in visits.run_visits(spark, path).collect())
    assert got == expected_visits(requests_of(parsed))
    assert sum(r[3] for r in got) == parsed.where("is_valid").count()


def test_visits_end_after_a_pause(spark, tmp_path):
    # Made-up requests: exactly 30 minutes apart, a second more, across midnight, equal times, late arrival.
    minutes = [0, 30, 60 + 1 / 60, 60 + 1 / 60, 89, 200, 229.9, 259.8]
    lines = [(i, "s", f'10.0.0.{i % 2} - - [{at(m):%d/%b/%Y:%H:%M:%S} +0000] "GET /p{i % 3}?q={i} HTTP/1.1" {200 + 100 * (i % 4)} 5')
             for i, m in reversed(list(enumerate(minutes * 2)))]
    table = spark.createDataFrame([*lines, (99, "s", "not a request")], "line_id bigint, server string, line string")
    got = sorted(tuple(r) for r in visits.run_visits_job(table, f"{tmp_path}/out").collect())
    assert got == expected_visits(requests_of(weblogs.parse_lines(table))) and len(got) > 3
