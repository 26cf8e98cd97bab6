"""Sensor and message tables against reference SQL and made-up edge cases."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from tessera.plans import messages as M
from tessera.plans import sensors as S
from tests.compare import assert_same

CASES = [
    (S.run_load, S.LOAD_SQL),
    (S.run_measurements, S.MEASUREMENTS_SQL),
    (S.run_in_city, S.IN_CITY_SQL),
    (S.run_average_temperature, S.AVG_TEMPERATURE_SQL),
    (S.run_city_averages, S.CITY_AVG_SQL),
    (M.run_append, M.APPEND_SQL),
    (M.run_latest, M.LATEST_SQL),
    (M.run_counts, M.COUNTS_SQL),
]


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f"{c[0].__module__.rsplit('.', 1)[1]}.{c[0].__name__}" for c in CASES])
def test_matches_reference(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), path, sql)


def test_late_reading_never_overwrites_newer(spark):
    # Made-up readings: the second arrives later but was measured earlier.
    t = dt.datetime(2026, 1, 5, 10, 0, tzinfo=dt.timezone.utc)
    rows = [(2, "s1", "Lyon", "B", "1", "21.5", None, t + dt.timedelta(hours=1)),
            (3, "s1", "Paris", "B", "1", "err", "40", t),
            (4, "s1", None, "C", "2", "", None, t + dt.timedelta(hours=2))]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {ty}" for c, ty in zip(
        S.READING_COLUMNS, ["bigint", "string", "string", "string", "string", "string", "string", "timestamp"])))
    cells = {(r.family, r.qualifier): r.value for r in S.load(df).collect()}
    assert cells[("location", "city")] == "Lyon"
    assert cells[("measures", "temperature")] == ""
    assert cells[("measures", "humidity")] == "40"
    assert cells[("measures", "timestamp")] == "2026-01-05 12:00:00"
    assert S.average_temperature(S.load(df)).first().avg_temperature is None


def test_append_twice_changes_nothing(spark, small_dir):
    path = tempfile.mkdtemp(prefix="tessera-msg-") + "/cells"
    msgs = M.read_messages(spark, small_dir)
    first = sorted(map(tuple, M.run_append_job(spark, msgs, path).collect()))
    second = sorted(map(tuple, M.run_append_job(spark, msgs, path).collect()))
    assert first == second and len(first) == M.message_cells(msgs).count()


def test_latest_order(spark, mid_dir):
    rows = M.run_latest(spark, mid_dir).collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r.user_id, []).append(r)
    for items in by_user.values():
        items.sort(key=lambda r: r.rank)
        assert [r.rank for r in items] == list(range(1, len(items) + 1))
        keys = [(r.sent_at, r.message_id) for r in items]
        assert keys == sorted(keys, reverse=True)


def test_outbox_keys_start_with_the_sender(spark, small_dir):
    msgs = M.read_messages(spark, small_dir)
    row = M.message_cells(msgs, key_user="sender_id").where("family = 'sender' AND qualifier = 'id'").first()
    assert row.row_key.split("_")[0] == row.value.rjust(20, "0")


def test_one_users_latest_equals_their_rows_of_all(spark, mid_dir):
    msgs = M.read_messages(spark, mid_dir)
    everyone = sorted(tuple(r) for r in M.latest_received(msgs).where("user_id = 1").collect())
    one = sorted(tuple(r) for r in M.latest_received(msgs, user_id=1).collect())
    assert one == everyone and len(one) > 0
