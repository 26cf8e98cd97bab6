"""Access-log parsing and reports against reference SQL and made-up lines."""

from __future__ import annotations

import datetime as dt

import pytest

from tessera.plans import weblogs as L
from tests.compare import assert_same, duck

CASES = [
    (L.run_parse, L.PARSED_SQL),
    (L.run_rejected, L.REJECTED_SQL),
    (L.run_total, L.TOTAL_SQL),
    (L.run_by_status, L.BY_STATUS_SQL),
    (L.run_by_hour, L.BY_HOUR_SQL),
    (L.run_top_addresses, L.TOP_ADDRESSES_SQL),
    (L.run_top_pages, L.TOP_PAGES_SQL),
    (L.run_report, L.REPORT_SQL),
    (L.run_status_by_utc_hour, L.STATUS_BY_UTC_HOUR_SQL),
]


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), path, sql)


def test_top_lists_are_ordered(spark, mid_dir):
    for job, sql in [(L.run_top_addresses, L.TOP_ADDRESSES_SQL), (L.run_top_pages, L.TOP_PAGES_SQL)]:
        got = [tuple(r) for r in job(spark, mid_dir).collect()]
        assert got == [tuple(r) for r in duck(mid_dir).execute(sql).fetchall()]


def test_distinct_addresses_within_five_percent(spark, mid_dir):
    est = {r.day: r.estimate for r in L.run_distinct_addresses_per_day(spark, mid_dir).collect()}
    exact = dict(duck(mid_dir).execute(
        f"SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE), count(DISTINCT ip) FROM ({L.PARSED_SQL}) "
        "WHERE is_valid GROUP BY 1").fetchall())
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_filtered_reports_match_each_line_once(spark, mid_dir):
    lines = L.read_lines(spark, mid_dir)
    parsed = L.parse_lines(lines)
    for df in (L.status_by_utc_hour(parsed), L.requests_by_status(parsed), L.top_pages(parsed), L.rejected_lines(lines)):
        assert df._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace(") == 1


def test_odd_lines(spark):
    # Made-up log lines: valid forms first, then broken ones.
    lines = [
        (1, '10.0.0.1 - - [05/Jan/2026:23:30:00 +0530] "get /a?b=1 HTTP/1.1" 200 -'),
        (2, '2001:db8::1 - - [05/Jan/2026:01:02:03 -0500] "POST / HTTP/2.0" 404 12 "ref" "agent"'),
        (3, '10.0.0.1 - - [31/Feb/2026:09:15:47 +0000] "GET / HTTP/1.1" 200 1'),
        (4, '10.0.0.1 - - [05/Jan/2026:09:15:47 +0000] "GET / HTTP/1.1" 2OO 1'),
        (5, '10.0.0.1 - - [05/Jan/2026:09:15:47 +0000] ""GET / HTTP/1.1" 200 1'),
        (6, '10.0.0.1 - - [05/jan/2026:09:15:47 +0000] "GET / HTTP/1.1" 200 1'),
        (7, '10.0.0.1 - - [05/Jan/2026:09:1'),
        (8, ''),
        (9, '10.0.0.1 - - [05/Jan/2026:24:00:00 +0000] "GET / HTTP/1.1" 200 1'),
        (10, '10.0.0.1 - - [05/Jan/2026:09:15:47 +0000] "GET / HTTP/1.1" 200 1\n'),
    ]
    df = spark.createDataFrame([(i, "s", t) for i, t in lines], "line_id bigint, server string, line string")
    rows = {r.line_id: r for r in L.parse_lines(df).collect()}
    assert [i for i in sorted(rows) if rows[i].is_valid] == [1, 2]
    first = rows[1]
    assert (first.method, first.path, first.status, first.size, first.local_hour) == ("get", "/a?b=1", 200, None, 23)
    utc = dt.datetime(2026, 1, 5, 18, 0)
    assert first.ts.replace(tzinfo=None) == utc
    assert rows[2].ts.replace(tzinfo=None) == dt.datetime(2026, 1, 5, 6, 2, 3)
    assert all(rows[i].ip is None for i in range(3, 11))
    assert {r.line_id for r in L.rejected_lines(df).collect()} == set(range(3, 11))


def test_report_job_keeps_total_without_valid_lines(spark):
    # Made-up broken lines only.
    import tempfile

    df = spark.createDataFrame([(1, "s", "junk"), (2, "s", "")], "line_id bigint, server string, line string")
    out = L.run_report_job(spark, df, tempfile.mkdtemp(prefix="tessera-report-") + "/r")
    assert [tuple(r) for r in out.collect()] == [("total", "", 0)]


def test_parse_log_files(spark):
    # A made-up access log file.
    import tempfile

    folder = tempfile.mkdtemp(prefix="tessera-logs-")
    with open(f"{folder}/access.log", "w", encoding="utf-8") as out:
        out.write('10.0.0.1 - - [05/Jan/2026:10:00:00 +0000] "GET /a HTTP/1.1" 200 12\n')
        out.write("garbage\n")
    parsed = L.parse_lines(L.lines_from_text(spark, folder)).collect()
    assert sorted(r.is_valid for r in parsed) == [False, True]
