"""Employee queries and employee-department joins against reference SQL."""

from __future__ import annotations

import pytest

from tessera.plans import workforce as w
from tests.compare import assert_same, duck

CASES = [
    (w.run_average_salary, w.AVG_SALARY_SQL),
    (w.run_total_payroll, w.TOTAL_PAYROLL_SQL),
    (w.run_average_age_by_department, w.AVG_AGE_BY_DEPARTMENT_SQL),
    (w.run_doubled_salaries, w.DOUBLED_SALARIES_SQL),
    (w.run_even_ids, w.EVEN_IDS_SQL),
    (w.run_high_earners, w.HIGH_EARNERS_SQL),
    (w.run_headcount_and_salary, w.HEADCOUNT_SALARY_SQL),
    (w.run_department_stats_ranked, w.DEPARTMENT_STATS_SQL),
    (w.run_inner_join, w.INNER_JOIN_SQL),
    (w.run_left_join, w.LEFT_JOIN_SQL),
    (w.run_right_join, w.RIGHT_JOIN_SQL),
    (w.run_full_join, w.FULL_JOIN_SQL),
    (w.run_location_filtered, w.LOCATION_FILTERED_SQL),
    (w.run_top_salaries, w.TOP_SALARIES_SQL),
]


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), path, sql)


def test_top_salaries_order(spark, mid_dir):
    got = [tuple(r) for r in w.run_top_salaries(spark, mid_dir).collect()]
    want = duck(mid_dir).execute(w.TOP_SALARIES_SQL).fetchall()
    assert got == [tuple(r) for r in want]


def test_rounded_mean_at_the_cut_off(spark):
    # Made-up salaries whose exact means sit on or just below a half cent.
    rows = [(1, "a", 30, 1, 1), (2, "b", 30, 1, 2)] + [(10 + i, "c", 30, 2, 0) for i in range(201)] \
        + [(300, "d", 30, 2, 1)] + [(400, "e", 30, 3, -3), (401, "f", 30, 3, None)]
    df = spark.createDataFrame(rows, "id bigint, name string, age int, department_id int, salary int")
    got = {r.department_id: r.avg_salary for r in w.headcount_and_salary(df).collect()}
    assert got == {1: 1.5, 2: 0.0, 3: -3.0}


def test_right_and_full_keep_lonely_departments(spark):
    # Made-up staff: one department with nobody, one employee with an unknown department.
    emp = spark.createDataFrame([(1, "Ann", 30, 10, 5), (2, None, 30, 10, 6), (3, "Bo", 30, 99, 7),
                                 (4, "Cy", 30, None, 8)], "id bigint, name string, age int, department_id int, salary int")
    dept = spark.createDataFrame([(10, "Eng", "NY"), (20, "HR", None), (20, None, "X")],
                                 "id int, name string, location string")
    right = sorted(tuple(r) for r in w.departments_with_employees(emp, dept).fillna("<null>").collect())
    assert right == [("Ann", "Eng"), ("No employee", "<null>"), ("No employee", "Eng"), ("No employee", "HR")]
    full = sorted(tuple(r) for r in w.employees_full_departments(emp, dept).collect())
    assert full == [("Ann", "Eng"), ("Bo", "No dept"), ("Cy", "No dept"), ("No emp", "Eng"),
                    ("No emp", "HR"), ("No emp", "No dept")]
