"""Employee filters, statistics, rankings and employee-department joins.

``employees`` (id, name, age, department_id, salary) is large and skewed over departments;
``departments`` (id, name, location) is a small dimension.  Joins never hint a strategy:
Spark's planner broadcasts a side only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a shuffle join beyond it, with
adaptive execution splitting skewed partitions.  Outer joins that would keep the small side
are rewritten so the large side never has to be shuffled whole onto hot keys (see
``departments_with_employees``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.money import round_half_up_mean
from tessera.sources.tables import read_table

EMPLOYEE_COLUMNS = ["id", "name", "age", "department_id", "salary"]
HIGH_EARNER_FLOOR = 70000
LOCATION_SALARY_FLOOR = 5500


def read_employees(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "employees", EMPLOYEE_COLUMNS)


def read_departments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "departments", ["id", "name", "location"])


# ---- filters, transforms and global aggregates ------------------------------------------


def average_salary(employees: DataFrame) -> DataFrame:
    return employees.agg(F.avg("salary").alias("avg_salary"))


def total_payroll(employees: DataFrame) -> DataFrame:
    return employees.agg(F.sum("salary").alias("total_salary"))


def doubled_salaries(employees: DataFrame) -> DataFrame:
    return employees.select("id", (F.col("salary").cast("bigint") * 2).alias("salary_x2"))


def even_ids(employees: DataFrame) -> DataFrame:
    return employees.where(F.col("id") % 2 == 0)


def high_earners(employees: DataFrame, floor: int = HIGH_EARNER_FLOOR) -> DataFrame:
    """Name, salary and department of employees earning strictly more than ``floor``."""
    return (
        employees.where(F.col("salary") > floor)
        .select("name", "salary", "department_id")
        .orderBy(F.col("salary").desc(), F.col("name").asc_nulls_last())
    )


AVG_AGE_BY_DEPARTMENT_QUERY = """
SELECT department_id, avg(age) AS avg_age
FROM {employees}
GROUP BY department_id
"""


def average_age_by_department(spark: SparkSession, employees: DataFrame) -> DataFrame:
    """Mean age per department id, written in SQL over the employees DataFrame."""
    return spark.sql(AVG_AGE_BY_DEPARTMENT_QUERY, employees=employees)


def headcount_and_salary(employees: DataFrame) -> DataFrame:
    """Headcount and mean salary rounded half up to cents, per department id."""
    stats = employees.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("employee_count"),
        F.sum("salary").alias("_total"),
        F.count("salary").alias("_paid"),
    )
    return stats.select("department_id", "employee_count",
                        round_half_up_mean(F.col("_total"), F.col("_paid")).alias("avg_salary"))


def department_stats_ranked(employees: DataFrame) -> DataFrame:
    """Headcount and unrounded mean salary per department id, largest department first."""
    return (
        employees.groupBy("department_id")
        .agg(F.count(F.lit(1)).alias("employee_count"), F.avg("salary").alias("avg_salary"))
        .orderBy(F.col("employee_count").desc(), F.col("department_id").asc_nulls_last())
    )


# ---- joins --------------------------------------------------------------------------------


def _pairs(employees: DataFrame, departments: DataFrame, how: str = "inner") -> DataFrame:
    e, d = employees.alias("e"), departments.alias("d")
    return e.join(d, F.col("e.department_id") == F.col("d.id"), how)


def _departments_without_employees(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Department rows no employee points to.

    The employee side is reduced to its distinct department ids first (combined map-side),
    so the anti join shuffles one row per department, not the skewed employee rows.
    """
    used = employees.where(F.col("department_id").isNotNull()).select("department_id").distinct()
    return departments.join(used, departments["id"] == used["department_id"], "left_anti")


def employees_with_departments(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Matching pairs only: employee name, department name, location and salary."""
    return _pairs(employees, departments).select(
        F.col("e.name").alias("name"), F.col("d.name").alias("dept_name"),
        F.col("d.location").alias("location"), F.col("e.salary").alias("salary"))


def employees_left_departments(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Every employee row, with its department name or 'N/A'."""
    return _pairs(employees, departments, "left").select(
        F.col("e.name").alias("name"),
        F.coalesce(F.col("d.name"), F.lit("N/A")).alias("dept"),
        F.col("e.salary").alias("salary"))


def departments_with_employees(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Every department row with its employees' names, or 'No employee'.

    Written as matching pairs plus the departments nobody points to, instead of a right
    outer join: a right join must build on the employee side, which rules out broadcasting
    the small department table and sends each hot department's employees to one task.
    """
    matched = _pairs(employees, departments).select(
        F.coalesce(F.col("e.name"), F.lit("No employee")).alias("employee"),
        F.col("d.name").alias("dept_name"))
    empty = _departments_without_employees(employees, departments).select(
        F.lit("No employee").alias("employee"), F.col("name").alias("dept_name"))
    return matched.unionByName(empty)


def employees_full_departments(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """All employees and all departments, matched where possible, with fill-ins.

    A left join (small side broadcast when its size allows) plus the unmatched departments;
    equal to a full outer join without shuffling the employee rows on a skewed key.
    """
    left = _pairs(employees, departments, "left").select(
        F.coalesce(F.col("e.name"), F.lit("No emp")).alias("employee"),
        F.coalesce(F.col("d.name"), F.lit("No dept")).alias("department"))
    unmatched = _departments_without_employees(employees, departments).select(
        F.lit("No emp").alias("employee"),
        F.coalesce(F.col("name"), F.lit("No dept")).alias("department"))
    return left.unionByName(unmatched)


LOCATION_FILTERED_QUERY = """
SELECT e.name, e.salary, d.location
FROM {employees} e JOIN {departments} d ON e.department_id = d.id
WHERE e.salary > :min_salary
"""


def employees_above_floor_with_location(spark: SparkSession, employees: DataFrame, departments: DataFrame,
                                         min_salary: int = LOCATION_SALARY_FLOOR) -> DataFrame:
    """Matching pairs above a salary floor with the department's location, in SQL."""
    return spark.sql(LOCATION_FILTERED_QUERY, args={"min_salary": min_salary},
                     employees=employees, departments=departments)


def top_salaries(employees: DataFrame, departments: DataFrame, k: int = 3) -> DataFrame:
    """The k highest salaries among matching pairs; sort and limit fuse into a top-k."""
    return (
        _pairs(employees, departments)
        .where(F.col("e.salary").isNotNull())
        .select(F.col("e.name").alias("name"), F.col("d.name").alias("department"),
                F.col("e.salary").alias("salary"))
        .orderBy(F.col("salary").desc(), F.col("name").asc_nulls_last(),
                 F.col("department").asc_nulls_last())
        .limit(k)
    )


def pay_review(employees: DataFrame) -> DataFrame:
    """Each employee with the salary that their department and age lead one to expect.

    The expected salary is a level per department plus one amount per year of age for the whole company, fitted by
    least squares.  The fit needs only sums per department, which are exact; the rows are never
    gathered.  Identical rows count once, rows without age, department or salary are left out.
    """
    counted = employees.dropna(subset=["age", "department_id", "salary"]).distinct()
    x, y = (F.col(c).cast("decimal(10,0)") for c in ("age", "salary"))
    sums = counted.groupBy("department_id").agg(
        F.count("*").alias("n"), F.sum(x).alias("x"), F.sum(y).alias("y"), F.sum(x * y).alias("xy"), F.sum(x * x).alias("xx"))
    with_age, of_age = sums.agg(F.sum(F.expr("cast(n * xy - x * y as double) / n")), F.sum(F.expr("cast(n * xx - x * x as double) / n"))).first()
    per_year = with_age / of_age if of_age else 0.0
    levels = sums.select("department_id", (F.col("x") / F.col("n")).cast("double").alias("mean_age"),
                         (F.col("y") / F.col("n")).cast("double").alias("mean_salary"))
    return counted.join(levels, "department_id").select(
        *EMPLOYEE_COLUMNS, (F.col("mean_salary") + per_year * (F.col("age") - F.col("mean_age"))).alias("expected_salary"))


# ---- jobs over a folder of input tables -------------------------------------------------


def run_average_salary(spark, folder):
    return average_salary(read_employees(spark, folder))


def run_total_payroll(spark, folder):
    return total_payroll(read_employees(spark, folder))


def run_average_age_by_department(spark, folder):
    return average_age_by_department(spark, read_employees(spark, folder))


def run_doubled_salaries(spark, folder):
    return doubled_salaries(read_employees(spark, folder))


def run_even_ids(spark, folder):
    return even_ids(read_employees(spark, folder))


def run_high_earners(spark, folder):
    return high_earners(read_employees(spark, folder))


def run_headcount_and_salary(spark, folder):
    return headcount_and_salary(read_employees(spark, folder))


def run_pay_review(spark, folder):
    return pay_review(read_employees(spark, folder))


def run_department_stats_ranked(spark, folder):
    return department_stats_ranked(read_employees(spark, folder))


def run_inner_join(spark, folder):
    return employees_with_departments(read_employees(spark, folder), read_departments(spark, folder))


def run_left_join(spark, folder):
    return employees_left_departments(read_employees(spark, folder), read_departments(spark, folder))


def run_right_join(spark, folder):
    return departments_with_employees(read_employees(spark, folder), read_departments(spark, folder))


def run_full_join(spark, folder):
    return employees_full_departments(read_employees(spark, folder), read_departments(spark, folder))


def run_location_filtered(spark, folder):
    return employees_above_floor_with_location(spark, read_employees(spark, folder),
                                               read_departments(spark, folder))


def run_top_salaries(spark, folder):
    return top_salaries(read_employees(spark, folder), read_departments(spark, folder))


# ---- reference SQL (DuckDB) ---------------------------------------------------------------

AVG_SALARY_SQL = "SELECT avg(salary) AS avg_salary FROM employees"
TOTAL_PAYROLL_SQL = "SELECT CAST(sum(salary) AS BIGINT) AS total_salary FROM employees"
AVG_AGE_BY_DEPARTMENT_SQL = "SELECT department_id, avg(age) AS avg_age FROM employees GROUP BY department_id"
DOUBLED_SALARIES_SQL = "SELECT id, CAST(salary AS BIGINT) * 2 AS salary_x2 FROM employees"
EVEN_IDS_SQL = "SELECT id, name, age, department_id, salary FROM employees WHERE id % 2 = 0"
HIGH_EARNERS_SQL = "SELECT name, salary, department_id FROM employees WHERE salary > 70000"
HEADCOUNT_SALARY_SQL = """
SELECT department_id, count(*) AS employee_count,
       CASE WHEN count(salary) > 0 THEN
         sign(sum(salary)) * ((200 * abs(sum(salary)) + count(salary)) // (2 * count(salary))) / 100.0
       END AS avg_salary
FROM employees GROUP BY department_id
"""
DEPARTMENT_STATS_SQL = """
SELECT department_id, count(*) AS employee_count, avg(salary) AS avg_salary
FROM employees GROUP BY department_id
"""
INNER_JOIN_SQL = """
SELECT e.name, d.name AS dept_name, d.location, e.salary
FROM employees e JOIN departments d ON e.department_id = d.id
"""
LEFT_JOIN_SQL = """
SELECT e.name, coalesce(d.name, 'N/A') AS dept, e.salary
FROM employees e LEFT JOIN departments d ON e.department_id = d.id
"""
RIGHT_JOIN_SQL = """
SELECT coalesce(e.name, 'No employee') AS employee, d.name AS dept_name
FROM employees e RIGHT JOIN departments d ON e.department_id = d.id
"""
FULL_JOIN_SQL = """
SELECT coalesce(e.name, 'No emp') AS employee, coalesce(d.name, 'No dept') AS department
FROM employees e FULL JOIN departments d ON e.department_id = d.id
"""
LOCATION_FILTERED_SQL = """
SELECT e.name, e.salary, d.location
FROM employees e JOIN departments d ON e.department_id = d.id WHERE e.salary > 5500
"""
TOP_SALARIES_SQL = """
SELECT e.name, d.name AS department, e.salary
FROM employees e JOIN departments d ON e.department_id = d.id
WHERE e.salary IS NOT NULL
ORDER BY e.salary DESC, e.name ASC NULLS LAST, d.name ASC NULLS LAST LIMIT 3
"""

PAY_REVIEW_SQL = """
WITH e AS (SELECT DISTINCT * FROM employees WHERE age IS NOT NULL AND department_id IS NOT NULL AND salary IS NOT NULL),
m AS (SELECT *, avg(age) OVER w AS mean_age, avg(salary) OVER w AS mean_salary FROM e WINDOW w AS (PARTITION BY department_id)),
b AS (SELECT coalesce(sum((age - mean_age) * (salary - mean_salary)) / nullif(sum((age - mean_age) ** 2), 0), 0) AS per_year FROM m)
SELECT id, name, age, department_id, salary, mean_salary + per_year * (age - mean_age) AS expected_salary FROM m, b
"""
