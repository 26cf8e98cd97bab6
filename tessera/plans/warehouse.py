"""Warehouse objects in Spark's catalog: databases, tables, views and a delimited text table.

Tables are Parquet unless stated; the delimited table is CSV with declared types.  A
database is created with its own folder under the session's shared work folder when it does
not exist yet, so a rerun in a fresh session never trips over files an earlier run left.
Listing commands return small metadata results; the data work is ordinary distributed reads
and writes.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import workforce
from tessera.session import run_folder
from tessera.sources.files import CSV_OPTIONS

COMPANY = "company"
DEPARTMENT_TABLE_SCHEMA = "id int, name string, location string"
EMPLOYEE_TABLE_SCHEMA = "id bigint, name string, age int, department_id int, salary int"


def database_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.databaseExists(name)


def create_database(spark: SparkSession, name: str, if_absent: bool = True, location: str | None = None) -> None:
    """Create a namespace; strictly (an error if it exists) unless ``if_absent``."""
    if if_absent and database_exists(spark, name):
        return
    where = location or f"{run_folder(spark, 'warehouse')}/{name}.db"
    spark.sql(f"CREATE DATABASE {'IF NOT EXISTS ' if if_absent else ''}`{name}` LOCATION '{where}'")


@contextmanager
def using_database(spark: SparkSession, name: str) -> Iterator[None]:
    """Resolve bare table names in ``name`` inside the block; the previous database after."""
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(name)
    try:
        yield
    finally:
        spark.catalog.setCurrentDatabase(before)


def drop_database(spark: SparkSession, name: str) -> None:
    """Drop a namespace with all its tables and views."""
    spark.sql(f"DROP DATABASE IF EXISTS `{name}` CASCADE")


def list_databases(spark: SparkSession, pattern: str | None = None) -> DataFrame:
    return spark.sql("SHOW DATABASES" + (f" LIKE '{pattern}'" if pattern else ""))


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """Tables and views of ``database`` (session-only views left out), names in lower case."""
    rows = [(database, t.name.lower(), t.tableType == "VIEW")
            for t in spark.catalog.listTables(database) if not t.isTemporary]
    return spark.createDataFrame(rows, "database string, table_name string, is_view boolean")


def replace_table(df: DataFrame, name: str) -> None:
    """Replace a Parquet table's rows and schema."""
    df.write.mode("overwrite").format("parquet").saveAsTable(name)


def create_high_earners_view(spark: SparkSession, database: str = COMPANY,
                             floor: int = workforce.HIGH_EARNER_FLOOR) -> None:
    """A stored view, evaluated on each read, over ``<database>.employees``."""
    spark.sql(f"""
        CREATE OR REPLACE VIEW `{database}`.high_earners AS
        SELECT name, salary, department_id FROM `{database}`.employees
        WHERE salary > {int(floor)}
        ORDER BY salary DESC, name ASC NULLS LAST""")


def load_employees(spark: SparkSession, employees: DataFrame, database: str = COMPANY) -> DataFrame:
    """Save staff as ``<database>.employees``, list the tables, publish ``high_earners``.

    Safe to rerun: the table is replaced and the view re-created, never doubled.
    """
    create_database(spark, database)
    replace_table(employees.select(*workforce.EMPLOYEE_COLUMNS), f"`{database}`.employees")
    create_high_earners_view(spark, database)
    list_tables(spark, database).show(truncate=False)
    return spark.table(f"`{database}`.employees")


def load_employees_csv(spark: SparkSession, csv_path: str, database: str = COMPANY) -> DataFrame:
    """The staff load from a CSV with a header, read under the declared types."""
    from tessera.sources.files import read_csv

    return load_employees(spark, read_csv(spark, csv_path, EMPLOYEE_TABLE_SCHEMA), database)


def publish_company(spark: SparkSession, employees: DataFrame, departments: DataFrame,
                    database: str = COMPANY) -> DataFrame:
    """Save employees and departments, define ``high_earners``, and list these three as the database has them."""
    create_database(spark, database)
    replace_table(employees.select(*workforce.EMPLOYEE_COLUMNS), f"`{database}`.employees")
    replace_table(departments.select("id", "name", "location"), f"`{database}`.departments")
    create_high_earners_view(spark, database)
    return list_tables(spark, database).where(F.col("table_name").isin("employees", "departments", "high_earners"))


def view_after_overwrite(spark: SparkSession, employees: DataFrame, database: str = COMPANY,
                         new_floor: int = 100000) -> DataFrame:
    """Save staff and the view, overwrite the table with top earners only, read the view."""
    create_database(spark, database)
    replace_table(employees.select(*workforce.EMPLOYEE_COLUMNS), f"`{database}`.employees")
    create_high_earners_view(spark, database)
    replace_table(employees.where(F.col("salary") > new_floor).select(*workforce.EMPLOYEE_COLUMNS),
                  f"`{database}`.employees")
    return spark.table(f"`{database}`.high_earners")


def insert_twice(spark: SparkSession, departments: DataFrame, table: str) -> DataFrame:
    """Append the rows by position to a declared table, then append the same batch again."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({DEPARTMENT_TABLE_SCHEMA}) USING parquet")
    batch = departments.select("id", "name", "location")
    batch.write.insertInto(table)
    batch.write.insertInto(table)
    return spark.table(table)


def delimited_table(spark: SparkSession, employees: DataFrame, table: str) -> DataFrame:
    """Keep staff as comma-separated text with declared types and read it back.

    NULL is written as a marker of control characters and the empty string as a quoted empty field; quotes inside
    values are doubled and nothing is trimmed, so every value survives the round trip.
    """
    options = {k: v for k, v in CSV_OPTIONS.items() if k != "header"}
    opts = ", ".join(f"'{k}' '{v.replace(chr(92), chr(92) * 2)}'" for k, v in options.items())
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({EMPLOYEE_TABLE_SCHEMA}) USING csv OPTIONS ({opts})")
    employees.select(*workforce.EMPLOYEE_COLUMNS).write.insertInto(table, overwrite=True)
    return spark.table(table)


def fresh_database(spark: SparkSession, job: str) -> str:
    """A new database with its own folder, named after the run folder it lives in."""
    folder = run_folder(spark, job)
    name = folder.rsplit("/", 1)[-1].replace("-", "_")
    create_database(spark, name, if_absent=False, location=f"{folder}/db")
    return name


# ---- jobs over a folder of input tables -------------------------------------------------


def run_create_database(spark: SparkSession, folder: str) -> DataFrame:
    """Create the company namespace if absent and store the staff table in it."""
    create_database(spark, COMPANY)
    replace_table(workforce.read_employees(spark, folder), f"`{COMPANY}`.employees")
    return list_databases(spark, COMPANY)


def run_drop_database(spark: SparkSession, folder: str) -> DataFrame:
    """Create a scratch namespace holding the staff table, drop it, list what remains by that name."""
    name = fresh_database(spark, "scratch-db")
    replace_table(workforce.read_employees(spark, folder), f"`{name}`.employees")
    drop_database(spark, name)
    return list_databases(spark, name)


def run_show_databases(spark: SparkSession, folder: str) -> DataFrame:
    """Load the company staff table, then list every namespace of the catalog."""
    load_employees(spark, workforce.read_employees(spark, folder))
    return list_databases(spark)


def run_show_tables(spark: SparkSession, folder: str) -> DataFrame:
    return publish_company(spark, workforce.read_employees(spark, folder),
                           workforce.read_departments(spark, folder))


def run_employees_load(spark: SparkSession, folder: str) -> DataFrame:
    return load_employees(spark, workforce.read_employees(spark, folder))


def run_view_after_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    return view_after_overwrite(spark, workforce.read_employees(spark, folder))


def run_insert_rows(spark: SparkSession, folder: str) -> DataFrame:
    name = fresh_database(spark, "insert-rows")
    return insert_twice(spark, workforce.read_departments(spark, folder), f"`{name}`.departments")


def run_delimited_table(spark: SparkSession, folder: str) -> DataFrame:
    name = fresh_database(spark, "delimited")
    return delimited_table(spark, workforce.read_employees(spark, folder), f"`{name}`.employees_text")


# ---- reference SQL (DuckDB) ---------------------------------------------------------------

INSERT_ROWS_SQL = "SELECT id, name, location FROM departments UNION ALL SELECT id, name, location FROM departments"
DELIMITED_SQL = "SELECT id, name, age, department_id, salary FROM employees"
VIEW_AFTER_OVERWRITE_SQL = "SELECT name, salary, department_id FROM employees WHERE salary > 100000"
SHOW_TABLES_SQL = """
SELECT * FROM (VALUES ('company', 'employees', false), ('company', 'departments', false),
                      ('company', 'high_earners', true)) AS t(database, table_name, is_view)
"""
