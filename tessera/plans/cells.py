"""Wide-column jobs over the stored cells, one change batch and the table catalog.

Reads ``cell_store`` (current cells), ``cell_changes`` (one batch) and ``cell_tables``
(declared families).  The operators live in ``tessera.operators.cells``; this module wires
them to the input folder, writes new table versions and keeps refused puts apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.binary import is_utf8, utf8_or_null
from tessera.operators import cells as C
from tessera.plans.warehouse import fresh_database
from tessera.plans.workforce import read_employees
from tessera.session import run_folder
from tessera.sources.tables import read_table
from tessera.sources.versions import latest_version, next_version, write_once

DEFAULT_TABLE = "products"
DEFAULT_KEYS = (b"p1", b"p2", b"p3", b"p10", b"p20", b"p100")
DEFAULT_FAMILY = "info"
DEFAULT_COLUMN = "pricing:discount"
DEFAULT_MATCH = ("info", "category", "Informatique".encode("utf-8"))
DEFAULT_PREFIX = b"p1"
STAFF_FAMILIES = ("personal", "professional")
STAFF_COLUMNS = {"personal:name": "name", "personal:age": "age", "professional:salary": "salary",
                 "professional:department": "department_id"}
CELL_TABLE_SCHEMA = "row_key binary, qualifier string, value binary, seq bigint, family string"


def read_store(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cell_store", C.CELL_COLUMNS)


def read_changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cell_changes", C.CHANGE_COLUMNS)


def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cell_tables", ["table_name", "families"])


def live_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The store after the whole change batch."""
    return C.apply_changes(read_store(spark, folder), read_changes(spark, folder),
                           C.declared_families(read_catalog(spark, folder)))


def decoded(cells: DataFrame) -> DataFrame:
    """Live cells as text; values that are not UTF-8 give NULL text and ``is_utf8`` false."""
    return cells.select(
        "table_name", utf8_or_null(F.col("row_key")).alias("row_key"), "family", "qualifier",
        utf8_or_null(F.col("value")).alias("value_text"), is_utf8(F.col("value")).alias("is_utf8"))


def apply_job(spark: SparkSession, store: DataFrame, changes: DataFrame, catalog: DataFrame,
              output_folder: str, version: int = 1) -> DataFrame:
    """Write the state after ``changes`` as table version ``version`` and the refused puts apart.

    The store itself is never written; each version is a new folder (an existing one is an
    error, never overwritten), so readers of the previous version are undisturbed.
    """
    declared = C.declared_families(catalog)
    C.refused_puts(changes, declared).write.parquet(f"{output_folder}/refused/v={version}")
    path = f"{output_folder}/cells/v={version}"
    C.apply_changes(store, changes, declared).write.parquet(path)
    return spark.read.parquet(path).select(*C.CELL_COLUMNS)


def put_job(spark: SparkSession, rows: DataFrame, key: str, columns: dict[str, str], families: tuple[str, ...],
            table_folder: str) -> DataFrame:
    """Put ordinary rows into the wide-column table kept at ``table_folder`` and return all its cells.

    ``columns`` maps ``family:qualifier`` to the column stored there.  Cells of families the table does not declare go
    to ``refused`` beside it.  Each put writes a new version: the cells it names are replaced, all others stay, so
    putting the same rows again leaves the same cells.
    """
    cell = ["row_key", "family", "qualifier"]
    puts = C.put_rows(rows, key, columns)
    table, refused = f"{table_folder}/cells", f"{table_folder}/refused"
    current, version = latest_version(spark, table), next_version(spark, table)
    write_once(puts.where(~F.col("family").isin(*families)), f"{refused}/v={version}")
    counted = puts.where(F.col("family").isin(*families))
    if current is not None:
        stored = spark.read.parquet(f"{table}/v={current}")
        counted = stored.join(counted.select(*cell), cell, "left_anti").unionByName(counted)
    write_once(counted, f"{table}/v={version}")
    return spark.read.parquet(f"{table}/v={version}")


def run_put(spark: SparkSession, folder: str) -> DataFrame:
    """Store the staff list as the wide-column table ``employees``, keyed by id."""
    return put_job(spark, read_employees(spark, folder), "id", STAFF_COLUMNS, STAFF_FAMILIES,
                   f"{run_folder(spark, 'put')}/employees")


# ---- catalog tables -----------------------------------------------------------------------


def create_cell_table(spark: SparkSession, database: str, name: str, families: list[str]) -> None:
    """A Parquet table partitioned by family; its families are kept in the table properties."""
    props = ",".join(families)
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({CELL_TABLE_SCHEMA}) "
              f"USING parquet PARTITIONED BY (family) TBLPROPERTIES ('families' = '{props}')")


def drop_cell_table(spark: SparkSession, database: str, name: str) -> None:
    """Drop a table with all its cells (the store's disable-then-drop is a single step here)."""
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")


def table_families(spark: SparkSession, database: str, name: str) -> list[str]:
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES `{database}`.`{name}`").collect()}
    return [f for f in props.get("families", "").split(",") if f]


def load_catalog_tables(spark: SparkSession, folder: str, database: str) -> list[str]:
    """Create one catalog table per declared table and load its live cells into it.

    The catalog of tables is small by nature (one row per table), so its rows are read on the
    driver to issue the DDL; the live cells are resolved once and written with a folder per
    table, so each table's distributed insert reads only its own cells.
    """
    names = []
    live, path = live_cells(spark, folder), f"{run_folder(spark, 'cell-tables')}/cells"
    live.write.partitionBy("table_name").parquet(path)
    cells = spark.read.schema(live.schema).parquet(path)
    for row in read_catalog(spark, folder).collect():
        families = list(dict.fromkeys(f for f in row.families if f is not None))
        create_cell_table(spark, database, row.table_name, families)
        cells.where(F.col("table_name") == row.table_name) \
            .select("row_key", "qualifier", "value", "seq", "family") \
            .write.insertInto(f"`{database}`.`{row.table_name}`", overwrite=True)
        names.append(row.table_name)
    return names


def run_create_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create every declared table in a fresh database and report cells per (table, family)."""
    database = fresh_database(spark, "cell-tables")
    parts = []
    for name in load_catalog_tables(spark, folder, database):
        declared = spark.createDataFrame([(name, f) for f in table_families(spark, database, name)],
                                         "table_name string, family string")
        stored = spark.table(f"`{database}`.`{name}`").groupBy("family").agg(F.count(F.lit(1)).alias("cells"))
        parts.append(declared.join(stored, "family", "left")
                     .select("table_name", "family", F.coalesce("cells", F.lit(0)).alias("cells")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_drop_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create and load every declared table, then drop each; report what was dropped."""
    database = fresh_database(spark, "cell-drop")
    names = load_catalog_tables(spark, folder, database)
    counts = {name: spark.table(f"`{database}`.`{name}`").count() for name in names}
    for name in names:
        drop_cell_table(spark, database, name)
    left = {r.tableName for r in spark.sql(f"SHOW TABLES IN `{database}`").collect()}
    return spark.createDataFrame([(n, counts[n], n in left) for n in names],
                                 "table_name string, cells_dropped bigint, still_exists boolean")


# ---- jobs over a folder of input tables -------------------------------------------------


def run_apply_changes(spark: SparkSession, folder: str) -> DataFrame:
    from tessera.session import run_folder

    return apply_job(spark, read_store(spark, folder), read_changes(spark, folder),
                     read_catalog(spark, folder), run_folder(spark, "cells-apply"))


def run_refused_puts(spark, folder):
    return C.refused_puts(read_changes(spark, folder), C.declared_families(read_catalog(spark, folder)))


def run_upsert(spark, folder):
    return C.upsert(read_store(spark, folder), read_changes(spark, folder),
                    C.declared_families(read_catalog(spark, folder)))


def run_delete_cells(spark, folder):
    return C.delete_cells(read_store(spark, folder), read_changes(spark, folder))


def run_delete_rows(spark, folder):
    return C.delete_rows(read_store(spark, folder), read_changes(spark, folder))


def run_describe(spark, folder):
    return C.declared_families(read_catalog(spark, folder))


def run_list_tables(spark, folder):
    return read_catalog(spark, folder).select("table_name").orderBy("table_name")


def run_get(spark, folder):
    return C.get_rows(live_cells(spark, folder), DEFAULT_TABLE, DEFAULT_KEYS) \
        .select("row_key", "family", "qualifier", "value")


def run_get_family(spark, folder):
    return C.get_rows(live_cells(spark, folder), DEFAULT_TABLE, DEFAULT_KEYS, DEFAULT_FAMILY) \
        .select("row_key", "qualifier", "value")


def run_scan(spark, folder):
    return C.scan_rows(live_cells(spark, folder))


def run_scan_family(spark, folder):
    return C.scan_families(live_cells(spark, folder), [DEFAULT_FAMILY])


def run_row_counts(spark, folder):
    return C.row_counts(live_cells(spark, folder))


def run_scan_prefix(spark, folder):
    return C.scan_prefix(live_cells(spark, folder), DEFAULT_TABLE, DEFAULT_PREFIX)


def run_scan_where(spark, folder):
    return C.scan_where(live_cells(spark, folder), DEFAULT_TABLE, *DEFAULT_MATCH)


def run_map_access(spark, folder):
    return C.column_of_every_row(live_cells(spark, folder), DEFAULT_TABLE, DEFAULT_COLUMN)


def run_decode(spark, folder):
    return decoded(live_cells(spark, folder))


# ---- reference SQL (DuckDB) ---------------------------------------------------------------

DECLARED_SQL = """
SELECT DISTINCT table_name, family FROM (SELECT table_name, unnest(families) AS family FROM cell_tables)
WHERE family IS NOT NULL
"""

REFUSED_SQL = f"""
SELECT seq, table_name, row_key, family, qualifier, value FROM cell_changes c
WHERE op = 'put' AND NOT EXISTS (SELECT 1 FROM ({DECLARED_SQL}) d
                                 WHERE d.table_name = c.table_name AND d.family = c.family)
"""

_COUNTED_PUTS = f"""
  SELECT table_name, row_key, family, qualifier, value, seq, 'put' AS op FROM cell_store s
  WHERE EXISTS (SELECT 1 FROM ({DECLARED_SQL}) d WHERE d.table_name = s.table_name AND d.family = s.family)
  UNION ALL
  SELECT table_name, row_key, family, qualifier, value, seq, op FROM cell_changes c
  WHERE op = 'put' AND EXISTS (SELECT 1 FROM ({DECLARED_SQL}) d
                               WHERE d.table_name = c.table_name AND d.family = c.family)
"""

LIVE_SQL = f"""
WITH ev AS ({_COUNTED_PUTS}
  UNION ALL
  SELECT table_name, row_key, family, qualifier, value, seq, op FROM cell_changes WHERE op = 'delete_cell'),
w AS (SELECT *, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier ORDER BY seq DESC) AS rn
      FROM ev),
rd AS (SELECT table_name, row_key, max(seq) AS d FROM cell_changes WHERE op = 'delete_row' GROUP BY ALL)
SELECT w.table_name, w.row_key, w.family, w.qualifier, w.value, w.seq
FROM w LEFT JOIN rd ON w.table_name = rd.table_name AND w.row_key = rd.row_key
WHERE w.rn = 1 AND w.op = 'put' AND (rd.d IS NULL OR w.seq > rd.d)
"""

UPSERT_SQL = f"""
SELECT table_name, row_key, family, qualifier, value, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier ORDER BY seq DESC) AS rn
  FROM ({_COUNTED_PUTS})) WHERE rn = 1
"""

DELETE_CELLS_SQL = """
SELECT * FROM cell_store s WHERE NOT EXISTS (
  SELECT 1 FROM cell_changes c WHERE c.op = 'delete_cell' AND c.table_name = s.table_name
    AND c.row_key = s.row_key AND c.family = s.family AND c.qualifier = s.qualifier AND c.seq > s.seq)
"""

DELETE_ROWS_SQL = """
SELECT * FROM cell_store s WHERE NOT EXISTS (
  SELECT 1 FROM cell_changes c WHERE c.op = 'delete_row' AND c.table_name = s.table_name
    AND c.row_key = s.row_key AND c.seq > s.seq)
"""

LIST_TABLES_SQL = "SELECT table_name FROM cell_tables"

GET_SQL = f"""
SELECT row_key, family, qualifier, value FROM ({LIVE_SQL})
WHERE table_name = 'products' AND row_key IN ('p1'::BLOB, 'p2'::BLOB, 'p3'::BLOB, 'p10'::BLOB, 'p20'::BLOB, 'p100'::BLOB)
"""

GET_FAMILY_SQL = f"SELECT row_key, qualifier, value FROM ({GET_SQL}) WHERE family = 'info'"


def _scan_sql(cells_sql: str) -> str:
    return f"""
SELECT table_name, row_key, map_from_entries(list(struct_pack(k := family || ':' || coalesce(qualifier, ''), v := value))) AS cells,
       CAST(count(*) AS INTEGER) AS cell_count
FROM ({cells_sql}) GROUP BY table_name, row_key
"""


SCAN_SQL = _scan_sql(LIVE_SQL)
SCAN_FAMILY_SQL = _scan_sql(f"SELECT * FROM ({LIVE_SQL}) WHERE family IN ('info')")
ROW_COUNTS_SQL = f"""
SELECT table_name, count(DISTINCT row_key) AS rows, count(*) AS cells FROM ({LIVE_SQL}) GROUP BY table_name
"""

SCAN_PREFIX_SQL = _scan_sql(f"""
SELECT * FROM ({LIVE_SQL}) WHERE table_name = 'products' AND row_key >= 'p1'::BLOB AND row_key < 'p2'::BLOB
""")
SCAN_WHERE_SQL = _scan_sql(f"""
SELECT l.* FROM ({LIVE_SQL}) l WHERE l.table_name = 'products' AND EXISTS (
  SELECT 1 FROM ({LIVE_SQL}) m WHERE m.table_name = l.table_name AND m.row_key = l.row_key
    AND m.family = 'info' AND m.qualifier = 'category' AND m.value = 'Informatique'::BLOB)
""")

DECODE_SQL = f"""
SELECT table_name, try(decode(row_key)) AS row_key, family, qualifier, try(decode(value)) AS value_text,
       CASE WHEN value IS NOT NULL THEN try(decode(value)) IS NOT NULL END AS is_utf8
FROM ({LIVE_SQL})
"""

MAP_ACCESS_SQL = f"""
SELECT row_key, max(CASE WHEN family = 'pricing' AND qualifier = 'discount' THEN value END) AS value
FROM ({LIVE_SQL}) WHERE table_name = 'products' GROUP BY row_key
"""

PUT_SQL = """
WITH r AS (SELECT id, max(name) AS name, CAST(max(age) AS VARCHAR) AS age, CAST(max(salary) AS VARCHAR) AS salary,
                  CAST(max(department_id) AS VARCHAR) AS department FROM employees GROUP BY id),
c AS (SELECT id, 'personal' AS family, 'name' AS qualifier, name AS value FROM r
      UNION ALL SELECT id, 'personal', 'age', age FROM r
      UNION ALL SELECT id, 'professional', 'salary', salary FROM r
      UNION ALL SELECT id, 'professional', 'department', department FROM r)
SELECT encode(CAST(id AS VARCHAR)) AS row_key, family, qualifier, encode(value) AS value FROM c WHERE value IS NOT NULL
"""
