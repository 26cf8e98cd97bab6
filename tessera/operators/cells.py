"""Wide-column tables as ordinary DataFrames: bulk puts, deletes, gets and scans.

Shapes:

* cells   ``table_name, row_key binary, family, qualifier, value binary, seq bigint``; one row
  per live cell.
* changes the same plus ``op`` in ``put``, ``delete_cell``, ``delete_row``; a row delete has
  NULL family, qualifier and value.
* tables  ``table_name, families array<string>``: the families each table declares.

Every change carries a ``seq``; the newest change of a cell decides it.  A cell is live when
its newest counted put is newer than both its newest cell delete and its row's newest row
delete.  Puts to families a table never declared are refused.

Scale notes.  A change batch is small next to the stored cells, and a handful of row keys
can draw a third of all changes.  ``apply_changes`` therefore resolves only the rows a batch
touches: stored cells of untouched rows pass through with a join against the touched keys
(broadcast by Spark's size check when small, shuffled otherwise) and never meet a shuffle
aggregate.  Winners are chosen with a grouped ``max_by``, which is combined map-side, so a
hot cell's many changes are reduced in every task before the exchange.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_KEY = ["table_name", "row_key", "family", "qualifier"]
ROW_KEY = ["table_name", "row_key"]
CELL_COLUMNS = [*CELL_KEY, "value", "seq"]
CHANGE_COLUMNS = ["seq", "table_name", "row_key", "family", "qualifier", "value", "op"]

PUT, DELETE_CELL, DELETE_ROW = "put", "delete_cell", "delete_row"


def declared_families(tables: DataFrame) -> DataFrame:
    """One row per (table_name, family) a table declares; repeats listed once."""
    return (
        tables.select("table_name", F.explode("families").alias("family"))
        .where(F.col("family").isNotNull()).distinct()
    )


def counted(puts: DataFrame, declared: DataFrame) -> DataFrame:
    """Puts whose family is declared for their table (exact, case-sensitive)."""
    return puts.join(declared, ["table_name", "family"], "left_semi")


def refused_puts(changes: DataFrame, declared: DataFrame) -> DataFrame:
    """Puts aimed at a family their table never declared, columns unchanged."""
    puts = changes.where(F.col("op") == PUT)
    return puts.join(declared, ["table_name", "family"], "left_anti").select(
        "seq", "table_name", "row_key", "family", "qualifier", "value")


def _as_events(cells: DataFrame, op: str | Column) -> DataFrame:
    return cells.select(*CELL_KEY, "value", "seq", (F.lit(op) if isinstance(op, str) else op).alias("op"))


def _newest_per_cell(events: DataFrame) -> DataFrame:
    """The newest event of each cell (seq is unique), combined map-side before the shuffle."""
    newest = events.groupBy(*CELL_KEY).agg(
        F.max_by(F.struct("op", "value", "seq"), F.col("seq")).alias("w"))
    return newest.select(*CELL_KEY, "w.op", "w.value", "w.seq")


def _newest_row_deletes(changes: DataFrame) -> DataFrame:
    return (
        changes.where(F.col("op") == DELETE_ROW)
        .groupBy(*ROW_KEY).agg(F.max("seq").alias("row_deleted_seq"))
    )


def resolve(stored: DataFrame, changes: DataFrame, declared: DataFrame) -> DataFrame:
    """Live cells after applying ``changes`` to ``stored``, over every row (no pruning)."""
    events = (
        _as_events(counted(stored.select(*CELL_COLUMNS), declared), PUT)
        .unionByName(_as_events(counted(changes.where(F.col("op") == PUT), declared), PUT))
        .unionByName(_as_events(changes.where(F.col("op") == DELETE_CELL), DELETE_CELL))
    )
    newest = _newest_per_cell(events).where(F.col("op") == PUT)
    row_deletes = _newest_row_deletes(changes)
    live = newest.join(row_deletes, ROW_KEY, "left").where(
        F.col("row_deleted_seq").isNull() | (F.col("seq") > F.col("row_deleted_seq")))
    return live.select(*CELL_COLUMNS)


def apply_changes(stored: DataFrame, changes: DataFrame, declared: DataFrame) -> DataFrame:
    """Live cells after a batch of changes, resolving only the rows the batch touches.

    Equal to ``resolve`` over everything: a row no change names keeps its (declared) cells.
    """
    touched = changes.select(*ROW_KEY).distinct()
    kept = counted(stored.select(*CELL_COLUMNS), declared)
    untouched = kept.join(touched, ROW_KEY, "left_anti")
    affected = kept.join(touched, ROW_KEY, "left_semi")
    return untouched.unionByName(resolve(affected, changes, declared))


def upsert(stored: DataFrame, changes: DataFrame, declared: DataFrame) -> DataFrame:
    """Apply only the puts: per cell, the counted put with the largest seq wins."""
    puts = (
        _as_events(counted(stored.select(*CELL_COLUMNS), declared), PUT)
        .unionByName(_as_events(counted(changes.where(F.col("op") == PUT), declared), PUT))
    )
    return _newest_per_cell(puts).select(*CELL_COLUMNS)


def delete_cells(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply only the single-cell deletes: a stored cell goes when a newer delete names it."""
    deletes = (
        changes.where(F.col("op") == DELETE_CELL)
        .groupBy(*CELL_KEY).agg(F.max("seq").alias("deleted_seq"))
    )
    kept = stored.join(deletes, CELL_KEY, "left").where(
        F.col("deleted_seq").isNull() | (F.col("deleted_seq") < F.col("seq")))
    return kept.select(*CELL_COLUMNS)


def delete_rows(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply only the row deletes: every cell of a row goes when a newer row delete names it."""
    kept = stored.join(_newest_row_deletes(changes), ROW_KEY, "left").where(
        F.col("row_deleted_seq").isNull() | (F.col("row_deleted_seq") < F.col("seq")))
    return kept.select(*CELL_COLUMNS)


def row_cells(rows: DataFrame, columns: dict[str, str | Column], keep: Iterable[str | Column]) -> DataFrame:
    """One row per non-NULL value: the ``keep`` columns, then ``family``, ``qualifier`` and ``value``.

    ``columns`` maps ``family:qualifier`` to a column of ``rows``; all of them need the same type.
    """
    cells = [F.struct(F.lit(name.split(":", 1)[0]).alias("family"), F.lit(name.split(":", 1)[1]).alias("qualifier"),
                      (F.col(value) if isinstance(value, str) else value).alias("value")) for name, value in columns.items()]
    return rows.select(*keep, F.inline(F.array(*cells))).where(F.col("value").isNotNull())


def put_rows(rows: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """The cells (row_key, family, qualifier, value) that writing ordinary rows under ``key`` puts.

    Keys and values are the UTF-8 bytes of a text or of a number's text; NULL puts nothing.  Rows that share a
    key fill one row, and the greatest value of a column wins.  Rows without a key have no place and are left out.
    """
    fields = list(dict.fromkeys(columns.values()))
    merged = rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(
        *[F.max(field).alias(f"_{i}") for i, field in enumerate(fields)])
    as_bytes = {name: F.col(f"_{fields.index(field)}").cast("string").cast("binary") for name, field in columns.items()}
    return row_cells(merged, as_bytes, [F.col("_key").cast("string").cast("binary").alias("row_key")])


# ---- reads --------------------------------------------------------------------------------


def fields_of_rows(cells: DataFrame, fields: dict[str, str]) -> DataFrame:
    """One row per row key of a single table's cells, with the named cells' values as columns.

    ``fields`` maps each new column to its ``family:qualifier``; a missing cell gives NULL.
    """
    def value(name: str) -> Column:
        family, qualifier = name.split(":", 1)
        return F.max(F.when((F.col("family") == family) & (F.col("qualifier") == qualifier), F.col("value")))

    return cells.groupBy("row_key").agg(*[value(name).alias(column) for column, name in fields.items()])


def _binary_list(keys: Iterable[bytes]) -> list[Column]:
    return [F.lit(bytearray(k)) for k in dict.fromkeys(keys)]


def get_rows(cells: DataFrame, table: str, row_keys: Iterable[bytes], family: str | None = None) -> DataFrame:
    """Live cells of the given rows (and family); the key test reaches the Parquet scan."""
    picked = cells.where((F.col("table_name") == table) & F.col("row_key").isin(_binary_list(row_keys)))
    if family is not None:
        picked = picked.where(F.col("family") == family)
    return picked


def get_rows_for(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """Live cells of every (table_name, row_key) listed in ``keys``, for long key lists.

    A semi join: Spark broadcasts the key list when its measured size allows and shuffles
    both sides on the row key otherwise; a key listed twice still gives its cells once.
    """
    return cells.join(keys.select(*ROW_KEY), ROW_KEY, "left_semi")


def scan_rows(cells: DataFrame, matching: Column | None = None) -> DataFrame:
    """One row per (table, row key) with its cells as a ``family:qualifier`` map, in key order.

    The map of a row is that row's output, so its cells meet in one task by design; binary
    keys sort as unsigned bytes (``p10`` before ``p2``).  ``matching``, an aggregate over a row's cells, picks rows.
    """
    name = F.concat(F.col("family"), F.lit(":"), F.coalesce(F.col("qualifier"), F.lit("")))
    entry = F.struct(name.alias("k"), F.col("value").alias("v"))
    rows = cells.groupBy(*ROW_KEY).agg(F.map_from_entries(F.sort_array(F.collect_list(entry))).alias("cells"),
                                       (F.lit(True) if matching is None else matching).alias("_matching"))
    return (
        rows.where("_matching").select(*ROW_KEY, "cells", F.size("cells").cast("int").alias("cell_count"))
        .orderBy("table_name", "row_key")
    )


def row_counts(cells: DataFrame) -> DataFrame:
    """Per table: rows with at least one live cell, and live cells (a scan's row count)."""
    per_row = cells.groupBy(*ROW_KEY).agg(F.count(F.lit(1)).alias("n"))
    return per_row.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows"),
                                             F.sum("n").alias("cells"))


def scan_families(cells: DataFrame, families: Iterable[str]) -> DataFrame:
    """``scan_rows`` over the chosen families only; rows without such a cell do not appear."""
    return scan_rows(cells.where(F.col("family").isin(list(families))))


def prefix_bounds(prefix: bytes) -> tuple[bytes, bytes | None]:
    """The key range ``[low, high)`` holding exactly the keys that start with ``prefix``.

    ``high`` is the prefix with trailing 0xFF bytes dropped and its last byte raised by one;
    None when no key bound exists (an empty or all-0xFF prefix).
    """
    high = bytearray(prefix)
    while high and high[-1] == 0xFF:
        high.pop()
    if not high:
        return bytes(prefix), None
    high[-1] += 1
    return bytes(prefix), bytes(high)


def scan_prefix(cells: DataFrame, table: str, prefix: bytes) -> DataFrame:
    """``scan_rows`` over the rows of ``table`` whose key starts with ``prefix``.

    The prefix is written as a byte range, which Parquet can use to skip row groups; a
    ``startswith`` test on binary keys would not reach the scan.
    """
    low, high = prefix_bounds(prefix)
    cond = (F.col("table_name") == table) & (F.col("row_key") >= F.lit(bytearray(low)))
    if high is not None:
        cond = cond & (F.col("row_key") < F.lit(bytearray(high)))
    return scan_rows(cells.where(cond))


def scan_where(cells: DataFrame, table: str, family: str, qualifier: str, value: bytes,
               keep_missing: bool = False) -> DataFrame:
    """Whole rows (every family) whose live cell at family:qualifier equals ``value`` exactly.

    Rows lacking that cell are left out, unless ``keep_missing``: then only rows holding a
    different value there are left out, as a value filter that lets rows without the column
    through would.  The grouping that builds the rows also decides, so the cells are read once.
    """
    in_table = cells.where(F.col("table_name") == table)
    at_column = F.coalesce((F.col("family") == family) & (F.col("qualifier") == qualifier), F.lit(False))
    equal = F.col("value").eqNullSafe(F.lit(bytearray(value)))
    return scan_rows(in_table, ~F.bool_or(at_column & ~equal) if keep_missing else F.bool_or(at_column & equal))


def column_of_every_row(cells: DataFrame, table: str, column: str) -> DataFrame:
    """Per row of ``table``: the value at ``family:qualifier``, NULL when the row lacks it."""
    family, qualifier = column.split(":", 1)
    at_column = (F.col("family") == family) & (F.col("qualifier") == qualifier)
    return (
        cells.where(F.col("table_name") == table)
        .groupBy("row_key").agg(F.max(F.when(at_column, F.col("value"))).alias("value"))
    )
