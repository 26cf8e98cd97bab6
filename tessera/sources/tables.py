"""Reading the project's input tables.

Every table is a Parquet dataset named ``<folder>/<name>.parquet``.  Readers select only
the columns a job needs, so column pruning reaches the scan (``ReadSchema`` in the plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``folder``, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to the new folder ``path`` and read it back.

    Steps that reuse a result start from its files, so it is computed once and keeps no lineage.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
