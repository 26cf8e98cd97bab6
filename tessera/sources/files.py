"""Text-file sources and sinks: typed CSV with a header, JSON Lines, plain text lines.

CSV options are chosen so a write followed by a read returns the same rows: NULL is written
as a marker of control characters and the empty string as a quoted empty field, quotes inside values are doubled,
values are never trimmed, and records may span lines.  Reads always take a declared schema,
which skips the extra pass over the data that type inference needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\x1aNULL\x1a",
    "lineSep": "\n",
    "mode": "PERMISSIVE",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header to a new folder ``path``."""
    df.write.options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str, multiline: bool = True) -> DataFrame:
    """Read CSV files with a header under a declared schema.

    Records may span lines by default, which keeps quoted line breaks intact but reads each
    file in one task; for large inputs without such values pass ``multiline=False`` so Spark
    splits files across tasks.
    """
    options = dict(CSV_OPTIONS, multiLine=str(multiline).lower())
    return spark.read.options(**options).schema(schema).csv(path)


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read one JSON object per line under a declared schema."""
    return spark.read.schema(schema).json(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, column ``value``."""
    return spark.read.text(path)


def read_text_with_source(spark: SparkSession, path: str) -> DataFrame:
    """One row per line: ``line_id`` (unique within the read), ``source_file``, ``text``."""
    from pyspark.sql import functions as F

    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("source_file"),
                                         F.col("value").alias("text"))
    return lines.select(F.monotonically_increasing_id().alias("line_id"), "source_file", "text")


def write_text_lines(df: DataFrame, path: str) -> None:
    """Write a single string column as lines to a new folder ``path``."""
    df.write.text(path)
