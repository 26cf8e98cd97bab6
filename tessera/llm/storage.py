"""Tables a job keeps between its steps, in the folder all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import run_folder


def stored(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder of this run and read it back.

    Later steps start from the files, so a lost executor costs only the step it was busy with.
    """
    path = run_folder(spark, job)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not use yet."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base
