"""Session helpers: building a session for local runs and finding shared work folders.

Jobs that must write (tables, streaming progress, lineage cuts) place their files under the
shared folder the cluster names in ``spark.checkpoint.dir``, or next to the tables in the
session's warehouse where that is unset.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "tessera", master: str = "local[*]", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session for local work: adaptive execution on, UI off, UTC clock."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; if unset, a new one in the warehouse is registered.

    Raises ValueError where that would be a disk of one machine, but executors run on others.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        default = sc._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///")
        on_one_disk = warehouse.startswith("file:") or ("://" not in warehouse and default.startswith("file:"))
        one_machine = sc.master == "local" or sc.master.startswith("local[")
        if on_one_disk and not one_machine:
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        root = f"{warehouse.rstrip('/')}/_work-{uuid.uuid4().hex[:12]}"
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A folder no other run uses, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
