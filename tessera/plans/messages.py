"""A message inbox as a wide-column table keyed so that key order is recipient, then time.

Row key: recipient id, send time in microseconds and message id, each as 20 zero-padded
digits joined by ``_``; two messages sent at the same instant keep separate rows.  Duplicate
deliveries are dropped by message id with a grouped aggregate (combined map-side).  The
per-user newest-N read uses a row-number filter that Spark turns into a per-partition group
limit before the shuffle, so a busy user's inbox is cut to N rows in every task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.timefmt import utc_text
from tessera.operators.cells import row_cells
from tessera.sources.tables import read_table
from tessera.sources.versions import exists

MESSAGE_COLUMNS = ["message_id", "sender_id", "sender_name", "recipient_id", "recipient_name", "body",
                   "sent_at"]
LATEST_N = 10


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "message_log", MESSAGE_COLUMNS)


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message id (duplicate deliveries are identical copies)."""
    return messages.dropDuplicates(["message_id"])


def _pad(n) -> F.Column:
    return F.lpad(n.cast("string"), 20, "0")


def message_key(user_id, sent_at, message_id) -> F.Column:
    """``<user>_<send time in microseconds>_<message id>``, each 20 zero-padded digits."""
    return F.concat_ws("_", _pad(user_id), _pad(F.unix_micros(sent_at)), _pad(message_id))


def message_cells(messages: DataFrame, key_user: str = "recipient_id", known: DataFrame | None = None,
                  keep: Iterable[Column] = ()) -> DataFrame:
    """The cells of each distinct message; a NULL body or name writes no cell.

    Row keys start with the recipient's id (an inbox reads as one key range); pass
    ``key_user="sender_id"`` to key by sender instead (an outbox).  Messages whose ``row_key`` is in
    ``known`` are left out.  ``keep`` has columns of the message that each of its cells repeats.
    """
    columns = {
        "sender:id": F.col("sender_id").cast("string"),
        "sender:name": F.col("sender_name"),
        "recipient:id": F.col("recipient_id").cast("string"),
        "recipient:name": F.col("recipient_name"),
        "content:text": F.col("body"),
        "content:timestamp": utc_text(F.col("sent_at"), millis=True),
    }
    key = message_key(F.col(key_user), F.col("sent_at"), F.col("message_id"))
    rows = distinct_messages(messages).withColumn("row_key", key)
    if known is not None:
        rows = rows.join(known, "row_key", "left_anti")
    return row_cells(rows, columns, ["row_key", *keep])


def latest_received(messages: DataFrame, n: int = LATEST_N, user_id: int | None = None) -> DataFrame:
    """Each recipient's n newest distinct messages, rank 1 the newest (one user if given).

    The user filter reaches the Parquet scan.  Copies of a message share a rank, so each task cuts the inboxes
    before any body is shuffled, and only what is left is freed of copies.
    """
    if user_id is not None:
        messages = messages.where(F.col("recipient_id") == user_id)
    order = Window.partitionBy("recipient_id").orderBy(F.col("sent_at").desc(), F.col("message_id").desc())
    ranked = messages.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= n)
    return ranked.dropDuplicates(["recipient_id", "rank"]).select(
        F.col("recipient_id").alias("user_id"), "rank", "message_id", "sender_id", "sender_name", "body", "sent_at")


def received_counts(messages: DataFrame) -> DataFrame:
    """Distinct messages received by every user seen as sender or recipient (0 if none)."""
    users = messages.select(F.col("sender_id").alias("user_id")) \
        .union(messages.select(F.col("recipient_id").alias("user_id"))).distinct()
    counts = distinct_messages(messages).groupBy(F.col("recipient_id").alias("user_id")) \
        .agg(F.count(F.lit(1)).alias("messages"))
    return users.join(counts, "user_id", "left").select(
        "user_id", F.coalesce(F.col("messages"), F.lit(0)).alias("messages"))


def run_append_job(spark: SparkSession, messages: DataFrame, table_path: str) -> DataFrame:
    """Append a batch's cells to the messages cell table at ``table_path`` and read it back.

    Rows already stored (same key, family and qualifier) are not written again, so appending
    the same batch twice leaves the table unchanged.
    """
    key = ["row_key", "family", "qualifier"]
    new = message_cells(messages)
    if exists(spark, table_path):
        stored = spark.read.parquet(table_path).select(*key)
        # The stored table is only scanned (three key columns), never shuffled: first the cells
        # of this batch that are already there, a small set, then the batch minus those.
        already = stored.join(new.select(*key).distinct(), key, "left_semi")
        new = new.join(already, key, "left_anti")
    new.write.mode("append").parquet(table_path)
    return spark.read.parquet(table_path)


# ---- jobs over a folder of input tables -------------------------------------------------


def run_append(spark, folder):
    from tessera.session import run_folder

    return run_append_job(spark, read_messages(spark, folder), f"{run_folder(spark, 'messages')}/cells")


def run_latest(spark, folder):
    return latest_received(read_messages(spark, folder))


def run_counts(spark, folder):
    return received_counts(read_messages(spark, folder))


# ---- reference SQL (DuckDB) ---------------------------------------------------------------

_DISTINCT = "SELECT DISTINCT ON (message_id) * FROM message_log"
_KEY = ("lpad(CAST(recipient_id AS VARCHAR), 20, '0') || '_' || lpad(CAST(epoch_us(sent_at) AS VARCHAR), 20, '0')"
        " || '_' || lpad(CAST(message_id AS VARCHAR), 20, '0')")

APPEND_SQL = f"""
WITH m AS ({_DISTINCT}), c AS (
  SELECT {_KEY} AS row_key, 'sender' AS family, 'id' AS qualifier, CAST(sender_id AS VARCHAR) AS value FROM m
  UNION ALL SELECT {_KEY}, 'sender', 'name', sender_name FROM m
  UNION ALL SELECT {_KEY}, 'recipient', 'id', CAST(recipient_id AS VARCHAR) FROM m
  UNION ALL SELECT {_KEY}, 'recipient', 'name', recipient_name FROM m
  UNION ALL SELECT {_KEY}, 'content', 'text', body FROM m
  UNION ALL SELECT {_KEY}, 'content', 'timestamp', strftime(sent_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g') FROM m)
SELECT * FROM c WHERE value IS NOT NULL
"""

LATEST_SQL = f"""
SELECT recipient_id AS user_id, CAST(rank AS INTEGER) AS rank, message_id, sender_id, sender_name, body, sent_at
FROM (SELECT *, row_number() OVER (PARTITION BY recipient_id ORDER BY sent_at DESC, message_id DESC) AS rank
      FROM ({_DISTINCT}))
WHERE rank <= 10
"""

COUNTS_SQL = f"""
WITH u AS (SELECT sender_id AS user_id FROM message_log UNION SELECT recipient_id FROM message_log),
c AS (SELECT recipient_id AS user_id, count(DISTINCT message_id) AS n FROM message_log GROUP BY ALL)
SELECT u.user_id, coalesce(c.n, 0) AS messages FROM u LEFT JOIN c USING (user_id)
"""
