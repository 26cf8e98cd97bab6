"""Who writes to whom: each user's conversations, and the influence of users in the message network.

Messages are distinct by ``message_id``; a repeated delivery counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.timefmt import MICROS_PER_SECOND, utc_day
from tessera.operators.medians import middle_sums
from tessera.operators.timelines import with_neighbour
from tessera.plans.messages import read_messages
from tessera.session import run_folder
from tessera.sources.tables import write_table

DAMPING = 0.85
RELATIVE_ERROR = 0.001

PAIR = ["user_id", "contact_id"]


def conversations(messages: DataFrame) -> DataFrame:
    """One row per user and contact between whom a message passed, seen from the user's side.

    Messages of a pair are counted by day before they meet.  Which received messages still await a reply
    depends on the user's newest message to the contact: later days count as a whole, and only
    messages of that one day are looked at singly.  So a busy pair is never gathered in one task.
    """
    single = messages.select(F.col("recipient_id").alias("user_id"), F.col("sender_id").alias("contact_id"), "message_id",
                             "sent_at").distinct().withColumn("day", utc_day(F.col("sent_at")))
    received = single.groupBy(*PAIR, "day").agg(F.count("*").alias("n"))
    newest = messages.groupBy("sender_id", "recipient_id").agg(F.max(F.struct("sent_at", "message_id", "body")).alias("newest"))
    place = F.struct("newest.sent_at", "newest.message_id")
    none = F.lit(0).cast("bigint")
    sides = (
        received.select(*PAIR, none.alias("sent"), F.col("n").alias("received"), F.lit(None).alias("newest"), F.lit(None).alias("reply"))
        .unionByName(received.select(F.col("contact_id").alias("user_id"), F.col("user_id").alias("contact_id"),
                                     F.col("n").alias("sent"), none.alias("received"), F.lit(None).alias("newest"),
                                     F.lit(None).alias("reply")))
        .unionByName(newest.select(F.col("sender_id").alias("user_id"), F.col("recipient_id").alias("contact_id"),
                                   none.alias("sent"), none.alias("received"), "newest", place.alias("reply")))
        .unionByName(newest.select(F.col("recipient_id").alias("user_id"), F.col("sender_id").alias("contact_id"),
                                   none.alias("sent"), none.alias("received"), "newest", F.lit(None).alias("reply")))
        .groupBy(*PAIR).agg(F.sum("sent").alias("sent"), F.sum("received").alias("received"),
                            F.max("newest").alias("newest"), F.max("reply").alias("reply")))
    replies = sides.select(*PAIR, "reply", utc_day(F.col("reply.sent_at")).alias("reply_day"))
    later = (received.join(replies, PAIR).where(F.col("reply").isNull() | (F.col("day") > F.col("reply_day")))
             .select(*PAIR, "n"))
    same_day = (single.join(replies.withColumnRenamed("reply_day", "day"), [*PAIR, "day"])
                .where(F.struct("sent_at", "message_id") > F.col("reply")).select(*PAIR, F.lit(1).alias("n")))
    waiting = later.unionByName(same_day).groupBy(*PAIR).agg(F.sum("n").alias("n"))
    return sides.join(waiting, PAIR, "left").select(
        *PAIR, "sent", "received", F.col("newest.message_id").alias("last_message_id"),
        F.col("newest.sent_at").alias("last_sent_at"), F.col("newest.body").alias("last_body"),
        F.coalesce("n", none).alias("awaiting_reply"))


def influence(messages: DataFrame, work_folder: str, damping: float = DAMPING, error: float = RELATIVE_ERROR) -> DataFrame:
    """``user_id`` and ``score``: users score high when influential users write to them.

    A user passes ``damping`` of their score on, in equal parts to everyone they wrote to; the scores of
    users who wrote to nobody are shared out among all.  The scores sum to 1.

    Each pass writes the new scores to ``work_folder``, so no lineage builds up.  Passes stop on a proven bound: if no
    score moved by more than a share c in pass k, every score is within c * (k + 1 / (1 - damping)) of the
    solution, relative to it.
    """
    links = write_table(messages.where("sender_id <> recipient_id").select("sender_id", "recipient_id").distinct(),
                        f"{work_folder}/links")
    ids = messages.select(F.explode(F.array("sender_id", "recipient_id")).alias("user_id"), F.lit(0).alias("links")).distinct()
    users = write_table(ids.unionByName(links.select(F.col("sender_id").alias("user_id"), F.lit(1).alias("links")))
                        .groupBy("user_id").agg(F.sum("links").alias("links")), f"{work_folder}/users")
    n, idle = users.agg(F.count("*"), F.count_if(F.col("links") == 0)).first()
    scores = users.withColumn("score", F.lit(1.0 / max(n, 1)))
    idle, step, change = idle / max(n, 1), 0, float("inf") if n else 0.0
    while change * (step + 1 / (1 - damping)) > error:
        passed = (links.join(scores.where("links > 0"), F.col("sender_id") == F.col("user_id"))
                  .select(F.col("recipient_id").alias("user_id"), (F.col("score") / F.col("links")).alias("gain")))
        after = (scores.select("user_id", "links", F.col("score").alias("before"), F.lit(0.0).alias("gain"))
                 .unionByName(passed, allowMissingColumns=True)
                 .groupBy("user_id").agg(F.max("links").alias("links"), F.max("before").alias("before"), F.sum("gain").alias("gain"))
                 .withColumn("score", (1 - damping) / n + damping * (F.col("gain") + idle / n)))
        scores = write_table(after.select("user_id", "links", "before", "score"), f"{work_folder}/scores-{step}")
        change, idle = scores.agg(F.max(F.abs(F.col("score") - F.col("before")) / F.col("before")),
                                  F.sum(F.when(F.col("links") == 0, F.col("score")).otherwise(0.0))).first()
        step += 1
    return scores.select("user_id", "score")


def reply_times(messages: DataFrame, work_folder: str) -> DataFrame:
    """Per user who was written to: replies, their median time in seconds, and contacts who still wait.

    The messages between two users form turns, each of one sender.  A turn's first message starts a wait, and the
    first message of the next turn is the reply that ends it.  Messages to oneself don't count.
    """
    pair, order = ["low", "high"], ["sent_at", "message_id"]
    single = write_table(
        messages.where("sender_id <> recipient_id").select(
            "message_id", "sender_id", "recipient_id", "sent_at", F.least("sender_id", "recipient_id").alias("low"),
            F.greatest("sender_id", "recipient_id").alias("high"), utc_day(F.col("sent_at")).alias("day")).distinct(),
        f"{work_folder}/messages")
    before = with_neighbour(single, pair, "day", order, F.struct("sender_id"), "before")
    turns = write_table(before.where("before is null or before.sender_id <> sender_id").drop("before"), f"{work_folder}/turns")
    waits = write_table(
        with_neighbour(turns, pair, "day", order, F.struct("sent_at"), "reply", following=True)
        .select(F.col("recipient_id").alias("user_id"), (F.unix_micros("reply.sent_at") - F.unix_micros("sent_at")).alias("micros")),
        f"{work_folder}/waits")
    totals = waits.groupBy("user_id").agg(F.count("micros").alias("replies"), F.count_if(F.col("micros").isNull()).alias("waiting"))
    return totals.join(middle_sums(waits, ["user_id"], "micros", "twice"), "user_id", "left").select(
        "user_id", "replies", (F.col("twice") / (2 * MICROS_PER_SECOND)).alias("median_reply_seconds"), "waiting")


# ---- jobs over a folder of input tables -------------------------------------------------


def run_conversations(spark: SparkSession, folder: str) -> DataFrame:
    return conversations(read_messages(spark, folder))


def run_influence(spark: SparkSession, folder: str) -> DataFrame:
    return influence(read_messages(spark, folder), run_folder(spark, "influence"))


def run_reply_times(spark: SparkSession, folder: str) -> DataFrame:
    return reply_times(read_messages(spark, folder), run_folder(spark, "reply-times"))


# ---- reference SQL (DuckDB) ---------------------------------------------------------------

REPLY_TIMES_SQL = """
WITH m AS (SELECT DISTINCT message_id, sender_id, recipient_id, sent_at, least(sender_id, recipient_id) AS a,
                  greatest(sender_id, recipient_id) AS b FROM message_log WHERE sender_id <> recipient_id),
t AS (SELECT * FROM m QUALIFY sender_id IS DISTINCT FROM lag(sender_id) OVER (PARTITION BY a, b ORDER BY sent_at, message_id)),
w AS (SELECT recipient_id AS user_id,
             epoch_us(lead(sent_at) OVER (PARTITION BY a, b ORDER BY sent_at, message_id)) - epoch_us(sent_at) AS us FROM t)
SELECT user_id, count(us) AS replies, median(us) / 1000000 AS median_reply_seconds, count(*) - count(us) AS waiting
FROM w GROUP BY user_id
"""
