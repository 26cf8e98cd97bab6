"""Mix sources to target weights by weighted fair queueing.

Each source gets a share of the word budget by weight, but never more than ``MAX_EPOCHS`` times
what it has; the excess goes to the others by weight.  Documents of a source queue in shuffled
order, pass after pass.  A document's finish time is the number of words its source has sent up
to and including it, divided by the source's target.  Sending documents by finish time and stopping when the
budget is used gives each source its share at every point of the mix.

No queue is ever sorted in one task: shuffled positions fall into about sqrt(n) buckets, words are
summed by bucket, and only documents inside a bucket are ordered.

Null texts have size 0 and are never repeated; a null source is a source of its own, last in order.
Repeated rows are documents of their own.  The order depends only on the rows, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.storage import free_name, stored
from tessera.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from one row per source.

    Raising a common level, a source stops growing once it reaches ``max_epochs`` times its size.
    With sources ordered by the level at which they stop, the final level is the first that its own source does not
    reach; all those before it are full.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    everyone = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_stop = Window.orderBy("stop", F.col("source").isNull(), "source")
    before = by_stop.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_stop.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (
        sizes.withColumn("weight", weight.cast("double"))
        .withColumn("stop", max_epochs * F.col("source_size") / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everyone)
                              - F.coalesce(F.sum(max_epochs * F.col("source_size")).over(before), F.lit(0)))
                    / F.sum("weight").over(onward))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("stop"), F.col("level"))).over(everyone))
        .select("source", "source_size",
                F.least(max_epochs * F.col("source_size").cast("double"), F.col("weight") * F.col("level")).alias("target"))
    )


def _running(rows: DataFrame, keys: list[str], bucket: str, order: list[str], size: str) -> DataFrame:
    """Add ``sent``: the sum of ``size`` up to each row, in order of ``bucket`` and ``order`` within ``keys``."""
    sums = rows.groupBy(*keys, bucket).agg(F.sum(size).alias("bucket_size"))
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*keys, bucket, F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)).alias("sent_before"))
    inside = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumn("sent", F.sum(size).over(inside)).join(sums, [*keys, bucket])
            .withColumn("sent", F.col("sent") + F.col("sent_before")).drop("sent_before"))


def _bucket(row_key: str, buckets: int) -> Column:
    return F.pmod(F.shiftrightunsigned(row_key, 20), F.lit(buckets))


def _source_key() -> Column:
    return F.xxhash64(F.col("source").isNull(), "source")


def _times(sent: str, max_epochs: int) -> Column:
    """When a source has sent ``sent`` words in each pass over its documents; null if it has no words."""
    return F.transform(F.sequence(F.lit(0), F.lit(max_epochs - 1)),
                       lambda k: F.try_divide(k * F.col("source_size") + F.col(sent), F.col("target")))


def _queue(spark: SparkSession, docs: DataFrame, weights: tuple[int, ...], max_epochs: int,
           seed: int) -> tuple[DataFrame, int, float]:
    """The queued documents with the words ``sent`` up to each, the number of buckets, and the time at which the mix ends."""
    sized = stored(spark, docs.select(
        "doc_id", "source", word_count("text").alias("size"), F.xxhash64("doc_id", "text", F.lit(seed)).alias("row_key")),
        "mix-sizes")
    n = sized.count()
    buckets = max(1, int(n ** 0.5))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(spark, source_targets(sizes, weights, max_epochs).withColumn("source_key", _source_key()), "mix-targets")
    queued = sized.withColumn("source_key", _source_key()).withColumn("bucket", _bucket("row_key", buckets))
    queued = stored(spark, _running(queued, ["source_key"], "bucket", ["row_key", "size"], "size")
                    .join(targets.drop("source"), "source_key"), "mix-queue")
    copies = (queued.where("size > 0").select("row_key", "size", F.explode(_times("sent", max_epochs)).alias("finish"))
              .where(F.col("finish") < 2)
              .withColumn("slot", F.floor(F.col("finish") * buckets)))
    slots = copies.groupBy("slot").agg(F.sum("size").alias("slot_size"))
    slots = slots.withColumn("upto", F.sum("slot_size").over(Window.orderBy("slot")))
    budget = targets.agg(F.sum("source_size")).first()[0] or 0
    edge = slots.where(F.col("upto") > budget).orderBy("slot").first()
    last = 2.0
    if edge is not None:
        room = budget - (edge["upto"] - edge["slot_size"])
        inside = Window.orderBy("finish", "row_key")
        last = (copies.where(F.col("slot") == edge["slot"]).withColumn("upto", F.sum("size").over(inside))
                .where(F.col("upto") <= room).agg(F.max("finish")).first()[0])
        last = edge["slot"] / buckets if last is None else last
    return queued, buckets, last


def _taken(last: float, max_epochs: int) -> Column:
    """The finish times of a document's copies in the mix; documents without words come once."""
    return F.when(F.col("size") > 0, F.filter(_times("sent", max_epochs), lambda t: t <= F.lit(last))).otherwise(F.array(F.lit(0.0)))


def schedule(spark: SparkSession, docs: DataFrame, weights: tuple[int, ...] = WEIGHTS,
             max_epochs: int = MAX_EPOCHS, seed: int = 7) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, ``row_key`` and ``finish_times`` of its copies.

    ``finish_times`` holds one entry for each time the mix takes the document.  ``row_key`` hashes
    both doc_id and text.
    """
    queued, _, last = _queue(spark, docs, weights, max_epochs, seed)
    return queued.select("doc_id", "row_key", "size", "source_size", "target", _taken(last, max_epochs).alias("finish_times"))


def mix(spark: SparkSession, docs: DataFrame, weights: tuple[int, ...] = WEIGHTS,
        max_epochs: int = MAX_EPOCHS, seed: int = 7) -> DataFrame:
    """The mixed corpus: rows of ``docs``, as often as the mix takes them, in order of finish time.

    Texts are shuffled once.  The words sent before a document's bucket tell in which slot of time each of its copies
    belongs.  Texts and schedule are sent to their slots, meet there, and are sorted by finish time within the slot.
    Rows equal in doc_id and text are taken equally often.
    """
    queued, buckets, last = _queue(spark, docs, weights, max_epochs, seed)
    starts = queued.groupBy("source_key", "bucket").agg(
        F.min(F.col("sent") - F.col("size")).alias("before"), F.first("source_size").alias("source_size"), F.first("target").alias("target"))
    slots = F.transform(_times("before", max_epochs), lambda t, k: F.struct(k.alias("copy"), t.alias("start")))
    slots = F.filter(slots, lambda s: (s["copy"] == 0) | (s["start"] <= last))
    starts = stored(spark, starts.select("source_key", "bucket", slots.alias("slots")), "mix-slots")

    def placed(rows: DataFrame) -> DataFrame:
        """One row per copy and slot."""
        return (rows.join(starts, ["source_key", "bucket"]).select(*rows.columns, F.inline("slots"))
                .withColumn("slot", F.floor(F.coalesce("start", F.lit(0.0)) * buckets)).drop("source_key", "bucket", "start"))

    plan = (queued.groupBy("source_key", "bucket", "row_key").agg(F.min(_taken(last, max_epochs)).alias("finish_times")))
    plan = placed(plan).withColumn("finish", F.get("finish_times", "copy")).drop("finish_times").where("finish is not null")
    texts = docs.select(F.struct(*docs.columns).alias("doc"), _source_key().alias("source_key"),
                        F.xxhash64("doc_id", "text", F.lit(seed)).alias("row_key")).withColumn("bucket", _bucket("row_key", buckets))
    together = placed(texts).unionByName(plan, allowMissingColumns=True).repartitionByRange("slot")
    finish = F.max("finish").over(Window.partitionBy("slot", "copy", "row_key"))
    return (together.withColumn("finish", finish).where("doc is not null and finish is not null")
            .sortWithinPartitions("slot", "finish", "row_key").select("doc.*"))


def run_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document of ``documents``."""
    plan = schedule(spark, read_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.col("size") * F.size("finish_times")).alias("taken"))
