"""A Merkle manifest: one root hash for a dataset, and for each document the proof that it belongs to it.

Documents are the leaves of their source's tree, in order of doc_id.  Every ``FANOUT`` neighbours hash
to their parent until one node is left, and the sources' last nodes form the top tree the same way.
A proof lists a leaf's siblings level by level, so one document can be checked without any other.

A leaf's row also stands for each node that starts with it.  Nodes of one level are a fixed
number of rows apart, so lag and lead windows fetch the siblings, masked by the node's slot and the length of its run, and the
rows that hold first children hash the parents.  Trees are cut into chunks of ``FANOUT ** LEVELS`` leaves that are hashed on
their own; their tops are the leaves of the next tier.  No source is ever sorted or hashed in one task.

A null field is hashed as ``-``, an empty one as ``0:``.  A null source is a source of its own, before all others; a null
doc_id comes first in its source.  Repeated rows are leaves of their own.  Texts of any length are hashed whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.sources.tables import read_table

FANOUT = 3
#: Levels hashed in one chunk: 729 leaves.
LEVELS = 6
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the concatenated parts."""
    return F.sha2(F.concat(*parts) if len(parts) > 1 else parts[0], 256)


def leaf_digest(*fields: Column) -> Column:
    """The hash of a row: each field as its UTF-8 length, ``:`` and its text, ``-`` where it is null."""
    texts = [f.cast("string") for f in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _quotient(number: Column, by: int) -> Column:
    return F.floor(number / by).cast("long")


def placed(spark: SparkSession, leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add ``pos``, each leaf's place in its ``tree`` by ``order``, and ``size``, the tree's number of leaves.

    Rows are sorted once over all tasks; places follow from the number of rows in earlier tasks.
    """
    rows = leaves.orderBy("tree", *order).withColumn("part", F.spark_partition_id())
    rows = stored(spark, rows.withColumn("row", F.monotonically_increasing_id()), "manifest-leaves")
    parts = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("tree", "part", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                         F.sum("n").over(tree).alias("size"))
    return (rows.join(parts, ["tree", "part"]).withColumn("pos", F.col("row") - F.col("first") + F.col("before"))
            .drop("part", "row", "first", "before"))


def climb(nodes: DataFrame, fanout: int = FANOUT, levels: int = LEVELS) -> DataFrame:
    """Hash ``levels`` levels of each chunk of ``nodes`` (tree, pos, size, node, ...).

    Adds ``chunk``; ``path``, the hashes before and after each row's ancestor at every level; and ``top``, the chunk's
    last hash, on its first row only.
    """
    nodes = nodes.withColumn("chunk", _quotient(F.col("pos"), fanout ** levels)).withColumn("top", F.col("node"))
    rows = Window.partitionBy("tree", "chunk").orderBy("pos")
    sides = []
    for level in range(levels):
        step = fanout ** level
        place, width = _quotient(F.col("pos"), step), _quotient(F.col("size") + (step - 1), step)
        slot = place % fanout
        run = F.least(F.lit(fanout), width - place + slot)
        before = [F.when(slot >= d, F.lag("top", d * step).over(rows)) for d in range(fanout - 1, 0, -1)]
        after = [F.when(slot + d < run, F.lead("top", d * step).over(rows)) for d in range(1, fanout)]
        side = f"side_{level}"
        sides.append(side)
        nodes = nodes.withColumn(side, F.when(F.col("top").isNotNull() & (width > 1), F.struct(
            F.concat_ws("", *before).alias("before"), F.concat_ws("", *after).alias("after"))))
        nodes = nodes.withColumn("top", F.when(width == 1, F.col("top")).when(
            (slot == 0) & F.col("top").isNotNull(), digest(F.col("top"), F.col(f"{side}.after"))))
    # a row's ancestor starts at the last row that is a node of its level
    last = [F.last(s, ignorenulls=True).over(rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)) for s in sides]
    return nodes.withColumn("path", F.filter(F.array(*last), lambda s: s.isNotNull())).drop(*sides)


def grow(spark: SparkSession, leaves: DataFrame, order: list[str], fanout: int = FANOUT,
         levels: int = LEVELS) -> tuple[list[DataFrame], DataFrame]:
    """The tiers of all trees over ``leaves`` (tree, node, ...), and one row per tree with its ``root``."""
    nodes = placed(spark, leaves, order)
    largest = nodes.agg(F.max("size")).first()[0] or 0
    tiers = []
    while True:
        tier = climb(nodes, fanout, levels)
        tiers.append(tier.drop("top"))
        tops = tier.where(F.col("pos") % fanout ** levels == 0).select(
            "tree", F.col("chunk").alias("pos"), _quotient(F.col("size") + (fanout ** levels - 1), fanout ** levels).alias("size"),
            F.col("top").alias("node"))
        nodes = stored(spark, tops, "manifest-tops")
        if largest <= fanout ** levels:
            return tiers, nodes.select("tree", F.col("node").alias("root"))
        largest = -(-largest // fanout ** levels)


def descend(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with their whole ``path``; ``above`` has each tree's own path and further columns to hand down."""
    above = above.withColumn("pos", F.lit(0).cast("long"))
    for tier in reversed(tiers):
        upper = above.drop("node").withColumnsRenamed({"path": "upper", "pos": "chunk"})
        above = (tier.join(upper, ["tree", "chunk"]).withColumn("path", F.concat("path", "upper"))
                 .drop("upper", "chunk", "size"))
    return above.drop("pos")


def prove(spark: SparkSession, leaves: DataFrame, order: list[str], fanout: int = FANOUT) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to ``leaves`` (source, leaf and the columns of ``order``).

    ``path`` holds for each level, from the leaf to the root, the hashes ``before`` and ``after`` its node.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("-"))
    tiers, subroots = grow(spark, leaves.withColumn("tree", tree).withColumnRenamed("leaf", "node"), [*order, "node"], fanout)
    tops = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("of"), F.col("root").alias("node"))
    top_tiers, root = grow(spark, tops, ["of"], fanout)
    none = F.array().cast("array<struct<before:string,after:string>>")
    above = descend(top_tiers, root.withColumn("path", none)).select(
        F.col("of").alias("tree"), F.col("node").alias("subroot"), "root", "path")
    return descend(tiers, above).drop("tree").withColumnRenamed("node", "leaf")


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda node, side: digest(side["before"], node, side["after"]))


def proof_digest(path: Column) -> Column:
    """One hash for all siblings on a path."""
    return digest(F.array_join(F.transform(path, lambda side: F.concat(side["before"], side["after"])), ""))


def audit(spark: SparkSession, docs: DataFrame, received: Column, changed: Column) -> DataFrame:
    """Build the manifest of ``docs`` and check received copies of its texts against it.

    ``received`` is the text that arrived where ``changed`` holds.  Returns doc_id, leaf, subroot, root, proof_sha256,
    folded_root (what the received document leads to) and verified (whether that is the root).
    """
    fields = {name: F.col(name) for name in FIELDS}
    leaves = docs.select("doc_id", "source", leaf_digest(*fields.values()).alias("leaf"),
                         F.when(changed, leaf_digest(*(fields | {"text": received}).values())).alias("claim"))
    proven = prove(spark, stored(spark, leaves, "manifest-digests"), ["doc_id"])
    proven = proven.withColumn("folded_root", fold(F.coalesce("claim", "leaf"), F.col("path")))
    return proven.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def run_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of ``documents``, checked against copies of which about half have lost their line breaks."""
    lost = F.coalesce(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 2 == 0, F.lit(False))
    return audit(spark, read_table(spark, folder, "documents"), F.replace(F.col("text"), F.lit("\n"), F.lit("")), lost)
