"""Links between documents whose sets of word n-grams have a Jaccard similarity of ``THRESHOLD`` or more.

Documents with equal sets form one class and are compared once.  Classes that share a band of
MinHash values meet in a bucket.  A pair is looked at in the first band it shares.  Its MinHash values are compared a few
at a time, and it is dropped once the posterior probability of reaching the threshold falls below ``TOLERANCE``.  Only for
the rest texts are read again, and the similarity is computed from the full sets.

A large bucket is cut into blocks, and one class represents it in all of them.  Classes are compared
inside their block and with the representative, which joins nearly all of a group of near copies in work linear in its
size.  Then only classes that are still apart are compared across blocks, so no connection is lost.  Together with them,
each pair of classes inside a group found so far that has a large bucket is compared, so that all its links are counted.

MinHash is a method of chance: two texts right at the threshold share no band, or are dropped early, about 3 times in a million.

Texts of fewer than five words have one n-gram of all their words.  Null texts and texts without
a word are like no other.  Texts of any length are compared as wholes.  Repeated rows are copies of each other.  A null doc_id
sorts first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.arrowtext import as_text, mix64, slices, words
from tessera.llm.components import connected
from tessera.llm.quality import binomial_at_most
from tessera.llm.storage import free_name, stored
from tessera.sources.tables import read_table

WORDS = 5
THRESHOLD = 0.8
TOLERANCE = 1e-9
BANDS = 32
ROWS = 5
#: MinHash values compared before the next decision.
STEP = 32
#: Classes in a block of a large bucket.
BLOCK = 128
#: Classes in a block when blocks are compared with each other: larger, as each is copied once per block it meets.
PAIR_BLOCK = 512
#: N-grams in such a block when links are counted, so that long texts fit in memory.
BLOCK_GRAMS = 1 << 20
#: Stands for the band where pairs are compared whether or not they share one.
ANY_BAND = -1
#: Pairs looked at together.
PAIRS = 1 << 16
#: Candidates whose ids are sent to every executor (about 50 MB); with more, the texts are shuffled to them.
BROADCAST = 1_000_000
#: Bytes kept of each n-gram's hash.
KEPT = 5

_random = np.random.default_rng(20)
MULTIPLY = _random.integers(0, 1 << 32, (BANDS * ROWS, 1), dtype=np.uint32) | np.uint32(1)
ADD = _random.integers(0, 1 << 32, (BANDS * ROWS, 1), dtype=np.uint32)


def ngrams(texts: pa.Array, size: int = WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's word n-grams."""
    for part in slices(texts):
        rows, codes, distinct = words(part)
        hashes = pd.util.hash_array(np.array(distinct.to_pylist(), object), categorize=False)[codes]
        ends = np.searchsorted(rows, np.arange(len(part)), side="right").tolist()
        joined = hashes
        for step in range(1, size):
            joined = mix64(joined[:-1]) + hashes[step:]
        start = 0
        for end in ends:
            if end - start >= size:
                yield np.unique(joined[start:end - size + 1])
            elif end > start:
                short = hashes[start:start + 1]
                for h in hashes[start + 1:end]:
                    short = mix64(short) + h
                yield short + np.uint64(end - start)
            else:
                yield np.zeros(0, np.uint64)
            start = end


def minhashes(grams: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function, folded to 16 bits."""
    low = (grams ^ (grams >> np.uint64(32))).astype(np.uint32)
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 256):
        np.minimum(least, (low[at:at + 256] * MULTIPLY + ADD).min(axis=1), out=least)
    return (least ^ (least >> np.uint32(16))).astype("<u2")


def _total(grams: np.ndarray) -> int:
    return int(mix64(grams).sum(dtype=np.uint64).astype(np.int64))


def _sketch(column: pa.Array) -> pa.Array:
    n, first, second, sketch = [], [], [], []
    for grams in ngrams(as_text(column)):
        n.append(len(grams))
        first.append(_total(grams))
        second.append(int(mix64(grams ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64).astype(np.int64)))
        sketch.append(minhashes(grams).tobytes())
    return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64()),
                                       pa.array(sketch, pa.binary())], ["n", "set_a", "set_b", "sketch"])


def _grams(column: pa.Array) -> pa.Array:
    found = list(ngrams(as_text(column)))
    return pa.StructArray.from_arrays([
        pa.array([_total(g) for g in found], pa.int64()),
        pa.array([g.view(np.uint8).reshape(-1, 8)[:, :KEPT].tobytes() for g in found], pa.binary())], ["set_a", "grams"])


@cache
def least_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> list[tuple[int, int]]:
    """After how many hash values a pair needs how many equal ones to stay in the race."""
    out = []
    for seen in range(STEP, BANDS * ROWS + 1, STEP):
        # chance that the similarity reaches the threshold, all similarities being equally likely before
        out.append((seen, next(m for m in range(seen + 1) if binomial_at_most(m, seen + 1, threshold) >= tolerance)))
    return out


def promising(sketches: np.ndarray, across: np.ndarray, band: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs marked in ``across`` that first meet in ``band`` and may well reach the threshold."""
    left, right = np.nonzero(across)
    found = [(left[:0], right[:0])]
    for at in range(0, len(left), PAIRS):
        found.append(_survivors(sketches, left[at:at + PAIRS], right[at:at + PAIRS], band, threshold))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _survivors(sketches: np.ndarray, left: np.ndarray, right: np.ndarray, band: int,
               threshold: float) -> tuple[np.ndarray, np.ndarray]:
    if band != ANY_BAND:
        shared = (sketches[left, ROWS * band:ROWS * (band + 1)] == sketches[right, ROWS * band:ROWS * (band + 1)]).all(axis=1)
        left, right = left[shared], right[shared]
    equal = sketches[left] == sketches[right]
    if band != ANY_BAND:
        ours = ~equal[:, :ROWS * band].reshape(len(left), band, ROWS).all(axis=2).any(axis=1)
        left, right, equal = left[ours], right[ours], equal[ours]
    matches = np.zeros(len(left), int)
    for seen, needed in least_matches(threshold):
        matches += equal[:, seen - STEP:seen].sum(axis=1)
        stay = matches >= needed
        left, right, equal, matches = left[stay], right[stay], equal[stay], matches[stay]
    return left, right


def linked(sketches: np.ndarray, sets: list[bytes], across: np.ndarray, band: int, threshold: float) -> np.ndarray:
    """The symmetric matrix of links first met in ``band`` between classes with different ``across`` marks."""
    left, right = promising(sketches, across, band, threshold)
    out = np.zeros(across.shape, bool)
    if not len(left):
        return out
    members = np.unique(np.concatenate([left, right]))
    sizes = np.array([len(s) // KEPT for s in sets])
    flat = np.zeros((int(sizes[members].sum()), 8), np.uint8)
    flat[:, :KEPT] = np.frombuffer(b"".join(sets[i] for i in members), np.uint8).reshape(-1, KEPT)
    _, codes, often = np.unique(flat.view(np.uint64).ravel(), return_inverse=True, return_counts=True)
    place = np.cumsum(often > 1) - 1
    owner = np.repeat(np.arange(len(members)), sizes[members])
    owner, column = owner[often[codes] > 1], place[codes[often[codes] > 1]]
    common = np.zeros((len(members), len(members)), np.float32)
    for at in range(0, int((often > 1).sum()), 4096):
        inside = (column >= at) & (column < at + 4096)
        part = np.zeros((len(members), 4096), np.float32)
        part[owner[inside], column[inside] - at] = 1
        common += part @ part.T
    both = common[np.searchsorted(members, left), np.searchsorted(members, right)]
    near = both >= threshold * (sizes[left] + sizes[right] - both) - 1e-6
    out[left[near], right[near]] = out[right[near], left[near]] = True
    return out


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Runs of rows with equal keys, also where they span batches."""
    waiting: list[pa.Table] = []
    last = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        marks = np.stack([table.column(k).to_numpy() for k in keys], axis=1)
        edges = [0, *(np.flatnonzero((marks[1:] != marks[:-1]).any(axis=1)) + 1).tolist(), len(marks)]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if b > a:
                if waiting and tuple(marks[a]) != last:
                    yield pa.concat_tables(waiting)
                    waiting = []
                waiting.append(table.slice(a, b - a))
                last = tuple(marks[a])
    if waiting:
        yield pa.concat_tables(waiting)


UNIT = ["key", "low", "high"]


def _marks(group: pa.Table) -> tuple[np.ndarray, np.ndarray, int]:
    """Sketches of a unit's classes, which pairs are its own, and its band."""
    own, part, low, high = (group.column(c).to_numpy() for c in ("own", "part", "low", "high"))
    across = np.triu(part[:, None] != part[None], 1)
    if low[0] != high[0]:
        across &= own[:, None] != own[None]
    sketches = np.frombuffer(b"".join(group.column("sketch").to_pylist()), "<u2").reshape(len(own), -1)
    return sketches, across, int(group.column("band")[0].as_py())


def _examine(spark: SparkSession, docs: DataFrame, classes: DataFrame, work: DataFrame, threshold: float) -> DataFrame:
    """The links inside each unit of ``work`` (node, key, band, part, own, low, high).

    Classes with different ``part`` are compared; between two blocks, only those of different blocks.  One row leaves a unit for
    each linked class: ``doc`` and ``set``, the class ``to_doc`` and ``to_set`` that stands for its group in the unit (the
    smallest), ``links``, the documents it is linked to, and the unit's ``band``.
    """
    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, UNIT):
            stay = np.unique(np.concatenate(promising(*_marks(group), threshold)))
            if len(stay):
                yield from group.take(pa.array(stay)).drop_columns("sketch").combine_chunks().to_batches()

    columns = "doc long, set long, key long, band int, part long, own int, low int, high int"
    work = work.join(classes.select("node", "sketch"), "node").select("node.*", "key", "band", "part", "own", "low", "high", "sketch")
    work = stored(spark, work.repartition(*UNIT).sortWithinPartitions(*UNIT).mapInArrow(prune, columns), "near-candidates")
    work = work.withColumn("node", F.struct("doc", "set"))
    wanted = work.select("node").distinct()
    if work.count() <= BROADCAST or wanted.count() <= BROADCAST:
        wanted = F.broadcast(wanted)
    # called nondeterministic, the function waits for the join and reads only the texts of candidates
    grams = F.arrow_udf(_grams, "struct<set_a:bigint,grams:binary>").asNondeterministic()
    texts = (docs.join(wanted, F.col("node.doc").eqNullSafe(F.col("doc_id")))
             .select("node", grams("text").alias("g")).where("g.set_a = node.set").select("node", "g.grams").dropDuplicates(["node"]))
    work = work.join(texts.join(classes.select("node", "size", "sketch"), "node"), "node").drop("node")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, UNIT):
            sketches, across, band = _marks(group)
            near = linked(sketches, group.column("grams").to_pylist(), across, band, threshold)
            has = np.flatnonzero(near.any(axis=1))
            if not len(has):
                continue
            near = near[np.ix_(has, has)]
            root, reach = np.arange(len(has)), near | np.eye(len(has), dtype=bool)
            while True:
                new = np.where(reach, root[None], len(has)).min(axis=1)
                if (new == root).all():
                    break
                root = new
            rows = group.take(pa.array(has))
            top = rows.take(pa.array(root))
            yield pa.RecordBatch.from_pydict({
                "doc": rows.column("doc").combine_chunks(), "set": rows.column("set").combine_chunks(),
                "to_doc": top.column("doc").combine_chunks(), "to_set": top.column("set").combine_chunks(),
                "links": pa.array((near * rows.column("size").to_numpy()).sum(axis=1).astype(np.int64)),
                "band": pa.array(np.full(len(has), band, np.int32))})

    return stored(spark, work.repartition(*UNIT).sortWithinPartitions(*UNIT, "doc", "set").mapInArrow(
        compare, "doc long, set long, to_doc long, to_set long, links long, band int"), "near-links")


def _pairs(found: DataFrame) -> DataFrame:
    return found.select(F.struct("doc", "set").alias("a"), F.struct(F.col("to_doc").alias("doc"), F.col("to_set").alias("set")).alias("b"))


def _merged(spark: SparkSession, groups: DataFrame, pairs: DataFrame) -> DataFrame:
    """``groups`` after ``pairs`` of classes (a, b) have joined some of them, or classes that were in none."""
    for end in ("a", "b"):
        pairs = (pairs.join(groups.withColumnRenamed("node", end), end, "left")
                 .withColumn(end, F.coalesce("component", end)).drop("component"))
    return connected(spark, groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(pairs))


def _cut(number: str, blocks: Column) -> Column:
    return F.pmod(F.xxhash64(number), blocks).cast("int")


def _blocks(n: Column, size: int = BLOCK) -> Column:
    return F.ceil(n / size).cast("int")


def _still_apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Units that compare the classes of cut buckets which no link has joined yet.

    Classes outside a bucket's largest group meet each other and that group's blocks.
    """
    members = (members.where(F.col("n") > BLOCK).drop("n").join(groups, "node", "left")
               .withColumn("part", F.xxhash64(F.coalesce("component", "node"))).drop("component"))
    parts = members.groupBy("key", "part").agg(F.count("*").alias("n"))
    largest = parts.groupBy("key").agg(F.max(F.struct("n", "part")).alias("main"), F.sum("n").alias("n")).where("main.n < n")
    main, rest = (_blocks(n, PAIR_BLOCK) for n in (F.col("main.n"), F.col("n") - F.col("main.n")))
    inside = F.col("part") == F.col("main.part")
    return (members.join(largest, "key")
            .withColumn("own", F.when(inside, _cut("node", main)).otherwise(main + _cut("node", rest)))
            .withColumn("other", F.explode(F.sequence(F.when(inside, main).otherwise(0), main + rest - 1)))
            .select("node", "key", "band", "part", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))


def _large_groups(members: DataFrame, classes: DataFrame, groups: DataFrame) -> DataFrame:
    """Units that compare each pair of classes in the groups that have a class in a cut bucket."""
    cut = members.where(F.col("n") > BLOCK).select("node").distinct().withColumn("cut", F.lit(True))
    rows = groups.join(classes.select("node", "grams"), "node").join(cut, "node", "left")
    large = (rows.groupBy("component").agg(F.count("*").alias("n"), F.sum("grams").alias("total"), F.count("cut").alias("cut"))
             .where("cut > 0")
             .select("component", F.greatest(_blocks(F.col("n"), PAIR_BLOCK), _blocks(F.col("total"), BLOCK_GRAMS)).alias("blocks")))
    return (rows.join(large, "component").withColumn("own", _cut("node", F.col("blocks")))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("node", F.xxhash64("component").alias("key"), F.lit(ANY_BAND).alias("band"), F.xxhash64("node").alias("part"), "own",
                    F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))


def links(spark: SparkSession, docs: DataFrame, threshold: float = THRESHOLD, count_all: bool = True) -> DataFrame:
    """One row per document: doc_id, group_id, n_links and ``set_id``.

    ``group_id`` is the smallest doc_id that can be reached over links.  ``n_links`` counts the documents linked directly.
    The groups alone take less work: without ``count_all``, ``n_links`` only tells whether there are any.
    Documents with equal ``set_id`` have the same n-grams.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    seen = stored(spark, docs.select("doc_id", F.arrow_udf(
        _sketch, "struct<n:bigint,set_a:bigint,set_b:bigint,sketch:binary>")("text").alias("s")).select("doc_id", "s.*"),
        "near-sketches")
    classes = stored(spark, seen.where("n > 0").groupBy("set_a", "set_b").agg(
        F.struct(F.min("doc_id").alias("doc"), F.first("set_a").alias("set")).alias("node"), F.count("*").alias("size"),
        F.any_value("sketch").alias("sketch"), F.any_value("n").alias("grams")), "near-classes")
    keys = F.array(*[F.xxhash64(F.lit(b), F.substring("sketch", 2 * ROWS * b + 1, 2 * ROWS)) for b in range(BANDS)])
    # most classes are alone in their buckets: bare keys tell which buckets are shared, so few classes reach the steps below
    shared = classes.select(F.posexplode(keys).alias("band", "key")).groupBy("key", "band").count().where("count > 1").drop("count")
    members = (classes.select("node.*", F.explode(keys).alias("key")).join(shared, "key")
               .select(F.struct("doc", "set").alias("node"), "band", "key"))
    members = stored(spark, members, "near-shared")
    same = [F.bit_xor(F.xxhash64("node", F.lit(i))).alias(f"same_{i}") for i in (1, 2)]
    buckets = (members.groupBy("key", "band").agg(F.count("*").alias("n"), F.min(F.xxhash64("node", "key")).alias("head"), *same)
               .where("n > 1").groupBy("n", "same_1", "same_2").agg(F.min(F.struct("band", "key", "head")).alias("first")))
    members = stored(spark, members.join(buckets.select("first.*", "n"), ["key", "band"]), "near-members")
    meeting = stored(spark, classes.join(members.select("node").distinct(), "node", "left_semi"), "near-meeting")
    blocks = _blocks(F.col("n"))
    own = members.withColumn("own", _cut("node", blocks)).withColumn("part", F.xxhash64("node"))
    everywhere = F.when(F.xxhash64("node", "key") == F.col("head"), F.sequence(F.lit(0), blocks - 1)).otherwise(F.array("own"))
    work = own.withColumn("low", F.explode(everywhere)).select("node", "key", "band", "part", "own", "low", F.col("low").alias("high"))
    found = _examine(spark, docs, meeting, work, threshold)
    groups = connected(spark, _pairs(found))
    counts = found.groupBy(F.struct("doc", "set").alias("node")).agg(F.sum("links").alias("links"))
    # classes of different groups can only be linked in a cut bucket, so no pair is in both kinds of units
    rest = _still_apart(members.drop("head"), groups)
    if count_all:
        rest = rest.unionByName(_large_groups(members, meeting, groups))
    rest = stored(spark, rest, "near-rest")
    if not rest.isEmpty():
        more = _examine(spark, docs, meeting, rest, threshold)
        # a class in a cut bucket meets all others of its group again
        every = more.groupBy(F.struct("doc", "set").alias("node")).agg(F.sum("links").alias("every"))
        counts = counts.join(every, "node", "full").select("node", F.coalesce("every", "links").alias("links"))
        joined = more.where(F.col("band") != ANY_BAND)
        if not joined.isEmpty():
            groups = _merged(spark, groups, _pairs(joined).distinct())
    of_class = (classes.join(groups, "node", "left").join(counts, "node", "left")
                .select("set_a", "set_b", F.coalesce(F.col("component.doc"), F.col("node.doc")).alias("group_id"),
                        (F.col("size") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    single = seen.where("n = 0").select("doc_id", F.col("doc_id").alias("group_id"), F.lit(0).cast("long").alias("n_links"),
                                        F.lit(None).cast("long").alias("set_id"))
    return (seen.where("n > 0").select("doc_id", "set_a", "set_b").join(of_class, ["set_a", "set_b"])
            .select("doc_id", "group_id", "n_links", F.col("set_a").alias("set_id")).unionByName(single))


def keep_one(spark: SparkSession, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with one row left of each group: that of the smallest doc_id, a missing one first.

    Rows are told apart by doc_id and text, so missing or repeated ids neither save a copy nor cost another text.
    """
    key = free_name(docs, "row_key")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    found = links(spark, keyed.select(F.col(key).alias("doc_id"), "text"), threshold, count_all=False).where("n_links > 0")
    found = stored(spark, found.select(F.col("doc_id").alias(key), "group_id"), "near-groups")
    ids = keyed.select(key, "doc_id").join(found, key)
    first = ids.groupBy("group_id").agg(F.min(F.struct("doc_id", key)).alias("first")).select(f"first.{key}")
    first = stored(spark, first, "near-kept")
    # written, so that its size is known and a short list is broadcast instead of shuffling all texts
    gone = stored(spark, found.select(key).distinct().join(first, key, "left_anti"), "near-gone")
    kept = keyed.join(gone, key, "left_anti")
    twice = found.groupBy(key).count().where("count > 1").select(key).join(first, key, "left_semi")
    if twice.isEmpty():
        return kept.select(*docs.columns)
    repeated = kept.join(twice, key, "left_semi").dropDuplicates([key])
    return kept.join(twice, key, "left_anti").unionByName(repeated).select(*docs.columns)


def run_links(spark: SparkSession, folder: str) -> DataFrame:
    """Group and number of links of every document."""
    return links(spark, read_table(spark, folder, "documents")).drop("set_id")
