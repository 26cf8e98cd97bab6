"""Exact top-k inner products by norm-bucketed retrieval.

Vectors are cut into buckets of similar length, longest first, and large buckets into blocks.
A first look at the longest vectors gives each query a score that its k-th best result reaches at
least.  For a bucket, that score divided by the lengths of the query and of the bucket's longest vector is the cosine a candidate needs:
above 1 the bucket holds nothing for the query.  Otherwise candidates are pruned before products are computed in full:
with a low cosine bound by their own length alone, with a high one by their largest coordinates
(the rest can add at most the product of the remaining lengths).  What is left is verified by its
whole product.  Products are exact: where vectors are too long for double precision, it only picks the
candidates, and whole numbers of any size decide.

Vectors that are null, empty or hold null or non-finite components take no part.  Scores beyond the range
of a bigint are given as its nearest end, and components beyond 1e150 count as 1e150.  Only vectors of one dimension are compared with each other.
Queries do not find rows with their own id.  Ties go to the smaller id.  Rows with equal id and
vector count once; rows with equal id and different vectors are each searched and found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.sources.tables import read_table

SCALE = 256
TOP = 5
BUCKETS = 16
#: Vectors in a block, and queries compared with it at once.
BLOCK = 2048
QUERY_BLOCK = 1024
#: A local cosine bound from which coordinates prune better than length.
COORDINATE_BOUND = 0.6
FOCUS = 16
#: Whole numbers up to this size are exact in double precision.
EXACT = 2.0**53
#: Squares of components up to this size can be summed up.
LARGEST = 1e150
LONG = np.iinfo(np.int64)


def whole_numbers(vector: str, scale: int = SCALE) -> Column:
    """Each component times ``scale``, rounded down, or null where the vector takes no part."""
    v = F.col(vector).cast("array<double>")
    fine = F.coalesce((F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))

    def whole(x: Column) -> Column:
        large = F.greatest(F.least(x * scale, F.lit(LARGEST)), F.lit(-LARGEST))
        return F.when(F.abs(x * scale) < EXACT, F.floor(x * scale).cast("double")).otherwise(large)

    return F.when(fine, F.transform(v, whole))


def _packed(rows: DataFrame, keys: list[str], names: dict[str, str]) -> DataFrame:
    """One row per group of ``keys``, its ids, vectors and bounds as binary matrices."""
    fields = [k for k in names if k not in keys]

    def pack(table: pa.Table) -> pa.Table:
        out = {k: table.column(k).slice(0, 1).combine_chunks() for k in keys}
        for f in fields:
            values = table.column(f).combine_chunks()
            matrix = pa.types.is_list(values.type)
            flat = (values.flatten() if matrix else values).to_numpy(zero_copy_only=False)
            if matrix and np.abs(flat).max() <= np.iinfo(np.int32).max:
                flat = flat.astype(np.int32)
            out[f] = pa.array([flat.tobytes()], pa.binary())
        return pa.table(out)

    schema = ", ".join([f"{k} {names[k]}" for k in keys] + [f"{f} binary" for f in fields])
    return rows.select(*keys, *fields).groupBy(*keys).applyInArrow(pack, schema)


def _matrix(packed: bytes, rows: int, dim: int) -> np.ndarray:
    """A packed matrix, which holds 32-bit integers where all its components fit."""
    kind = np.int32 if len(packed) == 4 * rows * dim else np.float64
    return np.frombuffer(packed, kind).reshape(rows, dim).astype(np.float64)


def exact_best(vectors: np.ndarray, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and exact products of the vectors that can be among the ``k`` best, whatever their size."""
    near = vectors @ query
    error = len(query) * 2.0**-50 * np.linalg.norm(vectors, axis=1) * np.linalg.norm(query)
    # Scores beyond a bigint's range are equal, so the smaller ids among them must all stay.
    needed = min(np.partition(near - error, -k)[-k], float(LONG.max)) if len(near) > k else -np.inf
    places = np.flatnonzero(near + error >= (needed if needed > LONG.min else -np.inf))
    whole = [int(x) for x in query]
    products = [sum(int(a) * b for a, b in zip(row, whole, strict=True)) for row in vectors[places]]
    return places, np.array([min(max(p, LONG.min), LONG.max) for p in products], np.int64)


def best(queries: np.ndarray, query_ids: np.ndarray, bounds: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
         k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query the ids and scores of its up to ``k`` best vectors that reach its bound."""
    lengths = np.linalg.norm(vectors, axis=1)
    order = np.argsort(-lengths, kind="stable")
    vectors, ids, lengths = vectors[order], ids[order], lengths[order]
    focus = np.argsort(-np.abs(vectors).sum(axis=0))[:FOCUS]
    others = np.setdiff1d(np.arange(vectors.shape[1]), focus)
    rest = np.linalg.norm(vectors[:, others], axis=1)
    exact = float(np.abs(vectors).max()) * float(np.abs(queries).max()) * vectors.shape[1] < EXACT
    for i, query in enumerate(queries):
        size = np.linalg.norm(query)
        needed = bounds[i] / max(size * lengths[0], 1e-9)
        if needed > 1 + 1e-9:
            continue
        last = len(ids)
        if bounds[i] > 0:
            last = int(np.searchsorted(-lengths * size, -bounds[i] * (1 - 1e-9), side="right"))
        chosen = np.arange(last)
        if needed > COORDINATE_BOUND:
            most = vectors[:last, focus] @ query[focus] + rest[:last] * np.linalg.norm(query[others])
            # Rounding can hide a share of the lengths' product, not only of the sum.
            chosen = np.flatnonzero(most + 1e-9 * lengths[:last] * size + 1e-6 >= bounds[i])
        if exact:
            scores = (vectors[:last] @ query if len(chosen) == last else vectors[chosen] @ query).astype(np.int64)
        else:
            chosen = chosen[ids[chosen] != query_ids[i]]
            places, scores = exact_best(vectors[chosen], query, k)
            chosen = chosen[places]
        # Bounds are doubles, which may have been rounded up.
        keep = (scores >= bounds[i] - abs(bounds[i]) * 1e-12) & (ids[chosen] != query_ids[i])
        scores, found = scores[keep], ids[chosen][keep]
        top = np.lexsort((found, -scores))[:k]
        yield i, found[top], scores[top]


def search(spark: SparkSession, table: DataFrame, is_query: Column, vec_id: str = "vec_id",
           embedding: str = "embedding", k: int = TOP) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` best rows."""
    rows = (table.select(F.col(vec_id).cast("long").alias("id"), whole_numbers(embedding).alias("v"), is_query.alias("asks"))
            .where("v is not null and id is not null").distinct()
            .withColumn("dim", F.size("v"))
            .withColumn("length", F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))))
    rows = stored(spark, rows, "vectors")
    shares = [1 - i / BUCKETS for i in range(1, BUCKETS)]
    edges = rows.agg(F.percentile_approx("length", shares, 10_000)).first()[0] or []
    bucket = sum((F.when(F.col("length") < e, 1).otherwise(0) for e in edges), F.lit(0))
    rows = rows.withColumn("bucket", bucket)
    sizes = rows.groupBy("dim", "bucket").agg(F.count("*").alias("n"), F.max("length").alias("longest"))
    sizes = sizes.withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    placed = (rows.join(F.broadcast(sizes.select("dim", "bucket", "blocks")), ["dim", "bucket"])
              .withColumn("block", F.pmod(F.xxhash64("id", "v"), F.col("blocks")).cast("int")))
    blocks = stored(spark, _packed(placed, ["dim", "bucket", "block"],
                                   {"dim": "int", "bucket": "int", "block": "int", "id": "", "v": ""}), "vector-blocks")
    queries = rows.where("asks").withColumn("bound", F.lit(float("-inf")))
    asked = queries.count()
    parts = max(1, -(-asked // QUERY_BLOCK))

    def compare(pairs: DataFrame) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for r in batch.to_pylist():
                    asking, ids = np.frombuffer(r["query_id"], np.int64), np.frombuffer(r["id"], np.int64)
                    keys = np.frombuffer(r["query_key"], np.int64)
                    found = list(best(_matrix(r["query"], len(asking), r["dim"]), asking, np.frombuffer(r["bound"], np.float64),
                                      _matrix(r["v"], len(ids), r["dim"]), ids, k))
                    sizes = [len(f[1]) for f in found]
                    at = np.repeat([f[0] for f in found], sizes).astype(int)
                    yield pa.RecordBatch.from_pydict({
                        "query_id": pa.array(asking[at]), "query_key": pa.array(keys[at]),
                        "vec_id": pa.array(np.concatenate([f[1] for f in found] or [np.zeros(0, np.int64)])),
                        "score": pa.array(np.concatenate([f[2] for f in found] or [np.zeros(0, np.int64)]))})
        return pairs.mapInArrow(run, "query_id long, query_key long, vec_id long, score long")

    def asking(rows: DataFrame) -> DataFrame:
        rows = rows.select("dim", F.pmod(F.xxhash64("id", "v"), F.lit(parts)).cast("int").alias("part"),
                           F.col("id").alias("query_id"), F.xxhash64("v").alias("query_key"), F.col("v").alias("query"), "bound",
                           "length")
        reach = rows.groupBy("dim", "part").agg(F.max("length").alias("longest_query"), F.min("bound").alias("least"))
        names = {"dim": "int", "part": "int", "query_id": "", "query_key": "", "query": "", "bound": ""}
        return _packed(rows, ["dim", "part"], names).join(reach, ["dim", "part"])

    ranked = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id")
    first = blocks.where("block = 0").join(
        sizes.groupBy("dim").agg(F.min("bucket").alias("bucket")), ["dim", "bucket"])
    seen = compare(asking(queries).join(first, "dim")).withColumn("rank", F.row_number().over(ranked))
    known = seen.where(F.col("rank") == k).select(F.col("query_id").alias("id"), "query_key",
                                                  F.col("score").cast("double").alias("found"))
    bounded = (queries.withColumn("query_key", F.xxhash64("v")).join(known, ["id", "query_key"], "left")
               .withColumn("bound", F.coalesce("found", "bound")))
    bounded = stored(spark, asking(bounded), "vector-queries")
    targets = sizes.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    work = (bounded.join(F.broadcast(targets.select("dim", "bucket", "block", "longest")), "dim")
            .where(F.col("longest") * F.col("longest_query") * (1 + 1e-9) >= F.col("least"))
            .repartition("dim", "part", "bucket", "block").join(blocks, ["dim", "bucket", "block"]))
    results = compare(work).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
    return results.select("query_id", "rank", "vec_id", "score")


def run_search(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches for every fiftieth vector of ``embeddings``."""
    return search(spark, read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
