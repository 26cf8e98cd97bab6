"""Draw documents that resemble a target collection, by importance resampling over hashed n-grams.

Separators collapse to single spaces, and one overlapped regular expression then finds every run of
words, whose CRC-32 names its bucket.  A bucket's gain says how much more often the target uses it
than the corpus does.  A document's weight is the mean gain of its n-grams.  Adding Gumbel noise to the
weights and keeping the highest sums draws documents without replacement in proportion to them.

Texts are read once: the buckets of each document are kept as small integers, which counting and
weighing share.  Ranks come from counts per score, so the draw is never sorted in one task.

Null, empty and wordless texts have no n-grams and weight 0.  A null doc_id draws its noise like
empty text and wins ties.  Repeated rows are documents of their own, with one noise per doc_id.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.arrowtext import as_text, per_row
from tessera.llm.storage import free_name, stored
from tessera.sources.tables import read_table

LONGEST = 1
BUCKETS = 10_000
LEAST_WORDS = 20
SHARE_PERCENT = 10
SEED = 2024

#: Letters A-Z in lower case; every other ASCII byte but digits and a-z separates words.
NORMAL = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def normalised(text: bytes) -> bytes:
    """The words of a UTF-8 text in lower case, with single spaces between them."""
    return b" ".join(text.translate(NORMAL).split())


def ngram_buckets(text: bytes, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of 1 to ``longest`` words."""
    import regex

    text = normalised(text)
    found = []
    for n in range(1, longest + 1):
        runs = regex.compile(rb"(?<![^ ])[^ ]+(?: [^ ]+){%d}(?![^ ])" % (n - 1)).finditer(text, overlapped=True)
        found.append(np.fromiter(map(crc32, map(itemgetter(0), runs)), np.uint32))
    return len(found[0]), np.concatenate(found) % np.uint32(buckets)


def _integers(width: int) -> np.dtype:
    """The smallest little-endian type for numbers below ``width``."""
    return np.min_scalar_type(width - 1).newbyteorder("<")


def _flat(column: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a column of packed integers, and where each row's start (one entry more than rows)."""
    column = column.cast(pa.large_binary())
    starts = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    packed = memoryview(data)[starts[0]:starts[-1]] if data is not None else b""
    return np.frombuffer(packed, kind), (starts - starts[0]) // kind.itemsize


def find_ngrams(docs: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS) -> DataFrame:
    """Add ``n_words`` and ``found``, the packed buckets of all n-grams, to the other columns of ``docs``."""
    kind = _integers(buckets)

    def scan(texts: pa.Array) -> pa.Array:
        words, found = [], []
        for text in as_text(texts).cast(pa.large_binary()):
            n, numbers = ngram_buckets(text.as_py(), longest, buckets)
            words.append(n)
            found.append(numbers.astype(kind).tobytes())
        return pa.StructArray.from_arrays([pa.array(words, pa.int64()), pa.array(found, pa.binary())], ["n_words", "found"])

    scan = F.arrow_udf(scan, "struct<n_words:bigint,found:binary>")
    return docs.withColumn("text", scan("text")).select(*[c for c in docs.columns if c != "text"], "text.*")


def bucket_counts(found: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``bucket`` and ``n``, how often it occurs; each task adds up its own documents first."""
    kind = _integers(buckets)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(_flat(batch.column("found"), kind)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(used, pa.int64()), "n": pa.array(total[used])})

    return found.select("found").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Each bucket's log ratio of target to corpus frequency in thousandths, both counts raised by one."""
    both = (corpus.select("bucket", F.col("n").alias("s"), F.lit(0).alias("t"))
            .unionByName(target.select("bucket", F.lit(0).alias("s"), F.col("n").alias("t")))
            .groupBy("bucket").agg(F.sum("s"), F.sum("t")).toPandas().to_numpy(np.int64).reshape(-1, 3))
    s, t = np.zeros(buckets), np.zeros(buckets)
    s[both[:, 0]], t[both[:, 0]] = both[:, 1], both[:, 2]
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)


def score(spark: SparkSession, docs: DataFrame, target: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS,
          seed: int = SEED) -> DataFrame:
    """One row per document: doc_id, ``row_key``, n_words, n_features, weight and score.

    ``row_key`` hashes doc_id and text.  ``target`` needs a column ``text``.
    """
    docs = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text")
    found = stored(spark, find_ngrams(docs, longest, buckets), "ngram-buckets")
    gains = bucket_gains(bucket_counts(found, buckets),
                         bucket_counts(find_ngrams(target.select("text"), longest, buckets), buckets), buckets)
    kind = _integers(buckets)

    def weigh(column: pa.Array) -> pa.Array:
        numbers, starts = _flat(column, kind)
        return pa.array(per_row(gains[numbers], starts) // np.maximum(np.diff(starts), 1))

    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))),
                                     256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296)))
    return found.select("doc_id", "row_key", "n_words", (F.length("found") / kind.itemsize).cast("long").alias("n_features"),
                        F.arrow_udf(weigh, "bigint")("found").alias("weight")).withColumn("score", F.col("weight") + noise)


def rank(spark: SparkSession, scored: DataFrame, percent: int = SHARE_PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """Add ``rank``, from 1, to the highest scores: ``percent`` of the documents of ``least_words`` or more.

    Ties go to the smaller doc_id.  Documents that are not drawn have a null rank.
    """
    scored = stored(spark, scored, "resampling-scores")
    fit = F.col("n_words") >= least_words
    # scores are whole thousandths of logarithms, so there are only some ten thousand different ones
    levels = scored.where(fit).groupBy("score").count()
    levels = levels.select("score", (F.sum("count").over(Window.orderBy(F.desc("score"))) - F.col("count")).alias("above"),
                           F.floor(F.sum("count").over(Window.partitionBy()) * percent / 100).alias("wanted"))
    inside = F.row_number().over(Window.partitionBy("score", fit).orderBy("doc_id", "row_key"))
    place = F.col("above") + inside
    return (scored.join(levels.where("above < wanted"), "score", "left")
            .select(*scored.columns, F.when(fit & (place <= F.col("wanted")), place).alias("rank")))


def resample(spark: SparkSession, docs: DataFrame, target: DataFrame, percent: int = SHARE_PERCENT,
             least_words: int = LEAST_WORDS, longest: int = LONGEST, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """The rows of ``docs`` that are drawn.  Rows equal in doc_id and text are drawn together."""
    key = free_name(docs, "row_key")
    drawn = rank(spark, score(spark, docs, target, longest, buckets, seed), percent, least_words).where("rank is not null")
    return (docs.withColumn(key, F.xxhash64("doc_id", "text"))
            .join(drawn.select(F.col("row_key").alias(key)), key, "left_semi").select(*docs.columns))


def run_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Weight, score and rank of every document, with the benchmark texts as target."""
    scored = score(spark, read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return rank(spark, scored).select("doc_id", "n_features", "weight", "score", "rank")
