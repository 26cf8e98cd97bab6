"""Token files: a tokenised corpus as canonical Huffman codes of limited length.

The counts of all ids fix one code for the corpus.  Only its code lengths are stored, as a canonical
code follows from them.  Documents lie in ascending order of doc_id in blocks that are decoded on
their own.  A block notes the bit at which every ``STRIDE``-th id starts, so many places are decoded at once,
each id by one look into a table.

A folder of token files holds two Parquet tables:

* ``code``: ``id`` and ``length``, the bits of each id that occurs;
* ``blocks``: ``shard`` and ``first``, which order the blocks (``first`` is the number of ids before it in the shard),
  ``ids`` (their number), ``bits``, ``marks`` (bit offsets as unsigned 64-bit integers), and for each document
  ``doc_ids`` and ``lengths``.

A document is never split over blocks, so a very long text makes one large block.  Null and empty texts
consist of the closing id alone.  Repeated rows are stored as often as they come, and null doc_ids come first.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.arrowtext import as_text, slices
from tessera.llm.packing import ENCODE_BYTES, END_ID, WordEncoder
from tessera.llm.storage import stored
from tessera.session import run_folder
from tessera.sources.tables import read_table

#: Bits of the longest code; the decoding table has 2 to this power entries.
LIMIT = 18
#: Ids between two marked bit offsets.
STRIDE = 128
BLOCK_IDS = 1 << 18
BLOCKS = ("shard long, first long, ids long, bits binary, marks binary, doc_ids array<long>, lengths array<long>")


def code_lengths(counts: np.ndarray, limit: int = LIMIT) -> np.ndarray:
    """Bits for each count in the shortest prefix code with codes of up to ``limit`` bits (package-merge)."""
    n = len(counts)
    if n > 1 << limit:
        raise ValueError(f"{n} ids do not fit codes of {limit} bits")
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    single = items = np.asarray(counts, np.float64)[order]
    rounds = [np.ones(n, bool)]
    for _ in range(limit - 1):
        items = np.concatenate([single, items[:len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)])
        place = np.argsort(items, kind="stable")
        items = items[place]
        rounds.append(place < n)
    lengths, taken = np.zeros(n, np.int64), 2 * n - 2
    for is_single in reversed(rounds):
        chosen = int(is_single[:taken].sum())
        lengths[order[:chosen]] += 1
        taken = 2 * (taken - chosen)
    return lengths


class Code:
    """The canonical code for ids and their code lengths: shorter codes first, then smaller ids."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids, lengths = ids[order], lengths[order]
        self.longest = int(lengths.max(initial=1))
        room = np.int64(1) << (self.longest - lengths)
        #: For every value of the next ``longest`` bits: the id that starts there, and its length.
        self.id_at = np.zeros(1 << self.longest, np.uint32)
        self.length_at = np.ones(1 << self.longest, np.int64)
        self.id_at[:room.sum()] = np.repeat(ids, room)
        self.length_at[:room.sum()] = np.repeat(lengths, room)
        self.code = np.zeros(int(ids.max(initial=0)) + 1, np.uint64)
        self.length = np.zeros(len(self.code), np.int64)
        self.code[ids] = (np.cumsum(room) - room).astype(np.uint64) << np.uint64(64 - self.longest)
        self.length[ids] = lengths

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of ``ids``, and the offsets of every ``STRIDE``-th id."""
        sizes, codes = self.length[ids], self.code[ids]
        ends = np.cumsum(sizes)
        starts = ends - sizes
        word, bit = starts >> 6, (starts & 63).astype(np.uint64)
        out = np.zeros((int(ends[-1]) >> 6) + 2, np.uint64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        out[word[first]] = np.bitwise_or.reduceat(codes >> bit, first)
        over = np.flatnonzero((starts & 63) + sizes > 64)
        out[word[over] + 1] |= codes[over] << (np.uint64(64) - bit[over])
        return out.astype(">u8").tobytes()[:(int(ends[-1]) + 7) // 8], starts[::STRIDE].astype("<u8")

    def decode(self, bits: bytes, marks: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` ids in ``bits``, read from all marked offsets in step."""
        padded = bits + bytes(8)
        window = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,))
        at, last = marks.astype(np.int64), 8 * len(bits)
        shift, mask = 32 - self.longest, (1 << self.longest) - 1
        out = np.empty((STRIDE, len(at)), np.uint32)
        for step in range(min(STRIDE, n)):
            ahead = (window[at >> 3].astype(np.int64) >> (shift - (at & 7))) & mask
            out[step] = self.id_at[ahead]
            at = np.minimum(at + self.length_at[ahead], last)
        return out.T.reshape(-1)[:n]


def _blocks(rows: Iterator[tuple[int | None, np.ndarray]], code: Code, shard: int) -> Iterator[pa.RecordBatch]:
    """Blocks of whole documents, of ``BLOCK_IDS`` ids or a little more."""
    first, waiting, keys = 0, [], []

    def block() -> pa.RecordBatch:
        ids = np.concatenate(waiting)
        bits, marks = code.encode(ids)
        return pa.RecordBatch.from_pydict({
            "shard": pa.array([shard], pa.int64()), "first": pa.array([first], pa.int64()),
            "ids": pa.array([len(ids)], pa.int64()), "bits": pa.array([bits], pa.binary()),
            "marks": pa.array([marks.tobytes()], pa.binary()), "doc_ids": pa.array([keys], pa.list_(pa.int64())),
            "lengths": pa.array([[len(w) for w in waiting]], pa.list_(pa.int64()))})

    size = 0
    for key, ids in rows:
        waiting.append(ids)
        keys.append(key)
        size += len(ids)
        if size >= BLOCK_IDS:
            yield block()
            first, size, waiting, keys = first + size, 0, [], []
    if waiting:
        yield block()


def write(spark: SparkSession, docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID,
          limit: int = LIMIT) -> None:
    """Tokenise ``docs`` (doc_id, text) and write them as token files to the new folder ``folder``.

    ``tokenizer`` is a file every machine can read.  Each document is closed by ``end_id``.
    """
    from tokenizers import Tokenizer

    kind = np.min_scalar_type(max(Tokenizer.from_file(tokenizer).get_vocab_size() - 1, end_id)).newbyteorder("<")

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer)
        for batch in batches:
            done = 0
            for texts in slices(as_text(batch.column("text")), ENCODE_BYTES):
                ids = [i.astype(kind).tobytes() for i in encoder.encode(texts, end_id)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(done, len(texts)), pa.array(ids, pa.binary())], ["doc_id", "ids"])
                done += len(texts)

    tokens = stored(spark, docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(tokenise, "doc_id long, ids binary"),
                    "tokens")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 8 * kind.itemsize if kind.itemsize < 4 else 1 << 20, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                found = np.bincount(np.frombuffer(ids.as_buffer(), kind))
                if len(found) > len(total):
                    total = np.pad(total, (0, len(found) - len(total)))
                total[:len(found)] += found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": pa.array(used, pa.int64()), "n": pa.array(total[used])})

    counts = (tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
              .orderBy("id").toPandas())
    ids, lengths = counts["id"].to_numpy(np.int64), code_lengths(counts["n"].to_numpy(np.int64), limit)
    spark.createDataFrame(pa.table({"id": ids, "length": lengths})).coalesce(1).write.parquet(f"{folder}/code")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((key.as_py(), np.frombuffer(packed.as_buffer(), kind))
                for batch in batches for key, packed in zip(batch.column("doc_id"), batch.column("ids"), strict=True))
        yield from _blocks(rows, Code(ids, lengths), TaskContext.get().partitionId())

    # equal doc_ids may be many, so their ids decide as well
    order = [F.col("doc_id"), F.xxhash64("ids")]
    (tokens.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(encode, BLOCKS)
     .write.parquet(f"{folder}/blocks"))


def read(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of the token files in ``folder``: doc_id, start, ids.

    ``start`` is the number of ids of all documents before it; ``ids`` are little-endian unsigned 32-bit integers.
    """
    table = spark.read.parquet(f"{folder}/code").toPandas()
    ids, lengths = table["id"].to_numpy(np.int64), table["length"].to_numpy(np.int64)
    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")
    # one row per file
    shards = blocks.groupBy("shard").agg(F.sum("ids").alias("size"))
    shards = shards.select("shard", (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(ids, lengths)
        for batch in batches:
            for row in range(batch.num_rows):
                value = {name: batch.column(name)[row] for name in batch.schema.names}
                found = code.decode(value["bits"].as_py(), np.frombuffer(value["marks"].as_buffer(), "<u8"), value["ids"].as_py())
                sizes = value["lengths"].values.to_numpy()
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays([
                    value["doc_ids"].values, pa.array(value["start"].as_py() + ends - sizes),
                    pa.array([part.astype("<u4").tobytes() for part in np.split(found, ends[:-1])], pa.binary())],
                    ["doc_id", "start", "ids"])

    return (blocks.join(shards, "shard").withColumn("start", F.col("before") + F.col("first"))
            .select("start", "ids", "bits", "marks", "doc_ids", "lengths")
            .mapInArrow(decode, "doc_id long, start long, ids binary"))


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write ``documents`` as token files, read them back and give each document's place, length and checksum."""
    path = run_folder(spark, "token-files")
    write(spark, read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path)
    return read(spark, path).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                                    F.crc32("ids").alias("ids_crc32"))
