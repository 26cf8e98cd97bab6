"""Pack tokenised documents into training sequences with bounded-space online packing.

Each task keeps a fixed number of open windows.  A document's last, partial piece goes to the
window it fills best; if none has room, the fullest window is topped up with the start of the
piece and sent off, and the rest is placed again.  What is left open at the end of a task is joined
there, and the one partial sequence of each task is then merged with those of ``MERGE_TASKS`` others.  So only
one sequence in so many tasks needs padding, and no task ever holds more than its open windows.

Null and empty texts consist of the closing id alone.  Repeated rows are packed like any other.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.arrowtext import as_text, slices, words
from tessera.llm.storage import stored
from tessera.sources.tables import read_table

WINDOW = 2048
OPEN_WINDOWS = 32
END_ID = 1
MERGE_TASKS = 256
#: Text bytes tokenised together: more of them share more words.
ENCODE_BYTES = 12 << 20
GATHERED_IDS = 1 << 18
SCHEMA = ("doc_id long, start long, length long, doc_tokens long, ids binary, task long, number long,"
          " offset long, partial boolean")


class WordEncoder:
    """Token ids of whole texts; each distinct word of a batch is encoded once.

    For word-end BPE that lower-cases, drops white space and splits letters from punctuation.  Plain
    words go straight to the merges; all others take the tokenizer's full path.
    """

    #: Letters that lower-casing and Unicode composition leave one letter each, then punctuation.
    PLAIN = r"^(?P<core>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<tail>[!-/:-@\[-`{-~]*)$"

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

        self.full = Tokenizer.from_file(path)
        self.merges = Tokenizer(self.full.model)
        self.merges.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.full.get_vocab()
        suffix = self.full.model.end_of_word_suffix
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def _plain(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the distinct parts, their number for each distinct part, and each part's code (-1: null)."""
        coded = pc.dictionary_encode(parts)
        distinct = coded.dictionary.to_pylist()
        full = np.array([bool(x) for x in distinct], bool)
        lines = [" ".join(distinct[i:i + 1000]) for i in range(0, len(distinct), 1000)]
        found = [np.array(e.ids, np.uint32) for e in self.merges.encode_batch_fast(lines, add_special_tokens=False)]
        ids = np.concatenate([*found, np.zeros(0, np.uint32)])
        sizes = np.zeros(len(distinct), np.int64)
        sizes[full] = np.diff(np.flatnonzero(self.closes[ids]), prepend=-1)
        return ids, sizes, pc.fill_null(coded.indices, -1).to_numpy(zero_copy_only=False)

    def _distinct(self, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A table of ids, and for each word where its ids start and how many they are."""
        split = pc.extract_regex(distinct, self.PLAIN)
        plain = split.is_valid().to_numpy(zero_copy_only=False)
        split = split.filter(split.is_valid())
        rest = [e.ids for e in self.full.encode_batch_fast(
            distinct.filter(pa.array(~plain)).to_pylist(), add_special_tokens=False)]
        core_ids, core_sizes, core = self._plain(pc.utf8_lower(pc.struct_field(split, "core")))
        tail_ids, tail_sizes, tail = self._plain(pc.struct_field(split, "tail"))
        sizes = np.zeros(len(distinct), np.int64)
        sizes[~plain] = [len(ids) for ids in rest]
        sizes[plain] = core_sizes[core] + tail_sizes[tail]
        starts = np.cumsum(sizes) - sizes
        table = np.zeros(sizes.sum(), np.uint32)
        fill(table, starts[~plain], np.array([i for ids in rest for i in ids], np.uint32), sizes[~plain])
        for ids, size, code, start in ((core_ids, core_sizes, core, starts[plain]),
                                       (tail_ids, tail_sizes, tail, starts[plain] + core_sizes[core])):
            begins = np.cumsum(size) - size
            fill(table, start, ids[ranges(begins[code], size[code])], size[code])
        return table, starts, sizes

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[np.ndarray]:
        """The ids of each text, closed by ``end_id``."""
        rows, codes, distinct = words(texts)
        table, begins, sizes = self._distinct(distinct)
        counts = sizes[codes]
        per_text = np.bincount(rows, counts, len(texts)).astype(np.int64)
        ends = np.cumsum(per_text + 1)
        word_ends = np.searchsorted(rows, np.arange(len(texts)), side="right")
        text = word = 0
        while text < len(texts):  # few texts at a time, so that the arrays below stay small
            after = max(text + 1, int(np.searchsorted(ends, ends[text] + GATHERED_IDS)))
            upto = int(word_ends[after - 1])
            ids = np.insert(table[ranges(begins[codes[word:upto]], counts[word:upto])],
                            np.cumsum(per_text[text:after]), end_id)
            yield from np.split(ids, np.cumsum(per_text[text:after] + 1)[:-1])
            text, word = after, upto


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers from each start on, as many as its size, one range after the other."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def fill(table: np.ndarray, starts: np.ndarray, values: np.ndarray, sizes: np.ndarray) -> None:
    """Write consecutive runs of ``values`` to the places that ``starts`` names."""
    table[ranges(starts, sizes)] = values


#: A piece: doc_id, its first id's place in the document, the document's number of ids, the ids.
Piece = tuple[int | None, int, int, np.ndarray]


class Packer:
    """The open windows of one task."""

    def __init__(self, window: int, open_windows: int):
        self.window, self.limit = window, open_windows
        self.open: list[list[Piece]] = []
        self.room: list[int] = []

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place a piece; yield each sequence that this completes."""
        while len(piece[3]) >= self.window:
            head, piece = cut(piece, self.window)
            yield [head]
        while len(piece[3]):
            size = len(piece[3])
            fits = [(room, i) for i, room in enumerate(self.room) if room >= size]
            if fits:
                self._put(min(fits)[1], piece)
                piece = cut(piece, size)[1]
            elif len(self.open) < self.limit:
                self.open.append([piece])
                self.room.append(self.window - size)
                return
            else:
                fullest = min(range(len(self.room)), key=self.room.__getitem__)
                head, piece = cut(piece, self.room[fullest])
                self._put(fullest, head)
            yield from self._full()

    def close(self) -> Iterator[list[Piece]]:
        """Join what is open: full sequences and at most one partial one, the last."""
        left = [p for _, w in sorted(zip(self.room, self.open, strict=True), key=lambda x: x[0]) for p in w]
        self.open, self.room = [], []
        sequence, room = [], self.window
        for piece in left:
            while len(piece[3]):
                head, piece = cut(piece, room)
                sequence.append(head)
                room -= len(head[3])
                if not room:
                    yield sequence
                    sequence, room = [], self.window
        if sequence:
            yield sequence

    def _put(self, i: int, piece: Piece) -> None:
        self.open[i].append(piece)
        self.room[i] -= len(piece[3])

    def _full(self) -> Iterator[list[Piece]]:
        for i in reversed([i for i, room in enumerate(self.room) if not room]):
            del self.room[i]
            yield self.open.pop(i)


def cut(piece: Piece, size: int) -> tuple[Piece, Piece]:
    doc, start, total, ids = piece
    return (doc, start, total, ids[:size]), (doc, start + len(ids[:size]), total, ids[size:])


def _batch(sequences: list[tuple[int, int, bool, list[Piece]]]) -> pa.RecordBatch:
    """Rows for sequences given as task, number, partial, pieces."""
    flat = [(s, p) for s in sequences for p in s[3]]
    lengths = [len(p[3]) for _, p in flat]
    offsets = [o for s in sequences for o in np.cumsum([0] + [len(p[3]) for p in s[3]])[:-1].tolist()]
    columns = {
        "doc_id": pa.array([p[0] for _, p in flat], pa.int64()),
        "start": pa.array([p[1] for _, p in flat], pa.int64()),
        "length": pa.array(lengths, pa.int64()),
        "doc_tokens": pa.array([p[2] for _, p in flat], pa.int64()),
        "ids": pa.array([p[3].astype("<u4").tobytes() for _, p in flat], pa.binary()),
        "task": pa.array([s[0] for s, _ in flat], pa.int64()),
        "number": pa.array([s[1] for s, _ in flat], pa.int64()),
        "offset": pa.array(offsets, pa.int64()),
        "partial": pa.array([s[2] for s, _ in flat], pa.bool_()),
    }
    return pa.RecordBatch.from_pydict(columns)


def _numbered(found: Iterator[list[Piece]], task: int, window: int, at_once: int = 512) -> Iterator[pa.RecordBatch]:
    ready = []
    for number, sequence in enumerate(found):
        ready.append((task, number, sum(len(p[3]) for p in sequence) < window, sequence))
        if len(ready) == at_once:
            yield _batch(ready)
            ready = []
    if ready:
        yield _batch(ready)


def pack(spark: SparkSession, docs: DataFrame, tokenizer: str, window: int = WINDOW,
         open_windows: int = OPEN_WINDOWS, end_id: int = END_ID) -> DataFrame:
    """One row per piece: doc_id, start, length, doc_tokens, ids, sequence_id, offset.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit integers.  Pieces with one
    ``sequence_id``, in order of ``offset``, are a training sequence of at most ``window`` ids.
    ``tokenizer`` is a file every executor can read.
    """
    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = WordEncoder(tokenizer), Packer(window, open_windows)

        def sequences():
            for batch in batches:
                done = 0
                for texts in slices(as_text(batch.column("text")), ENCODE_BYTES):
                    keys = batch.column("doc_id").slice(done, len(texts)).to_pylist()
                    done += len(texts)
                    for doc, ids in zip(keys, encoder.encode(texts, end_id), strict=True):
                        yield from packer.add((doc, 0, len(ids), ids))
            yield from packer.close()

        yield from _numbered(sequences(), TaskContext.get().partitionId(), window)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, group, count = Packer(window, open_windows), None, 0
        for batch in batches:
            for row in batch.to_pylist():
                if group is not None and row["group"] != group:
                    yield from _numbered(packer.close(), -1 - group, window)
                group = row["group"]
                piece = (row["doc_id"], row["start"], row["doc_tokens"], np.frombuffer(row["ids"], "<u4"))
                packer.open.append([piece])
                packer.room.append(window - len(piece[3]))
        if group is not None:
            yield from _numbered(packer.close(), -1 - group, window)

    packed = stored(spark, docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(first, SCHEMA), "packed")
    left = (packed.where("partial").withColumn("group", F.floor(F.col("task") / MERGE_TASKS))
            .repartition("group").sortWithinPartitions("group", "task", "offset"))
    everything = packed.where("not partial").unionByName(left.mapInArrow(merge, SCHEMA))
    return everything.select("doc_id", "start", "length", "doc_tokens", "ids",
                             (F.col("task") * (1 << 40) + F.col("number")).alias("sequence_id"), "offset")


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document of ``documents``, with a checksum for the ids of each piece."""
    docs = read_table(spark, folder, "documents")
    return digest(pack(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def digest(pieces: DataFrame) -> DataFrame:
    """Packed pieces with the CRC-32 of their ids instead of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
