"""Remove long passages that occur earlier in the corpus, by exact suffix sorting.

Every string of ``LENGTH`` bytes (a window) that also starts earlier is removed.  Windows are dealt out by the
smallest hash among the ``GRAM``-byte strings inside them, so equal windows meet wherever they
stand.  Neighbouring windows with the same smallest string travel as one piece.  Pieces whose
smallest string occurs once in the corpus cannot repeat and stay where they are.  Of equal pieces in a chunk of documents only
the first travels, so a passage that fills the corpus meets once per chunk; of those that meet only the first is sorted.
Where different pieces share a smallest string, the Burrows-Wheeler transform of the collection is built column by
column (``column_bwt``); its common prefixes tell which windows are equal.

Documents travel in compressed chunks of whole texts.  Earlier means a smaller doc_id, then an
earlier start; null ids come first, repeated ids in the order the rows are read.  Null texts are empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.arrowtext import as_text, mix64, slices, utf8
from tessera.llm.column_bwt import shared_prefixes
from tessera.llm.near_duplicates import runs
from tessera.llm.storage import stored
from tessera.sources.tables import read_table

LENGTH = 100
GRAM = 50
CHUNK_BYTES = 4 << 20
#: Chunks for each group of pieces that is sorted together.
CHUNKS_PER_GROUP = 4
#: Windows hashed at once, few enough to stay in the processor's cache.
STRETCH = 1 << 17
NO_ID = np.iinfo(np.int64).min
CHUNK_SCHEMA = "chunk long, ids binary, starts binary, text binary"


def _pack(data: np.ndarray) -> bytes:
    import zstandard

    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(data).tobytes())


def _unpack(data: bytes, kind: type) -> np.ndarray:
    import zstandard

    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), kind)


def to_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of doc_id and text as chunks: their ids, where each text starts, and all bytes."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
        done = 0
        for part in slices(as_text(batch.column("text")), CHUNK_BYTES):
            content, starts = utf8(part)
            yield pa.RecordBatch.from_pydict({
                "chunk": pa.array([number], pa.int64()), "ids": [_pack(ids[done:done + len(part)])],
                "starts": [_pack(starts)], "text": [_pack(content)]})
            done += len(part)
            number += 1


def gram_hashes(content: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each place on, from hashes of doubling lengths."""
    power, size, out, covered, left = mix64(content.astype(np.uint64) + np.uint64(1)), 1, None, 0, GRAM
    odd = np.uint64(0x9E3779B97F4A7C15)
    while True:
        if left & 1:
            if out is None:
                out = power
            else:
                n = min(len(out), len(power) - covered)
                out = (out[:n] ^ (out[:n] >> np.uint64(29))) * odd + power[covered:covered + n]
            covered += size
        left >>= 1
        if not left:
            return mix64(out[:len(content) - GRAM + 1])
        power = (power[:-size] ^ (power[:-size] >> np.uint64(31))) * odd + power[size:]
        size *= 2


def cut_pieces(content: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one smallest string: its hash, the first window and the number of windows."""
    keys, firsts, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    width = LENGTH - GRAM + 1
    text = np.repeat(np.arange(len(starts) - 1, dtype=np.int32), np.diff(starts))
    for at in range(0, len(content) - LENGTH + 1, STRETCH):
        part = content[at:at + STRETCH + LENGTH - 1]
        hashes = gram_hashes(part)
        # the upper bits of the hash, then the place, so that the first of equal strings counts
        least, size = (hashes & ~np.uint64(0x3FFFF)) | np.arange(len(hashes), dtype=np.uint64), 1
        while size * 2 <= width:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        least = np.minimum(least[:len(least) - (width - size)], least[width - size:])
        place = (least & np.uint64(0x3FFFF)).astype(np.int64)
        whole = text[at:at + len(place)] == text[at + LENGTH - 1:at + LENGTH - 1 + len(place)]
        edge = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (whole[1:] != whole[:-1])])
        size = np.diff(np.r_[edge, len(place)])
        fine = whole[edge]
        keys.append(hashes[place[edge[fine]]])
        firsts.append(edge[fine] + at)
        counts.append(size[fine])
    return np.concatenate(keys), np.concatenate(firsts), np.concatenate(counts)


def repeated_windows(keys: np.ndarray, ids: np.ndarray, places: np.ndarray, counts: np.ndarray,
                     strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Which windows of the pieces occur earlier: their piece and their number in it.

    A piece is ``strings[i]`` with ``counts[i]`` windows; ``ids`` and ``places`` order the pieces.
    """
    order = np.lexsort((places, ids))
    first: dict[bytes, int] = {}
    again = np.zeros(len(order), bool)
    for i in order.tolist():
        again[i] = first.setdefault(strings[i], i) != i
    copies = np.flatnonzero(again)
    piece = [np.repeat(copies, counts[copies])]
    number = [np.arange(len(piece[0])) - np.repeat(np.cumsum(counts[copies]) - counts[copies], counts[copies])]
    alone = np.array(sorted(first.values()), np.int64)
    _, code, often = np.unique(keys[alone], return_inverse=True, return_counts=True)
    chosen = alone[often[code] > 1]
    if len(chosen):
        sizes = np.array([len(strings[i]) for i in chosen])
        starts = np.concatenate([[0], np.cumsum(sizes)])
        content = np.frombuffer(b"".join(strings[i] for i in chosen), np.uint8)
        group = shared_prefixes(np.where(content == 0, 0xFF, content).astype(np.uint8), starts, LENGTH)
        window = np.flatnonzero(group >= 0)
        owner = np.searchsorted(starts, window, side="right") - 1
        inside = window - starts[owner]
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        sort = np.lexsort((inside, rank[chosen[owner]], group[window]))
        later = np.r_[False, group[window][sort][1:] == group[window][sort][:-1]]
        piece.append(chosen[owner[sort[later]]])
        number.append(inside[sort[later]])
    return np.concatenate(piece), np.concatenate(number)


def mark_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans and ``kept``, the bytes left."""
    chunks = stored(spark, docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(to_chunks, CHUNK_SCHEMA), "repeat-chunks")
    groups = max(4, chunks.count() // CHUNKS_PER_GROUP)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, starts, text in zip(*[batch.column(c).to_pylist() for c in ("chunk", "starts", "text")], strict=True):
                found, often = np.unique(cut_pieces(_unpack(text, np.uint8), _unpack(starts, np.int64))[0], return_counts=True)
                group = (found % np.uint64(groups)).astype(np.int64)
                parts = [np.flatnonzero(group == g) for g in np.unique(group)]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([int(group[p[0]]) for p in parts], pa.int64()), "chunk": pa.array([chunk] * len(parts), pa.int64()),
                    "keys": pa.array([found[p].tobytes() for p in parts], pa.binary()),
                    "often": pa.array([np.packbits(often[p] > 1).tobytes() for p in parts], pa.binary())})

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, ["part"]):
            found = [np.frombuffer(k, np.uint64) for k in table.column("keys").to_pylist()]
            often = np.concatenate([np.unpackbits(np.frombuffer(o, np.uint8), count=len(k)) for o, k in
                                    zip(table.column("often").to_pylist(), found, strict=True)]).astype(bool)
            flat = np.concatenate(found)
            _, code, count = np.unique(flat, return_inverse=True, return_counts=True)
            repeated = np.split(often | (count[code] > 1), np.cumsum([len(k) for k in found])[:-1])
            yield pa.RecordBatch.from_pydict({
                "chunk": table.column("chunk").combine_chunks(), "part": table.column("part").combine_chunks(),
                "mask": pa.array([np.packbits(r).tobytes() for r in repeated], pa.binary())})

    masks = (chunks.select("chunk", "starts", "text").mapInArrow(keys, "part long, chunk long, keys binary, often binary")
             .repartition(groups, "part").sortWithinPartitions("part").mapInArrow(common, "chunk long, part long, mask binary")
             .groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("part", "mask"))).alias("masks")))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                content, starts, ids = _unpack(row["text"], np.uint8), _unpack(row["starts"], np.int64), _unpack(row["ids"], np.int64)
                key, first, count = cut_pieces(content, starts)
                found, code = np.unique(key, return_inverse=True)
                group = (found % np.uint64(groups)).astype(np.int64)
                repeated = np.zeros(len(found), bool)
                for m in row["masks"]:
                    own = np.flatnonzero(group == m["part"])
                    repeated[own] = np.unpackbits(np.frombuffer(m["mask"], np.uint8), count=len(own))
                chosen = np.flatnonzero(repeated[code])
                part = group[code[chosen]]
                for g in np.unique(part):
                    own = chosen[part == g]
                    text = np.searchsorted(starts, first[own], side="right") - 1
                    order = np.lexsort((first[own], ids[text]))
                    own, text = own[order], text[order]
                    ends = first[own] + count[own] + LENGTH - 1
                    strings: dict[bytes, int] = {}
                    fresh = np.array([strings.setdefault(content[a:b].tobytes(), i) == i
                                      for i, (a, b) in enumerate(zip(first[own].tolist(), ends.tolist(), strict=True))])
                    copies = np.stack([first[own], ends])[:, ~fresh]
                    own, text = own[fresh], text[fresh]
                    yield pa.RecordBatch.from_pydict({
                        "part": pa.array([int(g)], pa.int64()), "chunk": pa.array([row["chunk"]], pa.int64()),
                        "about": [_pack(np.stack([key[own].view(np.int64), ids[text], first[own], count[own]]))],
                        "text": [_pack(np.frombuffer(b"".join(strings), np.uint8))],
                        "copies": pa.array([_pack(copies) if copies.size else None], pa.binary())})

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, ["part"]):
            copied = table.select(["chunk", "copies"]).drop_null()
            yield pa.RecordBatch.from_arrays([c.combine_chunks() for c in copied.columns], ["chunk", "spans"])
            about = [_unpack(a, np.int64).reshape(4, -1) for a in table.column("about").to_pylist()]
            chunk = np.repeat(table.column("chunk").to_numpy(), [a.shape[1] for a in about])
            key, ids, first, count = np.concatenate(about, axis=1)
            text = b"".join(_unpack(t, np.uint8).tobytes() for t in table.column("text").to_pylist())
            ends = np.cumsum(count + LENGTH - 1)
            strings = [text[e - n:e] for e, n in zip(ends.tolist(), (count + LENGTH - 1).tolist(), strict=True)]
            # chunks are numbered in reading order, so this also orders rows with equal ids
            place = np.empty(len(key), np.int64)
            place[np.lexsort((first, chunk))] = np.arange(len(key))
            piece, number = repeated_windows(key, ids, place, count, strings)
            chunk, window = chunk[piece], first[piece] + number
            order = np.lexsort((window, chunk))
            chunk, window = chunk[order], window[order]
            edge = np.flatnonzero(np.r_[True, (chunk[1:] != chunk[:-1]) | (window[1:] != window[:-1] + 1)]) if len(chunk) else []
            span = np.stack([window[edge], window[np.r_[edge[1:], len(window)] - 1] + LENGTH]) if len(edge) else np.zeros((2, 0), int)
            for c in np.unique(chunk):
                yield pa.RecordBatch.from_pydict({"chunk": pa.array([c], pa.int64()),
                                                  "spans": [_pack(span[:, chunk[edge] == c].astype(np.int64))]})

    spans = (chunks.join(masks, "chunk").mapInArrow(pieces, "part long, chunk long, about binary, text binary, copies binary")
             .repartition(groups, "part").sortWithinPartitions("part").mapInArrow(removed, "chunk long, spans binary")
             .groupBy("chunk").agg(F.collect_list("spans").alias("spans")))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                content, starts, ids = _unpack(row["text"], np.uint8), _unpack(row["starts"], np.int64), _unpack(row["ids"], np.int64)
                depth = np.zeros(len(content) + 1, np.int32)
                for s in row["spans"] or []:
                    low, high = _unpack(s, np.int64).reshape(2, -1)
                    np.add.at(depth, low, 1)
                    np.add.at(depth, high, -1)
                gone = np.cumsum(depth[:-1]) > 0
                opens = gone & ~np.r_[False, gone[:-1]]
                inner = starts[:-1][starts[:-1] < len(content)]
                opens[inner] = gone[inner]
                total, spans = (np.concatenate([[0], np.cumsum(x)]) for x in (gone, opens))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array([None if i == NO_ID else i for i in ids.tolist()], pa.int64()),
                    "n_bytes": np.diff(starts), "n_removed": np.diff(total[starts]), "n_spans": np.diff(spans[starts]),
                    "kept": pa.array([content[a:b][~gone[a:b]].tobytes() for a, b in
                                      zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)], pa.binary())})

    return chunks.join(spans, "chunk", "left").mapInArrow(
        kept, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def run_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document of ``documents`` repeats, with a checksum of the rest."""
    marked = mark_repeats(spark, read_table(spark, folder, "documents"))
    return marked.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
