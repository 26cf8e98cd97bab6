"""Whole-batch text measurements on Arrow arrays: no Python object per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes looked at together, few enough to stay in the processor's cache.
SLICE_BYTES = 1 << 20


def as_text(column: pa.Array) -> pa.Array:
    """The column with 64-bit offsets and null texts as empty ones."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.large_string()), "")


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and where each text starts (one entry more than texts)."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    content = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = offsets[0] if len(offsets) else 0
    return content[first:offsets[-1] if len(offsets) else 0], offsets - first


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive runs of texts of up to ``size`` bytes; a longer text forms one of its own."""
    _, starts = utf8(texts)
    at = 0
    while at < len(texts):
        end = int(np.searchsorted(starts, starts[at] + size, side="right")) - 1
        end = min(max(end, at + 1), len(texts))
        yield texts.slice(at, end - at)
        at = end


def pieces(texts: pa.Array, split) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Non-empty pieces of all texts: row of each, code of each, distinct pieces by code."""
    lists = split(texts)
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = pc.list_flatten(lists)
    encoded = pc.dictionary_encode(flat)
    if isinstance(encoded, pa.ChunkedArray):
        encoded = encoded.combine_chunks()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(texts)), sizes)
    full = pc.binary_length(encoded.dictionary).to_numpy(zero_copy_only=False) > 0
    keep = full[codes] if len(codes) else np.zeros(0, bool)
    return rows[keep], codes[keep], encoded.dictionary


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words between ASCII white space, see ``pieces``."""
    return pieces(texts, pc.ascii_split_whitespace)


def per_row(flags: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many flags are set between consecutive starts."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[starts[1:]] - total[starts[:-1]]


def mix64(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each unsigned integer."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))
