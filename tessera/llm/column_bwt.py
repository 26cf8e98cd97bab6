"""The Burrows-Wheeler transform of many strings, built column by column.

Each round puts one more symbol in front of every string's newest suffix and inserts the results
into the sorted list of all suffixes so far.  The list itself is never held: only the symbol before
each suffix and the length of its common prefix with its neighbour, in two files that every round
reads and rewrites from front to back.
"""

from __future__ import annotations

import tempfile
from pathlib import Path

import numpy as np


def shared_prefixes(content: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Group numbers, equal for equal strings of ``length`` bytes, of all places in ``content``.

    ``content`` holds the strings one after the other, from ``starts[i]`` to ``starts[i + 1]``; bytes
    are above 0.  Places with fewer than ``length`` bytes left in their string get -1.
    """
    count, sizes = len(starts) - 1, np.diff(starts)
    with tempfile.TemporaryDirectory(prefix="columns-") as folder:
        before, common = Path(folder, "before"), Path(folder, "common")
        content[starts[1:] - 1].tofile(before)  # what precedes the empty suffix of each string
        np.zeros(count, np.uint8).tofile(common)
        place, owner = np.arange(count), np.arange(count)
        for done in range(1, int(sizes.max(initial=0)) + 1):
            place, owner = _insert(before, common, content, starts, place, owner, done, count, length)
        symbols, prefixes = np.fromfile(before, np.uint8), np.fromfile(common, np.uint8)
    group = np.cumsum(prefixes < length)
    order = np.argsort(symbols, kind="stable")
    step = np.empty(len(order), np.int64)
    step[order] = np.arange(len(order)) + count - int((symbols == 0).sum())
    out = np.full(len(content), -1, np.int64)
    at, alive = np.arange(count), np.arange(count)
    for done in range(1, int(sizes.max(initial=0)) + 1):
        alive, at = alive[sizes[alive] >= done], at[sizes[alive] >= done]
        at = step[at]
        if done >= length:
            out[starts[alive + 1] - done] = group[at]
    return out


def _insert(before: Path, common: Path, content: np.ndarray, starts: np.ndarray, place: np.ndarray, owner: np.ndarray,
            done: int, count: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Insert the suffixes of ``done`` symbols; returns the places and strings of those just inserted, in order."""
    symbols, prefixes = np.fromfile(before, np.uint8), np.fromfile(common, np.uint8)
    alive = starts[owner + 1] - starts[owner] >= done
    place, owner = place[alive], owner[alive]
    newest = np.zeros(len(symbols), bool)
    newest[place] = True
    order = np.argsort(symbols, kind="stable")
    rank = np.flatnonzero(newest[order])
    here = order[rank]
    owner = owner[np.searchsorted(place, here)]
    new = rank + count - int((symbols == 0).sum())
    sorted_symbols = symbols[here]

    def reach(first: np.ndarray, last: np.ndarray, fine: np.ndarray) -> np.ndarray:
        """One more than the shortest common prefix on the way between two suffixes with equal next symbols."""
        out = np.zeros(len(first), np.uint8)
        if fine.any():
            ways = np.stack([first[fine] + 1, last[fine] + 1], axis=1).ravel()
            padded = np.append(prefixes, np.uint8(most))
            out[fine] = np.minimum(np.minimum.reduceat(padded, ways)[::2], most - 1) + 1
        return out

    previous, following = order[np.maximum(rank - 1, 0)], order[np.minimum(rank + 1, len(order) - 1)]
    with_previous = reach(previous, here, (rank > 0) & (symbols[previous] == sorted_symbols))
    with_following = reach(here, following, (rank + 1 < len(order)) & (symbols[following] == sorted_symbols))
    size = len(symbols) + len(new)
    old = np.ones(size, bool)
    old[new] = False
    out = np.empty(size, np.uint8)
    out[old] = prefixes
    inside = new + 1 < size
    out[new[inside] + 1] = with_following[inside]
    out[new] = with_previous
    out.tofile(common)
    out[old] = symbols
    ahead = starts[owner + 1] - done - 1
    out[new] = np.where(ahead >= starts[owner], content[np.maximum(ahead, 0)], 0)
    out.tofile(before)
    return new, owner
