"""Suffix arrays by prefix doubling, and the passages that they show to repeat.

Suffixes are first sorted by their first symbol. Each round then sorts those that still tie by the rank of what follows the part
already compared, so this part doubles. Suffixes that stand alone are in place and take no further part.
"""

from __future__ import annotations

import numpy as np

from fxspark.llm.text import mix


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start of each suffix in sorted order; a suffix comes before its own continuations."""
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    rank = np.zeros(2 * n + 1, np.int64)  # zero beyond the end, below every suffix
    tied, keys, compared = np.arange(n), symbols[order], 0
    while len(tied):
        new = np.r_[True, keys[1:] != keys[:-1]]
        first = np.flatnonzero(new)
        sizes = np.diff(np.r_[first, len(tied)])
        rank[order[tied]] = np.repeat(tied[first] + 1, sizes)  # a group is named by where it starts in the order
        tied = tied[np.repeat(sizes > 1, sizes)]
        compared = max(1, 2 * compared)
        members = order[tied]
        keys = rank[members] * (n + 1) + rank[members + compared]
        sorted_ = np.argsort(keys)
        order[tied], keys = members[sorted_], keys[sorted_]
    return order


def repeated_sequences(texts: list[np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray]:
    """As ``repeated_windows``, for texts of whole numbers from 0 on, such as word numbers; its array holds every suffix."""
    joined = np.concatenate([x for t in texts for x in (t.astype(np.int64) + 1, [0])]) if texts else np.empty(0, np.int64)
    if len(joined) <= length:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    ends = np.flatnonzero(joined == 0)
    order = suffix_array(joined)
    order = order[ends[np.searchsorted(ends, order)] - order >= length]  # windows that stay inside a text
    same = np.ones(max(0, len(order) - 1), bool)
    for k in range(length):
        near = np.flatnonzero(same)
        same[near] = joined[order[near] + k] == joined[order[near + 1] + k]
    again = np.r_[same, False] | np.r_[False, same] if len(order) else np.empty(0, bool)
    return order[again], np.cumsum(~np.r_[False, same])[: len(order)][again]


def _packed(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number."""
    out = np.zeros(len(data), np.uint64)
    for k in range(8):
        out <<= np.uint64(8)
        out[: max(0, len(data) - k)] |= data[k:]
    return out


def _first(packed: np.ndarray, at: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first bytes from positions on, up to 16, as two numbers."""

    def cut(at: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        drop = (8 - np.clip(sizes, 1, 8)).astype(np.uint64) * np.uint64(8)
        return np.where(sizes > 0, packed[at] >> drop << drop, np.uint64(0))

    return cut(at, sizes), cut(np.minimum(at + 8, len(packed) - 1), sizes - 8)


def _grouped(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order in which equal rows stand together, and where in it a new row begins."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes = mix(hashes * np.uint64(3) + column.astype(np.uint64))
    order = np.argsort(hashes)

    def changes(order: np.ndarray) -> np.ndarray:
        new = np.zeros(len(order), bool)
        new[:1] = True
        for column in columns:
            sorted_ = column[order]
            new[1:] |= sorted_[1:] != sorted_[:-1]
        return new

    new, hashes = changes(order), hashes[order]
    if (new[1:] & (hashes[1:] == hashes[:-1])).any():  # different rows with one hash may stand mixed
        order = np.lexsort(columns)
        new = changes(order)
    return order, new


def repeated_windows(texts: list[np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Group equal windows of ``length`` bytes over all texts, by their neighbourhood in the suffix array.

    Returns the start of every window that occurs again, in the texts joined with one symbol between them, and the number of its group; the
    starts of a group stand together.

    The array holds the suffixes that start at a word, so it is several times shorter than the text. A word ends with white space or after
    ``reach`` bytes, and from there on every byte is a word up to the next white space. So each window holds the start of a word near its own
    start, at the same place in all its copies: they agree from there on, which the array shows, and in the few bytes before.
    """
    none = np.empty(0, np.int64), np.empty(0, np.int64)
    data = np.concatenate([x for t in texts for x in (t, np.zeros(1, np.uint8))]) if texts else np.empty(0, np.uint8)
    n, reach = len(data), min(16, max(1, length // 3))
    if n <= length:
        return none
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    is_end = np.zeros(n, bool)
    is_end[ends] = True
    places = np.arange(n)
    spaced = np.r_[True, data[:-1] <= 32]
    run = places - np.maximum.accumulate(np.where(spaced, places, 0))
    starts = np.flatnonzero(spaced | (run >= reach))
    packed = _packed(data)

    sizes = np.diff(np.r_[starts, n])
    high, low = _first(packed, starts, sizes)
    kind = (run[starts] >= reach) * 64 + sizes * 2 + ~is_end[starts + sizes - 1]
    order = np.lexsort((kind & 63, low, high, kind >> 6))
    new = np.zeros(len(order), bool)
    for column in (high, low, kind):
        new[1:] |= column[order[1:]] != column[order[:-1]]
    words = np.empty(len(order), np.int64)
    words[order] = np.cumsum(new)

    order = suffix_array(words)
    rank = np.empty(n, np.int32)
    rank[starts[order]] = np.arange(len(order))
    symbols = np.r_[data.astype(np.int16) + 1, np.zeros(length, np.int16)]
    symbols[ends] = 0
    here, before = starts[order[1:]], starts[order[:-1]]
    common, near = np.zeros(len(order) + 1, np.int16), np.arange(len(here))
    for k in range(length):
        near = near[symbols[here[near] + k] == symbols[before[near] + k]]
        common[near + 1] = k + 1

    inside = np.flatnonzero(np.repeat(ends, np.diff(np.r_[-1, ends])) - places >= length)
    next_spaced = np.minimum.accumulate(np.where(spaced, places, n)[::-1])[::-1]
    offset = np.minimum(next_spaced[inside + 1] - inside, reach)
    own = rank[inside + offset]
    again = np.maximum(common[own], common[own + 1]) >= length - offset
    inside, offset, own = inside[again], offset[again], own[again]
    group = np.empty(len(inside), np.int64)
    for k in range(1, reach + 1):
        at = np.flatnonzero(offset == k)
        group[at] = np.cumsum(common[:-1] < length - k)[own[at]] * (reach + 1) + k
    order, new = _grouped(group, *_first(packed, inside, offset))
    again = ~new | ~np.r_[new[1:], True]
    return inside[order][again], np.cumsum(new)[again]
