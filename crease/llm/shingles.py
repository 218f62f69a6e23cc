"""Hashes of word shingles for whole batches of texts at once.

A text is lower-cased (A-Z only) and cut into words at space, tab, line feed,
vertical tab, form feed and carriage return. Its shingles are the runs of
``width`` consecutive words; a text with fewer words has one shingle, the whole
sequence. Words and shingles are 64-bit hashes, computed with numpy over the
UTF-8 bytes of the batch, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C55 | 1
PIECE = 1 << 20   # bytes hashed at a time; the tables of powers that a worker keeps are as long


@lru_cache(maxsize=1)
def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased value of each byte plus one, and which bytes separate words."""
    lower = np.arange(256, dtype=np.uint64)
    lower[65:91] += 32
    space = np.zeros(256, dtype=bool)
    space[[32, *range(9, 14)]] = True
    return lower + np.uint64(1), space


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64."""
    up, down = np.ones(PIECE + 1, np.uint64), np.ones(PIECE + 1, np.uint64)
    up[1:], down[1:] = np.uint64(BASE), np.uint64(pow(BASE, -1, 1 << 64))
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of a 64-bit hash)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


def _long_run(run: np.ndarray, values: np.ndarray) -> np.uint64:
    """The sum of a run that is longer than the tables of powers, added up in pieces."""
    up, total = _powers()[0], np.zeros(1, np.uint64)
    for k in range(0, len(run), PIECE):
        part = values[run[k: k + PIECE]]
        total += (part * up[: len(part)]).sum(dtype=np.uint64, keepdims=True) * np.uint64(pow(BASE, k, 1 << 64))
    return total[0]


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``data[start:end]``; ``values`` gives each byte its value.

    Runs come in order and do not overlap.
    """
    up, down = _powers()
    hashes = np.zeros(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        begin = starts[first]
        last = int(np.searchsorted(ends, begin + PIECE, side="right"))
        if last <= first:
            hashes[first] = _long_run(data[begin: ends[first]], values)
            first += 1
            continue
        part = values[data[begin: ends[last - 1]]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * up[: len(part)], out=sums[1:])
        at = starts[first:last] - begin
        hashes[first:last] = (sums[ends[first:last] - begin] - sums[at]) * down[at]
        first = last
    return mix(hashes)


def text_parts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes of the texts, about a piece at a time, and where each text ends in them.

    Every text is followed by a space, which counts as part of it. Null texts
    are empty.
    """
    texts = texts.cast(pa.large_string())
    size = len(texts)
    if not size:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + size + 1]
    lengths = np.where(texts.is_valid().to_numpy(zero_copy_only=False), np.diff(offsets), 0)
    raw = texts.buffers()[2]
    raw = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    first = 0
    while first < size:
        last, room = first, PIECE
        while last < size and (last == first or room >= lengths[last]):
            room -= lengths[last]
            last += 1
        part = np.full(int(lengths[first:last].sum()) + last - first, 32, np.uint8)
        bounds = np.cumsum(lengths[first:last] + 1)
        for k in range(first, last):
            end = bounds[k - first] - 1
            part[end - lengths[k]: end] = raw[offsets[k]: offsets[k] + lengths[k]]
        yield part, bounds
        first = last


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word in a piece of text that ends in a separator."""
    edges = np.flatnonzero(np.diff(_byte_tables()[1][data], prepend=True)).astype(np.int64)
    return edges[0::2], edges[1::2]


def text_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts one after another, and where each text's words begin.

    Null texts have no words. The second array has one entry more than there
    are texts.
    """
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for data, bounds in text_parts(texts):
        starts, ends = word_spans(data)
        hashes.append(run_hashes(data, starts, ends, _byte_tables()[0]))
        counts.append(np.diff(np.searchsorted(ends, bounds, side="left"), prepend=0))
    return np.concatenate(hashes), np.cumsum(np.concatenate(counts))


def shingle_sets(texts: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in ascending order, and where each text's begin."""
    words, begins = text_words(texts)
    n_words = np.diff(begins)
    grams = np.zeros(len(words), np.uint64)
    for k in range(width):  # a run may reach into the next text; those are cut off below
        grams[: len(words) - k] += words[k:] * np.uint64(pow(BASE, 2 * k + 3, 1 << 64))
    grams = mix(grams)
    sets = []
    for first, count in zip(begins[:-1].tolist(), n_words.tolist()):
        if count >= width:
            found = np.sort(grams[first: first + count - width + 1])
            if len(found) > 1:
                found = found[np.concatenate([[True], found[1:] != found[:-1]])]
        elif count:
            whole = words[first: first + count] * _powers()[0][3: 3 + count]
            found = mix(whole.sum(dtype=np.uint64, keepdims=True) + np.uint64(count))
        else:
            found = grams[:0]
        sets.append(found)
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    return (np.concatenate(sets) if sets else grams), np.concatenate([[0], np.cumsum(sizes)])
