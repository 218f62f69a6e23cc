"""Periodic runs: stretches of text that repeat the same words over and over.

A run is a stretch of consecutive words that repeats with a period q (words q
apart are equal, and no smaller period will do), is at least twice as long as
its period and cannot be made longer at either end.

Runs are found with a dictionary of basic factors. For every power of two, each
stretch of that many words has a name, made from the names of its two halves, so
equal stretches have equal names. A run whose period lies between that length
and twice that length repeats the name it begins with one period later. The
places where a name occurs at short distances form arithmetic progressions; the
distances between neighbouring progressions are the proposed periods. Each
proposal is extended to both ends by comparing names of ever shorter stretches,
and runs found more than once are reported once, with their smallest period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.shingles import mix, run_hashes, text_parts, word_spans

LEAST = 12      # words that a run has at least
KEPT = 11       # lengths whose names are kept for comparing stretches: 1, 2, ... 1024 words
SLICE = 2000    # documents worked on at a time
RUN = "start long, length long, period long"

_FACTORS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
_VALUES = np.arange(1, 257, dtype=np.uint64)


def _reach(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool) -> np.ndarray:
    """How many words from ``a`` and ``b`` on are equal, or how many before them with ``back``; a < b."""
    length = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        names, size = levels[k], 1 << k
        open_ = np.arange(len(a))
        while len(open_):
            left = a[open_] - length[open_] - size if back else a[open_] + length[open_]
            right = left + b[open_] - a[open_]
            inside = (left >= 0) & (right < len(names))
            open_, left, right = open_[inside], left[inside], right[inside]
            open_ = open_[names[left] == names[right]]
            length[open_] += size
            if k < len(levels) - 1:
                break   # two more steps of this size would have been one of the size before
    return length


def _proposals(names: np.ndarray, order: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods to try, from the places in ``order``: by name, then ascending.

    Places of one name at most half its length apart form a progression. Of two
    progressions, the last place of one is paired with every place of the other;
    all other pairs of equal distance lie in the same runs.
    """
    held = names[order]
    fresh = (held[1:] != held[:-1]) | (2 * np.diff(order) > size)
    ends = np.append(np.flatnonzero(fresh), len(order) - 1)
    group = np.concatenate([[0], np.cumsum(fresh)])
    last, name = order[ends], held[ends]
    begin = order[np.append(0, ends[:-1] + 1)]
    starts, periods = [], []
    for hop in (1, 2, 3):   # progressions lie more than half a length apart, so the fourth is too far
        if len(last) <= hop:
            break
        near = np.append((name[hop:] == name[:-hop]) & (begin[hop:] - last[:-hop] < 2 * size), np.zeros(hop, bool))
        ahead = np.flatnonzero(near[group])
        starts.append(order[ahead])
        periods.append(last[group[ahead] + hop] - order[ahead])
        behind = np.flatnonzero((group >= hop) & near[group - hop])
        starts.append(last[group[behind] - hop])
        periods.append(order[behind] - starts[-1])
    if not starts:
        return order[:0], order[:0]
    start, period = np.concatenate(starts), np.concatenate(periods)
    fits = (period >= size) & (period < 2 * size)
    start, period = start[fits], period[fits]
    by = np.lexsort((start, period))
    start, period = start[by], period[by]
    # equal stretches that touch or overlap at one distance belong to one run
    first = np.ones(len(start), bool)
    first[1:] = (period[1:] != period[:-1]) | (np.diff(start) > size)
    return start[first], period[first]


def find_runs(words: np.ndarray, least: int = LEAST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run in a sequence of 64-bit word codes, by start and period."""
    names, levels, tried = words, [words], []
    live, size = np.arange(len(words)), 1
    while len(live) > 1:
        order = live[np.argsort(names[live], kind="stable")]
        start, period = _proposals(names, order, size)
        tried.append((start, period))
        same = names[order[1:]] == names[order[:-1]]
        repeated = np.sort(order[np.append(same, False) | np.append(False, same)])
        if len(names) <= size:
            break
        names = mix(names[:-size] * _FACTORS[0] + names[size:] * _FACTORS[1])
        live, size = repeated[repeated < len(names)], 2 * size
        if len(levels) < KEPT:
            levels.append(names)
    if not tried:
        return (np.zeros(0, np.int64),) * 3
    at, period = (np.concatenate(part) for part in zip(*tried))
    before = _reach(levels, at, at + period, back=True)
    start, length = at - before, before + _reach(levels, at, at + period, back=False) + period
    real = np.flatnonzero((length >= 2 * period) & (length >= least))
    real = real[np.lexsort((period[real], length[real], start[real]))]
    start, length, period = start[real], length[real], period[real]
    if len(start):
        first = np.concatenate([[True], (start[1:] != start[:-1]) | (length[1:] != length[:-1])])
        start, length, period = start[first], length[first], period[first]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _collapse(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, kept: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The kept words, each followed by a space, and how many bytes come before each word."""
    sizes = np.where(kept, ends - starts + 1, 0)
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts[kept]] += 1
    edges[ends[kept] + 1] -= 1
    inside = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    data = data.copy()
    data[ends] = 32
    return data[inside].tobytes(), np.concatenate([[0], np.cumsum(sizes)])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    run_type = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
    for batch in batches:
        for first in range(0, batch.num_rows, SLICE):
            part, done = batch.slice(first, SLICE), 0
            for data, bounds in text_parts(part.column("text")):
                starts, ends = word_spans(data)
                n_texts = len(bounds)
                text_of = np.searchsorted(bounds, starts, side="right")
                # a code of its own after every text keeps runs from reaching into the next one
                place = np.arange(len(starts)) + text_of
                begins = np.searchsorted(text_of, np.arange(n_texts + 1)) + np.arange(n_texts + 1)
                codes = np.zeros(len(starts) + n_texts, np.uint64)
                codes[place] = run_hashes(data, starts, ends, _VALUES)
                codes[begins[1:] - 1] = mix(np.arange(1, n_texts + 1, dtype=np.uint64) << np.uint64(40))
                start, length, period = find_runs(codes)

                covered = np.zeros(len(codes) + 1, np.int64)
                np.add.at(covered, start + period, 1)
                np.add.at(covered, start + length, -1)
                kept = np.cumsum(covered)[place] == 0
                words, upto = _collapse(data, starts, ends, kept)
                cuts = upto[np.searchsorted(text_of, np.arange(n_texts + 1))]
                owner = np.searchsorted(begins, start, side="right") - 1
                runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - begins[owner], length, period)], fields=list(run_type))
                offsets = np.searchsorted(owner, np.arange(n_texts + 1)).astype(np.int32)
                yield pa.record_batch({
                    "doc_id": part.column("doc_id").slice(done, n_texts),
                    "n_words": np.diff(begins) - 1,
                    "runs": pa.ListArray.from_arrays(pa.array(offsets), runs),
                    "collapsed": pa.array([words[a: max(a, b - 1)].decode("utf-8") for a, b in zip(cuts[:-1], cuts[1:])], pa.string())})
                done += n_texts


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every whole text, and the text without their repetitions.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored.
    Words are separated by space, tab, line feed, vertical tab, form feed and
    carriage return. Returns ``doc_id``, ``n_words``, ``runs`` (``start`` as a
    word number from 0, ``length``, ``period``; by start and period) and
    ``collapsed``, the words joined by single spaces, less those that a run
    holds after its first period. Null and empty texts have no runs and an empty
    ``collapsed``; repeated rows give repeated rows, an empty table an empty one.
    """
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(_search, f"doc_id long, n_words long, runs array<struct<{RUN.replace(' long', ': long')}>>, collapsed string"))


def run_digests(found: DataFrame) -> DataFrame:
    """One row a document: its number of runs, its longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smallest
    period. Documents without a run have nulls in its place.
    """
    best = F.col("best")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    order = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    return found.withColumn("best", F.array_max(order)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-best["start"]).alias("start"), best["length"].alias("length"),
        (-best["period"]).alias("period"), F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
