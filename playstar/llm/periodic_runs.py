"""Stretches of text that repeat with a fixed period: loops of a generator, ruled lines, spam.

A run is a stretch of words with smallest period q (words q apart are equal) that is at least
``4 * q`` and at least 6 words long and can't be extended on either side. All runs of a text are
found, in two steps:

1. Every word of a run occurs four times in it or more. So a word that is rarer than that within
   its segment (at first the whole text) is in no run, and splits the segment. Words are counted
   anew within the parts until nothing changes. Ordinary prose falls apart completely.
2. Surviving segments are scanned lag by lag. A run of period q holds three neighbouring blocks
   that start at multiples of q, so only these are compared, by running hashes: about
   ``n / q`` steps for lag q, and ``n * log(n)`` for all lags.

Texts without words have no runs. Null counts as empty. Each row is worked on by itself, so
repeated rows and further columns are kept as they are.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from playstar.llm.words import mixed, owners, text_function, words

TIMES, SHORTEST = 4, 6
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"

_BASE = 0x9E3779B97F4A7C15


def repetitive(hashes: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of all words that may be in a run, and the segment that each is in."""
    at, segment = np.arange(len(hashes)), owners(begins)
    while len(at):
        # Two words of one key would only keep a segment whole for longer.
        key = hashes[at] + mixed(segment.astype(np.uint64) + np.uint64(1))
        _, which, count = np.unique(key, return_inverse=True, return_counts=True)
        often = count[which] >= TIMES
        left, segment = at[often], segment[often]
        new = np.ones(len(left), bool)
        new[1:] = (np.diff(left) > 1) | (segment[1:] != segment[:-1])
        segment = np.cumsum(new) - 1
        long = np.bincount(segment)[segment] >= SHORTEST if len(left) else often[:0]
        left, segment = left[long], segment[long]
        if len(left) == len(at):
            break
        at = left
    return at, segment


def _prime_factors(n: int) -> list[int]:
    found, p = [], 2
    while p * p <= n:
        if n % p == 0:
            found.append(p)
            while n % p == 0:
                n //= p
        p += 1
    return found + [n] * (n > 1)


def periodic(line: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """(start, end, period) of every run in ``line``, of at most ``longest`` words."""
    power = np.full(len(line) + 1, _BASE, np.uint64)
    power[0] = 1
    np.multiply.accumulate(power, out=power)
    total = np.zeros(len(line) + 1, np.uint64)
    np.cumsum(line * power[:-1], out=total[1:])

    found = []
    for q in range(1, longest // TIMES + 1):
        blocks = np.diff(total[::q])
        same = blocks[:-1] * power[q] == blocks[1:]
        hits = np.flatnonzero(same[:-1] & same[1:])
        if not len(hits):
            continue
        # Hits side by side belong to one run.
        first = np.ones(len(hits), bool)
        first[1:] = np.diff(hits) > 1
        starts = hits[first] * q
        ends = (hits[np.append(np.flatnonzero(first)[1:] - 1, len(hits) - 1)] + 3) * q
        shorter = np.zeros(len(starts), bool)  # found before, with a part of this period
        for p in _prime_factors(q):
            d = q // p
            shorter |= (total[ends - d] - total[starts]) * power[d] == total[ends] - total[starts + d]
        for start, end in zip(starts[~shorter].tolist(), ends[~shorter].tolist()):
            if not np.array_equal(line[start : end - q], line[start + q : end]):
                continue
            differ = np.flatnonzero(line[max(0, start - q) : start][::-1] != line[max(0, start - q) + q : start + q][::-1])
            start -= int(differ[0]) if len(differ) else min(q, start)
            after = line[end : end + q]
            differ = np.flatnonzero(after != line[end - q : end - q + len(after)])
            end += int(differ[0]) if len(differ) else len(after)
            if end - start >= max(SHORTEST, TIMES * q):
                found.append((start, end, q))
    return found


def find_runs(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """All runs of many texts as rows (first word, end, period), by first word, then period."""
    at, segment = repetitive(hashes, begins)
    if not len(at):
        return np.empty((0, 3), np.int64)
    # Segments end to end, with a value of its own between each two.
    place = np.arange(len(at)) + segment
    line = mixed(np.arange(1, place[-1] + 2, dtype=np.uint64) * np.uint64(_BASE))
    line[place] = hashes[at]
    found = periodic(line, int(np.bincount(segment).max()))
    if not found:
        return np.empty((0, 3), np.int64)
    runs = np.array(found, np.int64)
    first = at[np.searchsorted(place, runs[:, 0])]
    runs = np.column_stack((first, first + runs[:, 1] - runs[:, 0], runs[:, 2]))
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _measure(texts: pa.Array) -> pa.Array:
    hashes, begins = words(texts)
    runs = find_runs(hashes, begins)
    change = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    kept = np.cumsum(change)[:-1] == 0
    cuts = np.searchsorted(runs[:, 0], begins)
    collapsed = []
    for k, text in enumerate(pc.fill_null(texts, "").cast(pa.large_binary()).to_pylist()):
        parts = text.split()
        if cuts[k] < cuts[k + 1]:
            parts = compress(parts, kept[begins[k] : begins[k + 1]].tolist())
        collapsed.append(b" ".join(parts))
    owner = np.searchsorted(begins, runs[:, 0], side="right") - 1
    rows = pa.StructArray.from_arrays([pa.array(runs[:, 0] - begins[owner]), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])], ["start", "length", "period"])
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), rows), pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])


_found = text_function(_measure, f"struct<runs:{RUNS},collapsed:string>")


def with_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``periodicity``: all ``runs`` of each text (number of the first word, length and
    period, in words), by start, then period; and the text ``collapsed``: of each run only the
    first period is kept, and words are joined by one space."""
    return docs.withColumn("periodicity", _found(text))
