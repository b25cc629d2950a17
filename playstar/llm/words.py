"""Words, lines and word sequences of many texts at once, as 64-bit hashes in NumPy arrays.

A word is a run of characters other than the six ASCII white-space ones. A hash is a polynomial
over the UTF-8 bytes, so all words of a batch come out of one running sum; no Python object is
made per word. Two different words share a hash with a chance of about 2**-64.

:func:`pieces` bounds the memory that a batch needs, whatever the lengths of its texts.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstar.session import shared_dir

PIECE_BYTES = 1 << 20
BLOCK = 1 << 20  # bytes hashed at a time

_BYTE = np.arange(256)
SPACE = (_BYTE == 32) | ((_BYTE >= 9) & (_BYTE <= 13))
LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE).astype(np.uint8)

_LETTER = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64, endpoint=False)
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_UNBASE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, BLOCK + 1), _powers(_UNBASE, BLOCK + 1)


class Words(NamedTuple):
    hashes: np.ndarray  # of every word, in order
    begins: np.ndarray  # where each text's words begin, then the number of words


def settled(df: DataFrame) -> DataFrame:
    """``df`` written once under the folder that all executors share, and read back.

    Later jobs start from the files, so a lost executor costs only its own tasks, and the
    planner knows the table's real size when it chooses a join.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/settled-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sent(table: DataFrame, most: int = 500_000) -> DataFrame:
    """A settled table, marked to be sent to all workers if it has at most ``most`` rows. A larger
    one is left to the planner, which moves both sides of a join."""
    return F.broadcast(table) if table.count() <= most else table


def pieces(texts: pa.Array, most: int = PIECE_BYTES) -> Iterator[slice]:
    """Slices of at most ``most`` bytes of text, or of one longer text."""
    sizes = pc.fill_null(pc.binary_length(texts), 0)
    ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield slice(start, stop)
        start = stop


def text_function(measure: Callable[..., pa.Array], returns: str, after: Callable[[], None] = lambda: None, most: int = PIECE_BYTES) -> Callable[..., Column]:
    """A column function out of ``measure``, which takes an array of texts (and arrays of other
    columns beside it) and gives as many results of the SQL type ``returns``. It gets at most
    ``most`` bytes of text at a time, or one longer text.

    Spark keeps the other columns of a row to itself: only the arguments travel to Python. It
    is marked as nondeterministic so that a filter on its result doesn't compute it twice.
    ``after`` runs at the end of each task, to let go of what a worker would else keep while idle.
    """

    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        try:
            for batch in batches:
                for cut in pieces(batch[0], most):
                    yield measure(*(column[cut] for column in batch))
        finally:
            after()
            pa.default_memory_pool().release_unused()

    def run_one(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from run((batch,) for batch in batches)

    return lambda *columns: F.arrow_udf(run if len(columns) > 1 else run_one, returns).asNondeterministic()(*columns)


def struct(**columns: np.ndarray) -> pa.StructArray:
    """Arrays of equal length as one array of structs."""
    return pa.StructArray.from_arrays([pa.array(c) for c in columns.values()], list(columns))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and where each text begins; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, begins, data = texts.buffers()
    begins = np.frombuffer(begins, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[begins[0] : begins[-1]], begins - begins[0]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """The hashes with every bit depending on every other."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes from each start to its end; the spans are in order and apart."""
    out = np.zeros(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        stop = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK, side="right")))
        left, right = int(starts[at]), int(ends[stop - 1])
        if right - left > BLOCK:  # one long span, a block after the other
            total = 0
            for k in range(left, right, BLOCK):
                part = _LETTER[data[k : min(k + BLOCK, right)]]
                total = (total * int(_UP[BLOCK]) + int((part * _UP[: len(part)]).sum())) % (1 << 64)
            out[at] = total
        else:
            sums = np.zeros(right - left + 1, np.uint64)
            np.cumsum(_LETTER[data[left:right]] * _UP[: right - left], out=sums[1:])
            a, b = starts[at:stop] - left, ends[at:stop] - left
            out[at:stop] = (sums[b] - sums[a]) * _DOWN[a]
        at = stop
    return mixed(out)


def word_spans(data: np.ndarray, text_begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words start and end; a word ends with its text."""
    inside = ~SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = text_begins[(text_begins > 0) & (text_begins < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def words(texts: pa.Array, lower: bool = False) -> Words:
    """The words of all texts; ``lower`` turns A-Z into a-z first."""
    data, text_begins = text_bytes(texts)
    starts, ends = word_spans(data, text_begins)
    return Words(span_hashes(LOWER[data] if lower else data, starts, ends), np.searchsorted(starts, text_begins))


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for every ``length`` consecutive words, whichever texts they are in."""
    n = max(0, len(hashes) - length + 1)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out += hashes[k : k + n] * _UP[k + 1]
    return mixed(out)


def per_text(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The sum of ``values`` over each text."""
    totals = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=totals[1:])
    return totals[begins[1:]] - totals[begins[:-1]]


def owners(begins: np.ndarray) -> np.ndarray:
    """For each word, the index of its text."""
    return np.repeat(np.arange(len(begins) - 1), np.diff(begins))


def shingle_sets(found: Words, length: int = 2) -> Words:
    """Each text's distinct runs of ``length`` words, sorted; of a shorter text its one run of all
    words, and of a text without words nothing."""
    n = np.diff(found.begins)
    owner = owners(found.begins)
    all_runs = runs(found.hashes, length)
    whole = owner[: len(all_runs)] == owner[length - 1 :]
    hashes, owner = all_runs[whole], owner[: len(all_runs)][whole]
    if len(short := np.flatnonzero((n > 0) & (n < length))):
        ends = [runs(found.hashes[found.begins[k] : found.begins[k + 1]], int(n[k]))[0] for k in short]
        hashes, owner = np.append(hashes, np.array(ends, np.uint64)), np.append(owner, short)
    order = np.lexsort((hashes, owner)) if len(short) else np.argsort(hashes, kind="stable")
    if not len(short):
        order = order[np.argsort(owner[order], kind="stable")]
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return Words(hashes[new], np.searchsorted(owner[new], np.arange(len(n) + 1)))
