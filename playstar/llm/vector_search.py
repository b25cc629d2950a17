"""The nearest vectors of many query vectors, by inner product, from a forest of hash prefixes.

Each task builds forests over blocks of its own rows; no vector is shuffled. A tree gives every
row a string of ``BITS`` random-hyperplane bits and holds these sorted, so that all rows that share
a prefix lie side by side. A query goes down every tree to its longest matches and comes up again
in all trees at once:

1. up to the deepest level at which its prefixes hold ``FIRST * most`` rows or more, counted in
   each tree. These are compared exactly, which shows how near the ``most``-th neighbour is at least;
2. up by ``STEP`` levels at a time, until a row that near would be missed by all trees with a chance
   of ``MISS`` at most. Nothing is cut off on the way: every row of a prefix is compared.

A level whose prefixes hold a large part of a block costs more than the whole block. Such queries
end at the root and see all its rows. That is the rule for vectors without structure, such as
random ones, whose neighbours are hardly nearer than the rest: no index of this kind helps there.

Long vectors have large inner products at any angle. So rows get one more component that brings all
of a block to the same length, which leaves products with queries as they are.

Vectors that are null, empty, zero or hold null or non-finite numbers take no part, nor do rows
without an id; only vectors of equal length are compared. A query finds no row of its own id; of
several queries with one id, the smallest vector counts. Equal rows with one id count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstar.llm.words import settled

TREES, BITS, MISS = 32, 32, 0.05
FIRST, STEP = 8, 2
BLOCK_BYTES = 1 << 24  # of 4-byte numbers in a forest
QUERY_BYTES = 1 << 25  # of queries sent at a time
CELLS = 1 << 20  # comparisons held at a time
DEAR = 8  # comparing a scattered row costs about as much as this many rows in a scan


class Nearest:
    """The best rows so far of some queries."""

    def __init__(self, keys: np.ndarray, most: int):
        self.keys, self.most = keys, most
        self.query, self.row, self.score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        self.least = np.full(len(keys), -np.inf)  # the score to reach

    def add(self, query: np.ndarray, row: np.ndarray, score: np.ndarray) -> None:
        new = (score >= self.least[query]) & (row != self.keys[query])
        touched = np.zeros(len(self.keys), bool)
        touched[query[new]] = True
        old = touched[self.query]
        q, r, s = (np.concatenate(pair) for pair in ((self.query[old], query[new]), (self.row[old], row[new]), (self.score[old], score[new])))
        order = np.lexsort((r, -s, q))
        q, r, s = q[order], r[order], s[order]
        new = np.ones(len(q), bool)  # a row may be met again, on another level
        new[1:] = (q[1:] != q[:-1]) | (r[1:] != r[:-1]) | (s[1:] != s[:-1])
        q, r, s = q[new], r[new], s[new]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        self.least[q[rank == self.most - 1]] = s[rank == self.most - 1]
        kept = rank < self.most
        self.query, self.row, self.score = (np.concatenate(pair) for pair in ((self.query[~old], q[kept]), (self.row[~old], r[kept]), (self.score[~old], s[kept])))


def _codes(vectors: np.ndarray) -> np.ndarray:
    """A string of bits per tree for every vector, as a number."""
    planes = np.random.default_rng(7).standard_normal((vectors.shape[1], TREES * BITS), np.float32)
    out = np.empty((len(vectors), TREES), np.uint64)
    for at in range(0, len(vectors), 1 << 12):
        bits = np.packbits(vectors[at : at + (1 << 12)] @ planes > 0, axis=1)
        out[at : at + (1 << 12)] = bits.view(">u4")
    return out


class Forest:
    def __init__(self, keys: np.ndarray, vectors: np.ndarray):
        self.keys, self.vectors = keys, vectors
        squares = np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64)
        self.longest = float(np.sqrt(squares.max()))
        level = np.sqrt(np.maximum(self.longest**2 - squares, 0)).astype(np.float32)
        codes = _codes(np.column_stack((vectors, level)))
        self.order = np.argsort(codes, axis=0)
        self.codes = np.ascontiguousarray(np.take_along_axis(codes, self.order, axis=0).T)

    def matches(self, codes: np.ndarray, up: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """In each tree, the first and last place that share all but the last ``up`` bits."""
        up = up.astype(np.uint64)
        low = (codes >> up[:, None]) << up[:, None]
        high = low + (np.uint64(1) << up)[:, None]
        first, last = np.empty(codes.shape, np.int64), np.empty(codes.shape, np.int64)
        for t, tree in enumerate(self.codes):
            first[:, t], last[:, t] = np.searchsorted(tree, low[:, t]), np.searchsorted(tree, high[:, t])
        return first, last

    def compare(self, found: Nearest, vectors: np.ndarray, query: np.ndarray, place: np.ndarray) -> None:
        """Exact products, each summed in the same order wherever it is computed."""
        for at in range(0, len(query), 1 << 16):
            q, p = query[at : at + (1 << 16)], place[at : at + (1 << 16)]
            found.add(q, self.keys[p], (vectors[q].astype(np.float64) * self.vectors[p]).sum(axis=1))

    def search(self, found: Nearest, vectors: np.ndarray, codes: np.ndarray) -> None:
        length = np.sqrt(np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64))
        # The fewest bits to leave out for enough rows, by halving.
        low, high = np.zeros(len(codes), np.int64), np.full(len(codes), BITS)
        while (low < high).any():
            middle = (low + high) // 2
            first, last = self.matches(codes, middle)
            enough = (last - first).sum(axis=1) >= FIRST * found.most
            high, low = np.where(enough, middle, high), np.where(enough | (low >= high), low, middle + 1)
        up, some = high, np.arange(len(codes))
        while len(some):
            whole = self._visit(found, vectors, codes, some, up[some])
            up[some[whole]] = BITS
            # A row at the angle of the last neighbour shares a bit with this chance.
            angle = np.arccos(np.clip(np.maximum(found.least, -1e300) / (length * self.longest), -1, 1))
            share = np.clip(1 - angle / np.pi, 1e-9, 1 - 1e-9)
            needed = BITS - np.minimum(BITS, np.log(1 - MISS ** (1 / TREES)) / np.log(share)).astype(np.int64)
            (some,) = np.nonzero(needed > up)
            up[some] = np.minimum(needed[some], up[some] + STEP)

    def _visit(self, found: Nearest, vectors: np.ndarray, codes: np.ndarray, some: np.ndarray, up: np.ndarray) -> np.ndarray:
        """Compare ``some`` queries with all rows of their prefixes, or, as returned, of the block."""
        first, last = self.matches(codes[some], up)
        size = (last - first).sum(axis=1)
        scattered = size * DEAR < len(self.keys)
        self._scan(found, vectors, some[~scattered])
        some, first, size, lengths = some[scattered], first[scattered], size[scattered], (last - first)[scattered]
        ends = np.cumsum(size)
        at = 0
        while at < len(some):
            stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + CELLS, side="right")))
            n = lengths[at:stop].ravel()
            place = np.repeat(first[at:stop].ravel() - np.cumsum(n) + n, n) + np.arange(n.sum())
            tree = np.repeat(np.tile(np.arange(TREES), stop - at), n)
            query = np.repeat(np.repeat(some[at:stop], TREES), n)
            pair = np.unique(query * len(self.keys) + self.order[place, tree])
            self.compare(found, vectors, *np.divmod(pair, len(self.keys)))
            at = stop
        return ~scattered

    def _scan(self, found: Nearest, vectors: np.ndarray, some: np.ndarray) -> None:
        """Compare ``some`` queries with all rows: roughly first, then the best exactly."""
        n, most = len(self.keys), found.most + 1  # one may be the query itself
        step = max(1, CELLS // n)
        for at in range(0, len(some), step):
            query = some[at : at + step]
            rough = vectors[query] @ self.vectors.T
            error = vectors.shape[1] * 2.0**-22 * self.longest * np.sqrt(np.einsum("ij,ij->i", vectors[query], vectors[query]))
            least = found.least[query]
            if n > most:
                least = np.maximum(least, np.partition(rough, n - most, axis=1)[:, n - most] - error)
            which, place = np.nonzero(rough >= (least - error)[:, None])
            self.compare(found, vectors, query[which], place)


def _by_length(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors, apart for each number of components."""
    vectors = batch["vector"].combine_chunks() if isinstance(batch, pa.Table) else batch["vector"]
    keys, sizes = batch["key"].to_numpy(), np.diff(vectors.offsets.to_numpy())
    for size in np.unique(sizes):
        (some,) = np.nonzero(sizes == size)
        yield keys[some], vectors.take(pa.array(some)).flatten().to_numpy().reshape(-1, size)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of one vector length, ``BLOCK_BYTES`` at a time."""
    waiting: dict[int, list] = {}
    for batch in batches:
        for keys, vectors in _by_length(batch):
            parts = waiting.setdefault(vectors.shape[1], [])
            parts.append((keys, vectors))
            if sum(v.nbytes for _, v in parts) >= BLOCK_BYTES:
                yield tuple(map(np.concatenate, zip(*waiting.pop(vectors.shape[1]))))
    for parts in waiting.values():
        yield tuple(map(np.concatenate, zip(*parts)))


def _usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    sound = F.expr("forall(vector, x -> x is not null and x > float('-inf') and x < float('inf')) and exists(vector, x -> x != 0)")
    return vectors.select(F.col(key).cast("bigint").alias("key"), F.col(vector).cast("array<float>").alias("vector")).where(F.col("key").isNotNull() & F.col("vector").isNotNull()).where(sound)


def nearest(vectors: DataFrame, queries: DataFrame, most: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``key`` and ``score`` of the ``most`` rows of ``vectors`` that are
    nearest to each of ``queries``; equal scores rank by ``key``."""
    rows = _usable(vectors, key, vector)
    asked = settled(_usable(queries, key, vector).groupBy("key").agg(F.min("vector").alias("vector")))
    size = asked.agg(F.sum(4 * F.size("vector"))).first()[0] or 0
    blocks, out = 1 + size // QUERY_BYTES, None
    for block in range(blocks):
        found = _nearest_of(rows, asked.where(F.pmod(F.xxhash64("key"), F.lit(blocks)) == block).toArrow(), most)
        out = found if out is None else out.union(found)
    # Each task sends at most ``most`` rows per query.
    best = out.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_set(F.struct((-F.col("score")).alias("far"), "row"))), 1, most).alias("best"))
    ranked = best.select("query_id", F.posexplode("best").alias("rank", "best"))
    return ranked.select("query_id", (F.col("rank") + 1).alias("rank"), F.col("best.row").alias(key), (-F.col("best.far")).alias("score"))


def _nearest_of(rows: DataFrame, asked: pa.Table, most: int) -> DataFrame:
    """The best rows of each partition for one block of queries."""
    sent = rows.sparkSession.sparkContext.broadcast({v.shape[1]: (k, v) for k, v in _by_length(asked)})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, codes = {}, {}
        for keys, vectors in _blocks(batches):
            size = vectors.shape[1]
            if size not in sent.value:
                continue
            asked_keys, asked_vectors = sent.value[size]
            if size not in found:
                found[size] = Nearest(asked_keys, most)
                codes[size] = _codes(np.column_stack((asked_vectors, np.zeros(len(asked_keys), np.float32))))
            Forest(keys, vectors).search(found[size], asked_vectors, codes[size])
        for best in found.values():
            yield pa.record_batch([pa.array(best.keys[best.query]), pa.array(best.row), pa.array(best.score)], ["query_id", "row", "score"])

    return rows.mapInArrow(search, "query_id bigint, row bigint, score double")
