"""The best documents for many text queries at once, by term statistics (integer BM25).

Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z is
lower-cased. A query is a bag of terms, and a document's score the sum of the terms' values in it.
Queries share many terms, so their sums share parts:

1. Every text is read once. What is kept of it is its length and how often it holds each term
   that any query asks for (``settled``), far less than the text. Corpus statistics come from this.
2. Terms that several queries hold side by side (terms are put in order of frequency) are added up
   in one node, nodes that are shared side by side in further nodes, until no two queries share a
   pair. This graph is planned once per block of queries and sent to all tasks.
3. A task values the terms of its documents, adds up each node once, and each query's few remaining
   nodes. It keeps the best ``most`` documents per query; the partial lists are merged.

Queries are taken in blocks of about ``BLOCK_BYTES`` of text, so that what is sent is bounded.
Every document takes part in every query. Equal scores rank by ascending ``doc_id``; documents
without an id count for the statistics and are never returned. Queries with equal id and text are
one query; null texts are empty and find nothing.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstar.llm.words import LOWER, owners, pieces, settled, span_hashes, text_bytes

BLOCK_BYTES = 1 << 22
CELLS = 1 << 22  # values that a task holds at a time

_BYTE = np.arange(256)
_IN_TERM = (_BYTE >= 128) | ((_BYTE >= 48) & (_BYTE <= 57)) | ((_BYTE >= 65) & (_BYTE <= 90)) | ((_BYTE >= 97) & (_BYTE <= 122))


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each term of each text, and where each text's terms begin."""
    data, begins = text_bytes(texts)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = _IN_TERM[data]
    first, last = inside[:-1].copy(), inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    last &= ~inside[1:]
    edges = begins[(begins > 0) & (begins < len(data))]  # a term ends with its text
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return span_hashes(LOWER[data], starts, np.flatnonzero(last) + 1), np.searchsorted(starts, begins)


class Plan(NamedTuple):
    """How the sums of a block of queries are built. Nodes are terms first, then sums of two."""

    vocabulary: np.ndarray  # sorted hashes of the terms
    steps: list[tuple[np.ndarray, np.ndarray]]  # nodes to add, a level after the other
    parts: np.ndarray  # each query's nodes, end to end
    begins: np.ndarray


def plan(queries: pa.Array) -> Plan:
    """Shared sums for ``queries``. A term that a query repeats is in several of its lists."""
    hashes, begins = terms(queries)
    vocabulary, which = np.unique(hashes, return_inverse=True)
    frequency = np.bincount(which, minlength=len(vocabulary))
    lists, owner = [], []
    for k in range(len(queries)):
        bag = Counter(which[begins[k] : begins[k + 1]].tolist())
        while bag:
            lists.append(sorted(bag, key=lambda t: (-frequency[t], t)))
            owner.append(k)
            bag = Counter({t: n - 1 for t, n in bag.items() if n > 1})
    size, steps = len(vocabulary), []
    while True:
        pairs = Counter(pair for one in lists for pair in zip(one, one[1:]))
        shared = {pair for pair, n in pairs.items() if n > 1}
        # In each list, the most shared pairs that don't overlap are taken first.
        new: dict[tuple[int, int], int] = {}
        for i, one in enumerate(lists):
            taken = set()
            for k in sorted((k for k, pair in enumerate(zip(one, one[1:])) if pair in shared), key=lambda k: (-pairs[one[k], one[k + 1]], k)):
                if not taken & {k - 1, k, k + 1}:
                    taken.add(k)
            if taken:
                merged, k = [], 0
                while k < len(one):
                    merged.append(new.setdefault((one[k], one[k + 1]), size + len(new)) if k in taken else one[k])
                    k += 1 + (k in taken)
                lists[i] = merged
        if not new:
            break
        left, right = np.array(list(new)).T
        steps.append((left, right))
        size += len(new)
    parts: list[list[int]] = [[] for _ in range(len(queries))]
    for k, one in zip(owner, lists):
        parts[k] += one
    ends = np.cumsum([0, *map(len, parts)])
    return Plan(vocabulary, steps, np.array([t for one in parts for t in one], np.int64), ends)


def scores(plan: Plan, values: np.ndarray) -> np.ndarray:
    """Every query's sum for every document, from the values of the terms (a row each)."""
    nodes = np.empty((len(values) + sum(len(left) for left, _ in plan.steps), values.shape[1]), np.int64)
    nodes[: len(values)] = values
    at = len(values)
    for left, right in plan.steps:
        np.add(nodes[left], nodes[right], out=nodes[at : at + len(left)])
        at += len(left)
    out = np.zeros((len(plan.begins) - 1, values.shape[1]), np.int64)
    for k, (start, stop) in enumerate(zip(plan.begins, plan.begins[1:])):
        nodes[plan.parts[start:stop]].sum(axis=0, out=out[k])
    return out


_COUNTED = "doc_id bigint, n bigint, terms binary, counts binary"


def _counted(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Each document's number of terms, and which of ``vocabulary`` it holds how often."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for batch in batches:
            for cut in pieces(batch["text"]):
                hashes, begins = terms(batch["text"][cut])
                at = np.searchsorted(known, hashes)
                at[at == len(known)] = 0
                hit = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
                pairs, n = np.unique(owners(begins)[hit] * max(1, len(known)) + at[hit], return_counts=True)
                owner, term = np.divmod(pairs, max(1, len(known)))
                ends = np.searchsorted(owner, np.arange(len(begins)))
                term, n = term.astype(np.int32), n.astype(np.int64)
                rows = list(zip(ends, ends[1:]))
                yield pa.record_batch([
                    batch["doc_id"][cut], pa.array(np.diff(begins)),
                    pa.array([term[a:b].tobytes() for a, b in rows], pa.binary()), pa.array([n[a:b].tobytes() for a, b in rows], pa.binary())], ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(count, _COUNTED)


def _holding(counted: DataFrame, size: int) -> np.ndarray:
    """In how many documents each term is."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["terms"].to_pylist()), np.int32), minlength=size)
        (some,) = np.nonzero(total)
        yield pa.record_batch([pa.array(some), pa.array(total[some])], ["term", "docs"])

    out = np.zeros(size, np.int64)
    for term, docs in counted.select("terms").mapInArrow(add, "term bigint, docs bigint").groupBy("term").agg(F.sum("docs")).collect():
        out[term] = docs
    return out


def _best(scored: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` best documents with a score, equal ones by id."""
    some = np.flatnonzero(scored > 0)
    if len(some) > most:
        some = some[scored[some] >= np.partition(scored[some], len(some) - most)[len(some) - most]]
    return some[np.lexsort((ids[some], -scored[some]))][:most]


def _search_block(counted: DataFrame, plan: Plan, n_docs: int, n_terms: int, most: int) -> DataFrame:
    holding = _holding(counted, len(plan.vocabulary))
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in holding.tolist()], np.int64)
    sent = counted.sparkSession.sparkContext.broadcast((plan, weight))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan, weight = sent.value
        nodes = len(weight) + sum(len(left) for left, _ in plan.steps) + len(plan.begins)
        step = max(1, CELLS // nodes)
        kept = [(np.empty(0, np.int64), np.empty(0, np.int64))] * (len(plan.begins) - 1)
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                cut = batch.slice(at, step)
                ids, n = cut["doc_id"].to_numpy(zero_copy_only=False), cut["n"].to_numpy()
                held = [np.frombuffer(b, np.int32) for b in cut["terms"].to_pylist()]
                owner = np.repeat(np.arange(len(held)), [len(h) for h in held])
                term, count = np.concatenate(held), np.frombuffer(b"".join(cut["counts"].to_pylist()), np.int64)
                m = 25 + 75 * n * n_docs // n_terms
                values = np.zeros((len(weight), len(held)), np.int64)
                values[term, owner] = weight[term] * (1_000_000_000 * count // (1000 * count + 8 * m[owner]))
                found = scores(plan, values)
                for k in np.flatnonzero(found.max(axis=1) > 0):
                    old_scores, old_ids = kept[k]
                    # Only what could still enter a full list is merged into it.
                    (new,) = np.nonzero(found[k] >= (old_scores[-1] if len(old_scores) == most else 1))
                    if len(new):
                        all_scores, all_ids = np.append(old_scores, found[k][new]), np.append(old_ids, ids[new])
                        top = _best(all_scores, all_ids, most)
                        kept[k] = all_scores[top], all_ids[top]
        query = np.repeat(np.arange(len(kept)), [len(s) for s, _ in kept])
        yield pa.record_batch([pa.array(query), pa.array(np.concatenate([i for _, i in kept])), pa.array(np.concatenate([s for s, _ in kept]))], ["query", "doc_id", "score"])

    found = counted.where("doc_id is not null").mapInArrow(rank, "query bigint, doc_id bigint, score bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def search(docs: DataFrame, queries: DataFrame, key: str = "item_id", most: int = 10) -> DataFrame:
    """The ``most`` best ``docs`` (``doc_id``, ``text``) for each of ``queries`` (``key``, ``text``)
    as ``key``, ``text`` of the query, ``rank``, ``doc_id``, ``score``."""
    spark = docs.sparkSession
    asked = settled(queries.select(key, "text").distinct().withColumn("_query", F.xxhash64(key, "text")))
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, out = 1 + size // BLOCK_BYTES, None
    for block in range(blocks):
        part = asked.where(F.pmod("_query", F.lit(blocks)) == block).orderBy("_query", key, "text").toArrow()
        if not part.num_rows:
            continue
        shared = plan(part["text"].combine_chunks())
        counted = settled(_counted(docs, shared.vocabulary))
        n_docs, n_terms = counted.where("n > 0").agg(F.count("*"), F.sum("n")).first()
        if not n_docs or not len(shared.vocabulary):
            continue
        rows = part.drop_columns(["_query"]).append_column("query", pa.array(np.arange(part.num_rows)))
        found = _search_block(counted, shared, n_docs, n_terms, most).join(F.broadcast(spark.createDataFrame(rows)), "query")
        found = found.select(key, "text", F.col("rank").cast("int").alias("rank"), "doc_id", "score")
        out = found if out is None else out.union(found)
    if out is None:
        out = asked.select(key, "text", F.lit(0).alias("rank"), F.lit(0).cast("bigint").alias("doc_id"), F.lit(0).cast("bigint").alias("score")).where("false")
    return out
