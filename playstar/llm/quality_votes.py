"""Text quality by the votes of similar labelled texts.

A bounded sample of labelled texts is turned into latent-semantic vectors: hashed three-byte terms and
echoed words, weighted by their rarity and reduced by a truncated singular value decomposition. The sample's
vectors go to every worker. Each document's vector is multiplied with all of them, a block of
documents at a time, so the neighbours are exact; the nearest ones vote with their similarity.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstar.llm import words as w

TERMS = 2048
ECHO = 8  # weight of the first term, which counts words that repeat the one before
BLOCK = 256


class Voters(NamedTuple):
    rarity: np.ndarray  # of each term
    axes: np.ndarray  # terms x dimensions
    vectors: np.ndarray  # labelled texts x dimensions, of length 1
    labels: np.ndarray
    weights: np.ndarray  # how many labelled rows each one stands for


def term_counts(texts: pa.Array) -> np.ndarray:
    """For each text, how often it has each term; a null or short text has none."""
    data, begins = w.text_bytes(texts)
    n = max(0, len(data) - 2)
    b = data.astype(np.uint32)
    term = (b[:n] * np.uint32(0x9E3779B1) + b[1 : n + 1] * np.uint32(0x85EBCA77) + b[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(21)
    owner = np.repeat(np.arange(len(texts)), np.diff(begins))
    whole = owner[:n] == owner[2:]
    out = np.bincount((owner[:n] * TERMS + term)[whole], minlength=len(texts) * TERMS).reshape(-1, TERMS)
    found = w.words(texts)
    again = np.zeros(len(found.hashes), np.int64)
    again[1:] = found.hashes[1:] == found.hashes[:-1]
    out[:, 0] = ECHO * w.per_text(again, found.begins)
    return out


def _length_one(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    return _length_one(np.sqrt(counts.astype(np.float32)) * rarity)


def fit(counts: np.ndarray, labels: np.ndarray, weights: np.ndarray, dimensions: int = 64) -> Voters:
    rarity = np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0))).astype(np.float32) + np.float32(0.1)
    rows = _weighted(counts, rarity)
    axes = np.random.default_rng(0).standard_normal((TERMS, dimensions), np.float32)
    for _ in range(8):  # subspace iteration
        axes, _ = np.linalg.qr(rows.T @ (rows @ axes))
    return Voters(rarity, axes, _length_one(rows @ axes), labels.astype(np.float32), weights.astype(np.float32))


def votes(texts: pa.Array, model: Voters, neighbours: int = 15) -> np.ndarray:
    """The share of label 1 among each text's neighbours, by similarity."""
    out = np.empty(len(texts))
    even = float(np.average(model.labels, weights=model.weights))
    for at in range(0, len(texts), BLOCK):
        vectors = _length_one(_weighted(term_counts(texts[at : at + BLOCK]), model.rarity) @ model.axes)
        near = vectors @ model.vectors.T
        k = min(neighbours, near.shape[1])
        top = np.argpartition(-near, k - 1, axis=1)[:, :k]
        voice = np.clip(np.take_along_axis(near, top, 1), 0, None) ** 8 * model.weights[top]
        total = voice.sum(1)
        out[at : at + BLOCK] = np.where(total > 0, (voice * model.labels[top]).sum(1) / np.where(total > 0, total, 1), even)
    return np.clip(out, 0, 1)


def learn(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality", text: str = "text", sample: int = 1500) -> Voters | None:
    """Voters from at most ``sample`` labelled texts of each label, picked by a hash of their key.

    Rows without a key or label don't count, nor do labels without a document. None if a label
    is missing altogether.
    """
    labels = labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1)).select(key, label).distinct()
    picked = [labels.where(F.col(label) == v).orderBy(F.xxhash64(key), key).limit(sample) for v in (0, 1)]
    sizes = {r[label]: r["count"] for r in labels.groupBy(label).count().collect()}
    counts = w.text_function(lambda texts: pa.array([c.tobytes() for c in term_counts(texts).astype(np.uint32)], pa.binary()), "binary")
    rows = docs.select(key, text).join(F.broadcast(picked[0].union(picked[1])), key).select(F.col(label).cast("int").alias("label"), counts(text).alias("counts")).toPandas()
    if rows.label.nunique() < 2:
        return None
    rows = rows.sort_values(["label", "counts"])  # the same model, whatever order the rows came in
    per_label = rows.label.value_counts()
    return fit(np.frombuffer(b"".join(rows.counts), np.uint32).reshape(-1, TERMS), rows.label.to_numpy(), rows.label.map(lambda v: sizes[v] / per_label[v]).to_numpy())


def with_votes(docs: DataFrame, model: Voters | None, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: label 1 likelier) and ``predicted`` (0 or 1).

    A null or empty text has no neighbours and gets the share of label 1 among all labels; without
    a model every score is 0.5. Columns of ``docs`` with these names are replaced.
    """
    docs = docs.drop("score", "predicted")
    if model is None:
        scored = docs.withColumn("score", F.lit(0.5))
    else:
        shared = docs.sparkSession.sparkContext.broadcast(model)
        score = w.text_function(lambda texts: pa.array(votes(texts, shared.value)), "double")
        scored = docs.withColumn("score", score(text))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
