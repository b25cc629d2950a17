"""Language-model scores from a log-frequency Bloom filter.

The counts of words and word pairs in the training texts are reduced to powers of two. A filter
holds, for each of them, one entry per power up to its own, so a count is read back by asking for one
entry after the other until one is missing. The filter is cut into segments by ranges of keys. It
grows with the training texts and no worker holds all of it: the distinct words and pairs of each
piece of text go to their segments, and their levels come back. Beside the model's score stands a
plain baseline from exact word counts; workers hold the common words, and only rare ones are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstar.llm import words as w

END = np.uint64(0x1E3D5F7B9A8C6E41)  # the token that ends every text
HEAD = 500_000  # common words that every worker holds, at most
PART_TOKENS = 2 << 20  # of the training texts, at most, for each segment of the filter
LEVELS = 64  # powers of two that a count can reach
PIECE = 4 << 20  # bytes of text that are counted, or ask for their counts, together
BITS, HASHES = 12, 4  # of the filter, for each entry
PAIR_SHARE = 0.2  # weight of word pairs in a word's probability


def tokens(texts: pa.Array) -> w.Words:
    """The lower-cased words of each text, then its end."""
    found = w.words(texts, lower=True)
    return w.Words(np.insert(found.hashes, found.begins[1:], END), found.begins + np.arange(len(found.begins)))


def _keys(found: w.Words) -> tuple[np.ndarray, np.ndarray]:
    """A number for each token, even, and for each token with the one before it, odd; a text's first
    token has no pair and gets 0."""
    pairs = np.zeros(len(found.hashes), np.uint64)
    pairs[1:] = w.runs(found.hashes, 2) | np.uint64(1)
    pairs[found.begins[:-1]] = 0
    return w.mixed(found.hashes) & ~np.uint64(1), pairs


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [tokens(batch.column(0)[cut]).hashes for cut in w.pieces(batch.column(0))]
        words, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *found]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "count"])


def _by_part(keys: np.ndarray, part_bits: int) -> list[slice]:
    """Where each part of the key space lies in sorted keys."""
    ends = np.searchsorted(keys, np.array([k << (64 - part_bits) for k in range(1, 1 << part_bits)], np.uint64))
    return [slice(a, b) for a, b in zip([0, *ends.tolist()], [*ends.tolist(), len(keys)])]


def _packed(keys: np.ndarray) -> bytes:
    """Sorted keys as their differences, which compress well."""
    return pa.compress(np.diff(keys, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True) if len(keys) else b""


def _unpacked(packed: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 4 * size, "zstd", asbytes=True), np.uint8) if size else np.empty(0, np.uint8)
    return np.cumsum(np.ascontiguousarray(planes.reshape(4, -1).T).view(np.uint32).ravel(), dtype=np.uint32)


def _all_unpacked(rows: pd.DataFrame) -> np.ndarray:
    return np.concatenate([np.empty(0, np.uint32), *map(_unpacked, rows["keys"], rows["size"])])


def _count_runs(part_bits: int, most: int):
    """Words and pairs as packed arrays, a row for each part of the key space: 32 bits of each key
    and, apart, the counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cut in w.pieces(batch.column(0), most):
                singles, pairs = _keys(tokens(batch.column(0)[cut]))
                keys, counts = np.unique(np.concatenate([singles, pairs[pairs > 0]]), return_counts=True)
                short, counts = _short(keys, part_bits), counts.astype(np.uint32)
                rows = [(k, at.stop - at.start, _packed(short[at]), counts[at].tobytes()) for k, at in enumerate(_by_part(keys, part_bits)) if at.start < at.stop]
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int32(), pa.int32(), pa.binary(), pa.binary()))], ["part", "size", "keys", "counts"])

    return count


def _short(keys: np.ndarray, part_bits: int) -> np.ndarray:
    """31 bits of a key below its part's, and its kind."""
    return ((keys << np.uint64(part_bits)) >> np.uint64(33) << np.uint64(1) | keys & np.uint64(1)).astype(np.uint32)


def _places(keys: np.ndarray, level: int, k: int, size: int) -> np.ndarray:
    """The bit, in a segment of ``size`` bits, that the k-th hash of an entry sets."""
    return w.mixed(keys.astype(np.uint64) * np.uint64(128) + np.uint64(level * HASHES + k + 1)) % np.uint64(size)


def _segment(rows: pd.DataFrame) -> pd.DataFrame:
    """The filter's segment for a part: 1 entry for a count of 1, 2 for 2 and 3, 3 for 4 to 7, ..."""
    keys, at = np.unique(_all_unpacked(rows), return_inverse=True)
    counts = np.bincount(at, np.frombuffer(b"".join(rows["counts"]), np.uint32), len(keys))
    levels = np.frexp(counts)[1]
    kind = (keys & np.uint32(1)) * LEVELS + levels
    held = np.stack([np.bincount(kind, minlength=2 * LEVELS), np.bincount(kind, counts, 2 * LEVELS)])
    size = 8 * max(8, -(-int(levels.sum()) * BITS // 8))
    bits = np.zeros(size, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        for k in range(HASHES):
            bits[_places(keys[levels >= level], level, k, size)] = True
    return pd.DataFrame({"part": [rows.part.iloc[0]], "bits": [np.packbits(bits, bitorder="little").tobytes()], "held": [held.ravel().tolist()]})


def build_filter(texts: DataFrame, part_bits: int) -> tuple[DataFrame, np.ndarray]:
    """The filter over ``texts``, a row for each part that has a word or pair; and the mean count of
    words (first row) and of pairs that each level stands for."""
    packed = texts.mapInArrow(_count_runs(part_bits, PIECE), "part int, size int, keys binary, counts binary")
    segments = w.settled(packed.groupBy("part").applyInPandas(_segment, "part int, bits binary, held array<double>"))
    sums = segments.select(F.posexplode("held").alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n")).collect()
    number, total = np.array([n for _, n in sorted(map(tuple, sums))] or [0.0] * 4 * LEVELS).reshape(2, 2, LEVELS)
    return segments.drop("held"), total / np.maximum(number, 1)


def levels(segment: bytes, keys: np.ndarray) -> np.ndarray:
    """The highest level up to which each key, as its part has it, has all entries."""
    bits, out, open_ = np.frombuffer(segment, np.uint8), np.zeros(len(keys), np.uint8), np.arange(len(keys))
    for level in range(1, 64):
        for k in range(HASHES):
            place = _places(keys[open_], level, k, 8 * len(bits))
            open_ = open_[(bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1]
        if not len(open_):
            break
        out[open_] = level
    return out


def _asked(part_bits: int):
    """The distinct words and pairs of a piece of text, a row for each part of the key space."""

    def ask(piece: pa.Table) -> pa.Table:
        keys = np.unique(np.concatenate(_keys(tokens(piece.column(2).combine_chunks()))))
        short = _short(keys, part_bits)
        rows = [(k, at.stop - at.start, _packed(short[at])) for k, at in enumerate(_by_part(keys, part_bits)) if at.start < at.stop]
        parts, sizes, packed = zip(*rows)
        return pa.table({"piece": pa.array([piece.column(0)[0].as_py()] * len(rows), pa.int64()), "part": pa.array(parts, pa.int32()), "size": pa.array(sizes, pa.int32()), "keys": pa.array(packed, pa.binary())})

    return ask


def _answered(asked: pd.DataFrame, segment: pd.DataFrame) -> pd.DataFrame:
    """The levels of all keys that pieces ask a segment for."""
    keys, at = np.unique(_all_unpacked(asked), return_inverse=True)
    found = (levels(segment.bits.iloc[0], keys) if len(segment) else np.zeros(len(keys), np.uint8))[at]
    ends = np.cumsum(asked["size"].to_numpy(np.int64))[:-1] if len(asked) else []
    return pd.DataFrame({"piece": asked.piece, "part": asked.part, "levels": [x.tobytes() for x in np.split(found, ends)][: len(asked)]})


class Model(NamedTuple):
    tokens: int
    discount: float  # taken from every word's count for the words not seen
    unseen: float  # the count that each of these gets, if there are as many of them as of known ones and one more
    means: np.ndarray  # the counts that levels stand for, of words and of pairs

    def log_probabilities(self, found: w.Words, levels: np.ndarray) -> np.ndarray:
        """Of every token after the one before it, to base 10; ``levels`` are those of the distinct
        words and pairs in the order of their keys."""
        singles, pairs = _keys(found)
        _, at = np.unique(np.concatenate([singles, pairs]), return_inverse=True)
        alone, together = np.split(levels[at], 2)
        counts, share = self.means[0][alone], self.word_shares(alone)
        # After a known word the next one follows from both; a text's first word stands by itself.
        known = np.zeros(len(pairs), bool)
        known[1:] = (counts[:-1] > 0) & (pairs[1:] > 0)
        (after,) = np.nonzero(known)
        both = np.minimum(self.means[1][together[after]] / counts[after - 1], 1)
        out = share.copy()
        out[after] = PAIR_SHARE * both + (1 - PAIR_SHARE) * share[after]
        return np.log10(out)

    def word_shares(self, levels: np.ndarray) -> np.ndarray:
        """The probability of words by themselves. Those of all words add up to 1."""
        return np.where(levels > 0, self.means[0][levels] - self.discount, self.unseen) / max(self.tokens, 1)

    def score(self, piece: pa.Table, answers: pa.Table) -> pa.Table:
        """The log10 probability of each text of a piece."""
        found = tokens(piece.column(2).combine_chunks())
        packed = answers.sort_by("part").column("levels").to_pylist()
        logs = self.log_probabilities(found, np.frombuffer(b"".join(packed), np.uint8))
        return pa.table({"_row": piece.column(1), "score": w.per_text(logs, found.begins)})


def _model_scores(rows: DataFrame, segments: DataFrame, part_bits: int, blocks: int, model: Model) -> DataFrame:
    """(``_row``, ``score``) for ``rows`` of a piece, a row number and a text.

    Each segment is there once for each of ``blocks`` groups of pieces, so that none has to answer
    for many more texts than it was made from.
    """
    pieces = rows.groupBy("piece")
    asked = pieces.applyInArrow(_asked(part_bits), "piece bigint, part int, size int, keys binary").withColumn("block", F.pmod(F.xxhash64("piece"), F.lit(blocks)))
    copies = segments.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))))
    answers = asked.groupBy("part", "block").cogroup(copies.groupBy("part", "block")).applyInPandas(_answered, "piece bigint, part int, levels binary")
    return pieces.cogroup(answers.groupBy("piece")).applyInArrow(lambda piece, answers: model.score(piece, answers), "_row bigint, score double")


def with_scores(docs: DataFrame, training: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Tokens are lower-cased words and an end for each text; a null text has only the end. ``training``
    has the texts to learn from in its column ``text``. ``base_score`` adds up the logarithms of
    (count + 0.1) / (all + 0.1 * (distinct + 1)); ``score`` is the model's log10 probability. With
    nothing to learn from, no token is known. Columns of ``docs`` with these names are replaced.
    """
    docs = docs.drop("n_tokens", "n_known", "train_tokens", "base_score", "score")
    texts = training.select(text)
    vocabulary = w.settled(texts.mapInArrow(_count_words, "word bigint, count bigint").groupBy("word").agg(F.sum("count").alias("count")))
    quarter = F.floor(4 * F.log2("count")).cast("int")
    sizes = vocabulary.groupBy(quarter.alias("q")).agg(F.count("*").alias("v"), F.sum("count").alias("n"), F.count_if(F.col("count") == 1).alias("once"), F.count_if(F.col("count") == 2).alias("twice"))
    sizes = sizes.toPandas().sort_values("q", ascending=False)
    total, distinct, once, twice = (int(sizes[c].sum()) for c in ("n", "v", "once", "twice"))
    common = sizes.q[sizes.v.cumsum() <= HEAD]
    head = vocabulary.where(quarter >= int(common.min() if len(common) else 1 << 20)).toPandas().astype({"word": np.int64})
    words = head.word.to_numpy().view(np.uint64)
    order = np.argsort(words)
    discount = once / (once + 2 * twice) if once else 0.5
    part_bits = (total // PART_TOKENS).bit_length()
    segments, means = build_filter(texts, part_bits)
    model = Model(total, discount, discount * max(distinct, 1) / (distinct + 1), means)
    shared = docs.sparkSession.sparkContext.broadcast((words[order], head["count"].to_numpy(np.float64)[order]))

    def look_up(texts: pa.Array, rows: pa.Array) -> pa.Array:
        (head, head_counts), found = shared.value, tokens(texts)
        at = np.minimum(np.searchsorted(head, found.hashes), max(len(head) - 1, 0))
        common = head[at] == found.hashes if len(head) else np.zeros(len(found.hashes), bool)
        logs = np.zeros(len(at))
        logs[common] = np.log10(head_counts[at[common]] + 0.1)
        ends = np.concatenate([[0], np.cumsum(~common)])[found.begins].astype(np.int32)
        return pa.StructArray.from_arrays(
            [
                pa.array(np.diff(found.begins)), pa.array(w.per_text(common, found.begins)), pa.array(w.per_text(logs, found.begins)),
                pa.array(np.full(len(texts), rows[0].as_py())),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(found.hashes[~common].view(np.int64))),
            ],
            ["n_tokens", "common", "logs", "piece", "rare"],
        )

    measure = w.text_function(look_up, "struct<n_tokens:bigint,common:bigint,logs:double,piece:bigint,rare:array<bigint>>", most=PIECE)
    scored = w.settled(docs.withColumn("_row", F.monotonically_increasing_id()).withColumn("_s", measure(text, "_row")))
    asking = scored.agg(F.sum("_s.n_tokens")).first()[0] or 0
    likely = _model_scores(scored.select("_s.piece", "_row", text), segments, part_bits, 1 + asking // max(total, PART_TOKENS), model)
    rare = scored.select("_row", F.explode("_s.rare").alias("word")).join(vocabulary, "word").groupBy("_row").agg(F.count("*").alias("_known"), F.sum(F.log10(F.col("count") + 0.1)).alias("_logs"))
    known = F.coalesce("_known", F.lit(0)) + F.col("_s.common")
    every = float(np.log10(total + 0.1 * (distinct + 1)))
    base = F.col("_s.logs") + F.coalesce("_logs", F.lit(0.0)) - (F.col("_s.n_tokens") - known) - F.col("_s.n_tokens") * every
    return scored.join(rare, "_row", "left").join(likely, "_row").select(
        *docs.columns, "_s.n_tokens", known.alias("n_known"), F.lit(total).cast("bigint").alias("train_tokens"), base.alias("base_score"), likely.score
    )
