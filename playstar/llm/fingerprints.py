"""Document fingerprints from spot signatures.

Common words such as "the" or "der" are found all over running text. Each of them is an anchor, and
the two content words after it form a chain. Where a text has no such words, as in tables and other
languages, chosen words cut it into chains that leave nothing out. The hashed chains of a text are its
signature; moving, cutting or adding a passage changes only the chains in it. Two signatures are compared by their
Jaccard similarity, which their lengths alone bound from above.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstar.llm import words as w

#: Common words of English, German, French and Spanish.
ANCHORS = """
a an and are as at be but by for from had has have he her his in is it its not of on or she that the their they this to was were which will with
als am auf aus bei das dass dem den der des die ein eine einer es für hat ich im ist mit nicht sich sie sind und von war werden wie zu
au aux avec ce ces dans de des du elle en est et il la le les leur mais ne ou par pas plus pour que qui sa se ses son sont sur un une
al como con del el ella era esta este fue las lo los más no para pero por se su sus una y
""".split()
_ANCHOR = np.unique(w.words(pa.array(ANCHORS)).hashes)
_MARK = np.isin(np.arange(256), np.frombuffer(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", np.uint8))
SPARSE = 8  # words in a row without an anchor that are cut into chains of their own
BITS = 24  # of a chain's hash, four characters in a fingerprint


def _anchors(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which words are anchors, whatever punctuation is around them."""
    mark = _MARK[data]
    for lead, after, length in ((0xC2, None, 2), (0xE2, 0x80, 3), (0xE3, 0x80, 3)):  # such as «, “ and 「
        at = np.flatnonzero(data == lead)
        at = at if after is None else at[data[at + 1] == after]
        for k in range(length):
            mark[at + k] = True
    letters = np.flatnonzero(~mark & ~w.SPACE[data])
    first, last = np.searchsorted(letters, starts), np.searchsorted(letters, ends)
    marked = np.flatnonzero((last > first) & (mark[starts] | mark[ends - 1]))
    plain = hashes.copy()
    plain[marked] = w.span_hashes(data, letters[first[marked]], letters[last[marked] - 1] + 1)
    return np.isin(plain, _ANCHOR)


def _sparse_chains(found: w.Words, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text and the hash of each chain in passages without anchors.

    A passage is at least ``SPARSE`` words long, or a whole text. About every fourth word begins a
    chain, by its own hash, and a chain goes on to the next one's first word.
    """
    owner, n = w.owners(found.begins), np.diff(found.begins)
    new_text = np.zeros(len(owner) + 1, bool)
    new_text[found.begins] = True
    edge = new_text[:-1].copy()
    edge[1:] |= anchor[1:] != anchor[:-1]
    begins = np.flatnonzero(edge)
    lengths = np.diff(begins, append=len(owner))
    sparse = np.repeat(~anchor[begins] & ((lengths >= SPARSE) | (lengths == n[owner[begins]])), lengths)
    after = np.where(new_text[1:], np.uint64(0), np.append(found.hashes[1:], np.uint64(0))[: len(owner)])
    starts = np.flatnonzero(edge | (found.hashes & np.uint64(3) == 0))
    chains = w.mixed(np.add.reduceat(w.mixed(found.hashes * np.uint64(3) + after), starts)) if len(starts) else found.hashes
    return owner[starts[sparse[starts]]], chains[sparse[starts]]


def signatures(texts: pa.Array) -> w.Words:
    """The distinct hashed chains of each text, sorted.

    The first two words of a text are a chain too, whatever they are, so every text with a word
    has one. A chain at the end of a text may be a single word.
    """
    data, text_begins = w.text_bytes(texts)
    data = w.LOWER[data]
    word_starts, word_ends = w.word_spans(data, text_begins)
    found = w.Words(w.span_hashes(data, word_starts, word_ends), np.searchsorted(word_starts, text_begins))
    anchor = _anchors(data, word_starts, word_ends, found.hashes)
    owner = w.owners(found.begins)
    n = np.diff(found.begins)

    def chains(first: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The text and the hash of two words in ``place``, or of one if the next is elsewhere."""
        both = place[np.minimum(first + 1, len(place) - 1)]
        same = (first + 1 < len(place)) & (owner[both] == owner[place[first]])
        return owner[place[first]], w.mixed(found.hashes[place[first]] * np.uint64(3) + np.where(same, found.hashes[both], np.uint64(0)))

    content = np.flatnonzero(~anchor)
    spots = np.flatnonzero(anchor)
    first = np.searchsorted(content, spots)
    spots, first = spots[first < len(content)], first[first < len(content)]
    first = first[owner[content[first]] == owner[spots]]
    starts = found.begins[:-1][n > 0]
    of, hashes = map(np.concatenate, zip(chains(first, content), chains(starts, np.arange(len(owner))), _sparse_chains(found, anchor)))
    keys = of.astype(np.uint64) << np.uint64(BITS) | hashes >> np.uint64(64 - BITS)
    keys = np.unique(keys)
    return w.Words(keys & np.uint64((1 << BITS) - 1), np.searchsorted(keys >> np.uint64(BITS), np.arange(len(n) + 1)))


def likeness(a: w.Words, b: w.Words, least: float = 0.0) -> np.ndarray:
    """The Jaccard similarity of each pair of signatures; two empty ones are alike. Pairs whose
    lengths rule out ``least`` get 0 without a comparison."""
    na, nb = np.diff(a.begins), np.diff(b.begins)
    open_ = np.minimum(na, nb) >= least * np.maximum(na, nb)
    left = (w.owners(a.begins).astype(np.uint64) << np.uint64(BITS) | a.hashes)[np.repeat(open_, na)]
    right = w.owners(b.begins).astype(np.uint64) << np.uint64(BITS) | b.hashes
    at = np.minimum(np.searchsorted(right, left), max(len(right) - 1, 0))
    both = np.bincount((left >> np.uint64(BITS)).astype(np.int64)[right[at] == left] if len(right) else [], minlength=len(na))
    union = na + nb - both
    return np.where(open_, np.where(union > 0, both / np.maximum(union, 1), 1.0), 0.0)


def written(found: w.Words) -> pa.Array:
    """The signatures as text: four characters for each chain."""
    three = found.hashes.astype(">u4").view(np.uint8).reshape(-1, 4)[:, 1:].tobytes()
    ends = (found.begins * 3).tolist()
    return pa.array([base64.b64encode(three[a:b]).decode() for a, b in zip(ends, ends[1:])], pa.string())


def with_successor(docs: DataFrame, key: str = "doc_id", text: str = "text", parts: int | None = None) -> DataFrame:
    """(``key``, ``text``, ``_part``, ``_guest``) such that each row's successor by ascending key is in
    its own part; the last row's is the first one. Guests are only there to be successors.

    The parts are cut at keys that exist, and a part's first row is copied to the part before.
    """
    parts = parts or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*[F.lit(k / parts) for k in range(1, parts)]) if parts > 1 else F.array(F.lit(0.5))
    low, cuts = docs.agg(F.min(F.coalesce(key, F.lit(-(1 << 63)))), F.percentile_approx(key, shares, 100 * parts)).first()
    cuts = np.array(sorted({c for c in cuts or [] if c != low}), np.int64)

    @F.arrow_udf("array<struct<part:int,guest:boolean>>")
    def places(keys: pa.Array) -> pa.Array:
        keys = pc.fill_null(keys, -(1 << 63)).to_numpy()
        part = np.searchsorted(cuts, keys, side="right")
        first = np.isin(keys, cuts) | (keys == low)
        rows = [[(p, False), ((p - 1) % (len(cuts) + 1), True)] if f else [(p, False)] for p, f in zip(part.tolist(), first.tolist())]
        return pa.array([[{"part": p, "guest": g} for p, g in row] for row in rows], pa.list_(pa.struct([("part", pa.int32()), ("guest", pa.bool_())])))

    placed = docs.select(key, text, F.explode(places(F.col(key).cast("bigint"))).alias("_at"))
    return placed.select(key, text, F.col("_at.part").alias("_part"), F.col("_at.guest").alias("_guest"))


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        rows = table.to_batches()[0] if len(table) else batch
        if not len(rows):
            continue
        held = rows.slice(len(rows) - 1)
        for cut in w.pieces(rows.column(1)[: len(rows) - 1]):
            some = rows.slice(cut.start, cut.stop - cut.start + 1)
            own = np.flatnonzero(~some.column(3)[:-1].to_numpy(zero_copy_only=False))
            if not len(own):
                continue
            texts = [t or "" for t in some.column(1).to_pylist()]
            edited = [texts[k][: len(texts[k]) - len(texts[k]) // 4] + texts[k + 1][: len(texts[k]) // 4] for k in own.tolist()]
            mine = signatures(pa.array([texts[k] for k in own.tolist()], pa.string()))
            after = signatures(pa.array([texts[k + 1] for k in own.tolist()], pa.string()))
            changed = signatures(pa.array(edited, pa.string()))
            yield pa.RecordBatch.from_arrays(
                [
                    some.column(0).take(pa.array(own)), pa.array([len(texts[k]) for k in own.tolist()], pa.int64()),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]), written(mine), written(changed),
                    pa.array(likeness(mine, changed)), pa.array(likeness(mine, after)),
                ],
                ["key", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )


def edit_test(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How the fingerprint of every text holds against an edit, and against another text.

    The edit replaces the last quarter of a text by the start of the next document's. Returns
    ``key``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next``. A null text counts as empty and has an empty fingerprint. Null keys come
    first; rows that share a key follow each other in any fixed order.
    """
    parts = with_successor(docs, key, text)
    sorted_ = parts.repartition("_part").sortWithinPartitions("_part", "_guest", key, F.xxhash64(text))
    kind = docs.schema[key].dataType.simpleString()
    found = sorted_.mapInArrow(_compared, f"key {kind}, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
    return found.withColumnRenamed("key", key)
