"""Near-duplicate documents through SetSketch registers.

A document is its set of word shingles. Each of many registers keeps the smallest of one random
value per shingle, truncated to an exponentially spaced scale; registers of similar sets agree
often, and the registers of a union are the smaller of both. Groups of registers are the bands in
which candidates meet, a likelihood over all registers discards pairs that only look alike, and
every link that counts is confirmed on the full sets.

Texts with equal sets form one class and are sketched once. No group of candidates is expanded
into all its pairs: first each band value's members are compared with one of them. Only members
that are still not connected then meet the others, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstar.llm import words as w
from playstar.operators.graph import connected_components

BANDS, ROWS = 36, 5  # two sets at 0.8 miss each other with a chance below one in a million
REGISTERS = BANDS * ROWS
STEP = np.log(1.001)  # of the scale
BLOCK, SEEKERS = 256, 2048  # members and visitors that are compared at a time
_DRAWS = np.random.default_rng(5).integers(0, 1 << 63, REGISTERS, np.uint64) * np.uint64(2) + np.uint64(1)


def sketches(sets: w.Words) -> np.ndarray:
    """The registers of each set: how far down the scale its smallest value lies."""
    out = np.zeros((len(sets.begins) - 1, REGISTERS), np.uint16)
    filled = np.flatnonzero(np.diff(sets.begins))
    for at in range(0, len(filled), 64):
        rows = filled[at : at + 64]
        first, last = sets.begins[rows[0]], sets.begins[rows[-1] + 1]
        begins = sets.begins[rows] - first
        for k, draw in enumerate(_DRAWS):
            least = np.minimum.reduceat((sets.hashes[first:last] * draw) >> np.uint64(11), begins)
            out[rows, k] = 1 - np.log((least.astype(float) + 0.5) / 2**53) / STEP
    return out


def may_link(a: np.ndarray, b: np.ndarray, na: np.ndarray, nb: np.ndarray, percent: int, doubt: float = 16.0) -> np.ndarray:
    """Whether pairs of sketches, of sets of these sizes, may be as similar as ``percent``.

    The likelihood of a similarity J takes into account in how many registers the one or the other
    is larger, or both are equal. Pairs go where ``percent`` is e**-doubt times less likely than
    the best J below it.
    """
    more, less = (a > b).sum(1), (a < b).sum(1)
    u, v = na / (na + nb), nb / (na + nb)

    def log_likelihood(j: np.ndarray) -> np.ndarray:
        ahead, behind = np.maximum(u - v * j, 1e-9), np.maximum(v - u * j, 1e-9)
        return more * np.log(ahead) + less * np.log(behind) + (a.shape[1] - more - less) * np.log(np.maximum(1 - ahead - behind, 1e-9))

    asked = percent / 100
    best = np.max([log_likelihood(np.full(len(more), j)) for j in np.linspace(0.01, asked, 24)], axis=0)
    return (100 * np.minimum(na, nb) >= percent * np.maximum(na, nb)) & (best - log_likelihood(np.full(len(more), asked)) < doubt)


def _kinds(sets: w.Words) -> np.ndarray:
    """A hash of each set, whatever the order of its members: the class of texts it stands for."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(w.mixed(sets.hashes), dtype=np.uint64)])
    return w.mixed(total[sets.begins[1:]] - total[sets.begins[:-1]] + np.diff(sets.begins).astype(np.uint64)).view(np.int64)


def _described(length: int):
    """Size, class and registers of each text's set."""

    def describe(texts: pa.Array) -> pa.Array:
        sets = w.shingle_sets(w.words(texts, lower=True), length)
        return w.struct(n=np.diff(sets.begins), kind=_kinds(sets), sketch=[row.tobytes() for row in sketches(sets)])

    return w.text_function(describe, "struct<n:bigint,kind:bigint,sketch:binary>")


def _registers(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint16).reshape(-1, REGISTERS)


def _band_keys(sketches: np.ndarray) -> np.ndarray:
    """A hash of each group of registers: a row for each sketch."""
    found = sketches.astype(np.uint64)
    return np.stack([w.mixed(w.runs(found[:, k : k + ROWS].ravel(), ROWS)[::ROWS] + np.uint64(k)) for k in range(0, REGISTERS, ROWS)], 1)


def _bands(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        slots = np.tile(np.arange(BANDS, dtype=np.int8), len(rows))
        yield pd.DataFrame({"band": _band_keys(_registers(rows.sketch)).ravel().view(np.int64), "slot": slots, "kind": np.repeat(rows.kind.to_numpy(), BANDS)})


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def _set(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint64)


def _packed(length: int):
    """The class and the sorted shingles of every text."""

    def pack(texts: pa.Array) -> pa.Array:
        sets = w.shingle_sets(w.words(texts, lower=True), length)
        return w.struct(kind=_kinds(sets), shingles=[sets.hashes[a:b].tobytes() for a, b in zip(sets.begins, sets.begins[1:])])

    return w.text_function(pack, "struct<kind:bigint,shingles:binary>")


def _confirmed(percent: int):
    """Links between the members of a block and the seekers that visit it."""

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        seekers, members = block[block.seeks], block[~block.seeks]
        mine, theirs = (np.frombuffer(b"".join(side.marks), np.uint32).reshape(-1, BANDS) for side in (seekers, members))
        sizes, groups, kinds, sets = members.shingles.str.len().to_numpy(), members.component.to_numpy(), members.kind.to_numpy(), members.shingles.to_numpy()
        slot, links = block.slot.iloc[0], []
        for own, seeker in zip(mine, seekers.itertuples()):
            n, shingles = len(seeker.shingles), _set(seeker.shingles)
            near = (100 * np.minimum(n, sizes) >= percent * np.maximum(n, sizes)) & (groups != seeker.component)
            near &= (theirs == own).argmax(1) == slot  # a pair that meets in several bands is compared in the first
            links += [(seeker.kind, int(kinds[k])) for k in np.flatnonzero(near).tolist() if _similar(shingles, _set(sets[k]), percent)]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return compare


def _late_links(members: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The links that comparing each band's members with its pivot has missed.

    Members of a band's largest component need no more links among each other. All others are
    seekers that meet every member. Both are cut into blocks, and each block of seekers meets each
    block of members apart, so that what is compared at a time stays the same however many texts
    share a band.
    """
    rest = members.where("kind != pivot").join(components.select(F.col("vertex").alias("kind"), "component"), "kind", "left")
    rest = rest.select("band", "slot", "kind", F.coalesce("component", "kind").alias("component"))
    counts = rest.groupBy("band", "component").agg(F.count("*").alias("c"))
    per_band = counts.groupBy("band").agg(F.max_by("component", F.struct("c", "component")).alias("largest"), F.max("c").alias("most"), F.sum("c").alias("all"), F.count("*").alias("components"))
    rest = rest.join(per_band.where("components > 1"), "band")
    blocks, crowds = F.ceil(F.col("all") / BLOCK), F.ceil((F.col("all") - F.col("most")) / SEEKERS)

    def copied(number: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), number - 1))

    at_home = rest.withColumn("block", F.pmod(F.xxhash64("kind"), blocks)).withColumn("crowd", copied(crowds)).withColumn("seeks", F.lit(False))
    seekers = rest.where("component != largest").withColumn("crowd", F.pmod(F.xxhash64("kind", F.lit(1)), crowds))
    visits = seekers.withColumn("block", copied(blocks)).withColumn("seeks", F.lit(True))
    rows = at_home.unionByName(visits).select("band", "block", "crowd", "slot", "kind", "component", "seeks")
    return rows.join(sets, "kind").groupBy("band", "block", "crowd").applyInPandas(_confirmed(percent), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    Sets are distinct runs of ``length`` lower-cased words; a shorter text is its one run of all
    words. Texts are linked if their sets have ``percent`` of their union in common, and
    ``component_id`` is the smallest key that links lead to. ``kept`` marks the document of each
    component with that key. A null, empty or blank text has no shingles and stays alone, as does
    a row without a key, which is kept. Rows that repeat a key are kept or dropped together.
    """
    described = w.settled(docs.select(key, _described(length)(text).alias("_d")).select(key, "_d.*"))
    classes = w.settled(
        described.where((F.col("n") > 0) & F.col(key).isNotNull()).groupBy("kind").agg(F.min(key).alias("first"), F.first("n").alias("n"), F.first("sketch").alias("sketch"))
    )
    bands = classes.select("kind", "sketch").mapInPandas(_bands, "band bigint, slot tinyint, kind bigint")
    shared = bands.groupBy("band").agg(F.min(F.struct(F.xxhash64("kind").alias("draw"), F.col("kind").alias("pivot"))).alias("m"), F.count("*").alias("members")).where("members > 1")
    members = w.settled(bands.join(shared.select("band", "m.pivot", "members"), "band"))

    sketch = classes.select("kind", "n", "sketch")
    other = sketch.select(F.col("kind").alias("pivot"), F.col("n").alias("_n"), F.col("sketch").alias("_sketch"))
    pairs = members.where("kind != pivot").select("kind", "pivot").distinct().join(sketch, "kind").join(other, "pivot")

    @F.pandas_udf("boolean")
    def plausible(a: pd.Series, b: pd.Series, na: pd.Series, nb: pd.Series) -> pd.Series:
        return pd.Series(may_link(_registers(a), _registers(b), na.to_numpy(), nb.to_numpy(), percent)) if len(a) else pd.Series([], dtype=bool)

    pairs = w.settled(pairs.where(plausible("sketch", "_sketch", "n", "_n")).select("kind", "pivot"))

    # The full sets of the documents that have a candidate, one for each class.
    @F.pandas_udf("binary")
    def marks(sketch: pd.Series) -> pd.Series:
        return pd.Series([row.tobytes() for row in _band_keys(_registers(sketch)).astype(np.uint32)])

    wanted = w.settled(members.select("kind").distinct().join(classes.select("kind", "first", marks("sketch").alias("marks")), "kind"))
    found = docs.select(F.col(key).alias("first"), F.col(text).alias("_text")).join(w.sent(wanted), "first")
    sets = w.settled(found.select("kind", "marks", _packed(length)("_text").alias("_s")).where("kind = _s.kind").select("kind", "marks", "_s.shingles"))

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([_similar(_set(x), _set(y), percent) for x, y in zip(a, b)], dtype=bool)

    checked = pairs.join(sets.drop("marks"), "kind").join(sets.select(F.col("kind").alias("pivot"), F.col("shingles").alias("_shingles")), "pivot")
    links = w.settled(checked.where(similar("shingles", "_shingles")).select(F.col("kind").alias("a"), F.col("pivot").alias("b")))
    links = links.union(_late_links(members, connected_components(links), sets, percent))

    components = connected_components(links).withColumnRenamed("vertex", "kind")
    names = components.join(classes, "kind").groupBy("component").agg(F.min("first").alias("name"))
    named = classes.select("kind", "first").join(components.join(names, "component"), "kind", "left")
    named = w.settled(named.select("kind", F.coalesce("name", "first").alias("name")))
    linked = described.select(key, "n", F.when((F.col("n") > 0) & F.col(key).isNotNull(), F.col("kind")).alias("kind")).join(named, "kind", "left")
    component = F.coalesce("name", key)
    return linked.select(key, F.col("n").alias("n_shingles"), component.alias("component_id"), F.coalesce(F.col(key) == component, F.lit(True)).alias("kept"))
