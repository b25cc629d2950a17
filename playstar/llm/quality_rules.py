"""Quality rules with a second opinion from the host.

Each text is measured once: words, symbols, repeated lines and repeated passages. The failures are
then counted per host, and a host's failure rate is drawn towards the rate of all hosts by a beta
prior fitted to them, so a host with three pages isn't judged like one with a million. At a host
whose rate stands out from those of all hosts, a document must also meet the strict limits. A clean
document meets both and is kept wherever it comes from.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstar.llm import words as w

WINDOW = 8
SYMBOLS = b"#*$%&|<>"
_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
MEASURES = "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_lines:bigint,n_dup_lines:bigint,n_repeat_words:bigint>"


class Limits(NamedTuple):
    """In hundredths: symbols of words, and repeated lines of lines."""

    symbols: int
    dup_lines: int


NORMAL, STRICT = Limits(symbols=30, dup_lines=70), Limits(symbols=10, dup_lines=50)


def _again(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values have an equal elsewhere in their text, and which have an equal before them."""
    keys = w.mixed(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, either = np.zeros((2, len(keys)), bool)
    later[order[1:][same]] = True
    either[order[:-1][same]] = True
    return either | later, later


def measure(texts: pa.Array) -> pa.Array:
    data, begins = w.text_bytes(texts)
    starts, ends = w.word_spans(data, begins)
    firsts = np.searchsorted(starts, begins)
    symbols = w.per_text(_SYMBOL[data], begins)
    inside = (data & 0xC0) != 0x80
    inside &= ~w.SPACE[data]

    owner = w.owners(firsts)
    windows = w.runs(w.span_hashes(data, starts, ends), WINDOW)
    whole = owner[: len(windows)] == owner[WINDOW - 1 :][: len(windows)]
    at = np.flatnonzero(whole)
    twice = at[_again(windows[whole], owner[at])[0]]
    cover = np.zeros(len(starts) + 1, np.int64)
    np.add.at(cover, twice, 1)
    np.add.at(cover, twice + WINDOW, -1)
    repeated = np.cumsum(cover[:-1]) > 0

    line_starts = np.unique(np.concatenate([begins[:-1], np.flatnonzero(data == 10) + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))[: len(line_starts)]
    line_ends -= data[line_ends - 1] == 10
    written = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[written], line_ends[written]
    line_begins = np.searchsorted(line_starts, begins)
    lines = w.span_hashes(data, line_starts, line_ends)
    return w.struct(
        n_words=np.diff(firsts),
        word_chars=w.per_text(inside, begins),
        n_symbols=symbols,
        n_lines=np.diff(line_begins),
        n_dup_lines=w.per_text(_again(lines, w.owners(line_begins))[1], line_begins),
        n_repeat_words=w.per_text(repeated, firsts),
    )


measures = w.text_function(measure, MEASURES)


def _beyond(limits: Limits) -> Column:
    m = F.col("_m")
    return (100 * m.n_symbols > limits.symbols * m.n_words) | (100 * m.n_dup_lines > limits.dup_lines * m.n_lines)


def host_rates(judged: DataFrame, host: str) -> DataFrame:
    """Per host: documents, failures, and ``rate``, the failure rate under a beta prior.

    ``judged`` has the columns ``host`` and ``failed``. The prior's mean is the rate of all
    documents; its weight follows from how much more the hosts differ than chance explains.
    """
    hosts = w.settled(judged.where(F.col(host).isNotNull()).groupBy(host).agg(F.count("*").alias("docs"), F.sum(F.col("failed").cast("long")).alias("failures")))
    total = hosts.agg(
        F.count("*").alias("hosts"), F.sum("docs").alias("docs"), F.sum("failures").alias("failures"),
        F.sum(F.col("docs") * F.col("docs").cast("double")).alias("squares"),
        F.sum(F.col("failures") * F.col("failures") / F.col("docs")).alias("spread"),
    ).first()
    docs = total.docs or 1
    mean = (total.failures or 0) / docs
    free = total.hosts - 1
    chance, room = mean * (1 - mean), docs - (total.squares or 0) / docs - free
    alike = ((total.spread - docs * mean**2) / chance - free) / room if chance > 0 and room > 0 else 0.0
    weight = 1 / min(max(alike, 1e-4), 0.99) - 1
    return hosts.withColumn("rate", (F.col("failures") + weight * mean) / (F.col("docs") + weight))


def with_rules(docs: DataFrame, text: str = "text", host: str = "source", most: float = 0.75) -> DataFrame:
    """``docs`` with the measures, ``base_failed``, ``host_rate`` and ``kept``.

    ``base_failed``: fewer than 20 words, or over 30% of the words in repeated passages of eight
    words. ``kept``: false for those and for documents beyond the limits. These are strict at hosts
    whose rate is more than ``most`` standard deviations of all hosts' rates above their mean, each
    host weighing as much as its documents. A null or empty text has no words and fails. A
    document without a host, or in a table where nothing failed, meets the normal limits.
    Repeated rows count once each. Columns of ``docs`` with these names are replaced.
    """
    own = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "base_failed", "host_rate", "kept"]
    docs = docs.drop(*own)
    m = F.col("_m")
    base = (m.n_words < 20) | (100 * m.n_repeat_words > 30 * m.n_words)
    measured = w.settled(docs.withColumn("_m", measures(text)).withColumn("_host", F.col(host)))
    rates = host_rates(measured.select("_host", (base | _beyond(STRICT)).alias("failed")), "_host").select("_host", "docs", F.col("rate").alias("host_rate"))
    mean = F.sum(F.col("docs") * F.col("host_rate")) / F.sum("docs")
    square = F.sum(F.col("docs") * F.col("host_rate") ** 2) / F.sum("docs")
    middle, square = rates.agg(mean, square).first() if rates.take(1) else (1.0, 1.0)
    limit = middle + most * max(square - middle**2, 0.0) ** 0.5
    return (
        measured.join(rates.drop("docs"), "_host", "left")
        .withColumn("base_failed", base)
        .withColumn("kept", ~F.when(F.col("host_rate") > limit + 1e-12, base | _beyond(STRICT)).otherwise(base | _beyond(NORMAL)))
        .select(*docs.columns, "_m.*", "base_failed", "host_rate", "kept")
    )
