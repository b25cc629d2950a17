"""Byte-level BPE encoding and decoding by speculation.

For each distinct piece of text (a word with its leading blank, a run of digits, ...) the longest
vocabulary entries are taken greedily from the left. Such a guess is the exact BPE result if and
only if every two neighbouring tokens are compatible: encoding their joined bytes gives the same
two tokens. All neighbours of a batch are tested together against the verdicts known so far, and
only pieces with an incompatible pair go through the merges.
"""

from __future__ import annotations

import json
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from playstar.llm.words import owners, per_text, text_function

#: How byte-level tokenizers cut a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Bytes of chunks that a Python worker remembers before it starts afresh; each counts for ENTRY more.
REMEMBERED, ENTRY = 32 << 20, 150
#: Longest piece, in bytes, that is coded together with others.
SHORT = 48
NEVER = 1 << 30
#: Marks a text's first chunk, which no blank comes before.
FIRST = "\0"


def _byte_letters() -> dict[str, int]:
    """The vocabulary file's letter for each byte: visible Latin-1 characters stand for
    themselves, all others for the code points from 256 on."""
    visible = {b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Ragged:
    """Many short rows in one array."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray):
        self.values, self.sizes = values, sizes.astype(np.int64)
        self.begins = np.cumsum(self.sizes) - self.sizes

    def __add__(self, other: Ragged) -> Ragged:
        return Ragged(np.concatenate([self.values, other.values]), np.concatenate([self.sizes, other.sizes]))

    def take(self, rows: np.ndarray) -> Ragged:
        sizes = self.sizes[rows]
        ends = np.cumsum(sizes)
        shift = np.repeat(self.begins[rows] - (ends - sizes), sizes)
        return Ragged(self.values[shift + np.arange(len(shift))], sizes)

    def merged_rows(self, per_row: np.ndarray) -> Ragged:
        """The same values in fewer rows, the next of which takes ``per_row`` rows."""
        ends = np.concatenate([[0], np.cumsum(self.sizes)])[np.cumsum(per_row)]
        return Ragged(self.values, np.diff(ends, prepend=0))


def _ragged(rows: list[bytes]) -> Ragged:
    return Ragged(np.frombuffer(b"".join(rows), np.uint8), np.fromiter(map(len, rows), np.int64, len(rows)))


class Bpe:
    """One vocabulary file, and the codes of the pieces and chunks met so far."""

    def __init__(self, spec: dict):
        letters = _byte_letters()
        vocabulary = spec["model"]["vocab"]
        ids = {bytes(letters[c] for c in piece): k for piece, k in vocabulary.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        spelling = {k: piece for piece, k in ids.items()} | {k: text.encode() for text, k in self.special.items()}
        self.spelling = _ragged([spelling.get(k, b"") for k in range(max(spelling) + 1)])
        self.rank_of: dict[int, int] = {}
        targets = []
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.rank_of.setdefault((vocabulary[left] << 32) | vocabulary[right], rank)
            targets.append(vocabulary[left + right])
        self.targets = np.array(targets, np.int64)
        self.pairs = np.array([*sorted(self.rank_of), 1 << 62], np.int64)
        self.ranks = np.array([self.rank_of.get(pair, NEVER) for pair in self.pairs.tolist()], np.int64)
        self.byte_ids = np.array([ids[bytes([b])] for b in range(256)], np.int64)
        self.split = regex.compile(SPLIT)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")

        # The entries that their own bytes merge into, as a tree with a step for each byte.
        entries = [e for e in ids if len(e) <= SHORT]
        codes = self.merged(_ragged(entries))
        steps: dict[int, int] = {}
        token = [-1]
        for k, e in enumerate(entries):
            if codes.sizes[k] == 1 and codes.values[codes.begins[k]] == ids[e]:
                node = 0
                for b in e:
                    node = steps.setdefault((node << 8) | b, len(token))
                    if node == len(token):
                        token.append(-1)
                token[node] = ids[e]
        self.steps = np.array([*sorted(steps), 1 << 62], np.int64)
        self.node = np.array([steps.get(s, 0) for s in self.steps.tolist()], np.int64)
        self.token = np.array(token, np.int64)
        self.forget()

    def forget(self) -> None:
        self.remembered = 0
        self.compatible: dict[int, bool] = {}
        self.piece_at = {text: k for k, text in enumerate(self.special)}
        self.piece_codes = Ragged(np.array([*self.special.values()], np.int32), np.ones(len(self.special)))
        self.chunk_at: dict[str, int] = {}
        self.chunk_codes = Ragged(np.empty(0, np.int32), np.empty(0))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = np.where((left < 0) | (right < 0), -1, (left << 32) | right)
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.ranks[at], NEVER)

    def merged(self, pieces: Ragged) -> Ragged:
        """The exact BPE results: the earliest merge first, from the left. A row for each piece of
        similar length, one merge per row and step."""
        order = np.argsort(pieces.sizes, kind="stable")
        out = Ragged(np.empty(0, np.int32), np.empty(0))
        for at in range(0, len(order), 4096):
            some = pieces.take(order[at : at + 4096])
            columns = np.arange(int(some.sizes.max()) + 2)  # an empty column on either side
            ids = np.full((len(some.sizes), len(columns)), -1, np.int64)
            ids[(columns > 0) & (columns <= some.sizes[:, None])] = self.byte_ids[some.values]
            ranks = np.full(ids.shape, NEVER, np.int64)
            ranks[:, :-1] = self._rank(ids[:, :-1], ids[:, 1:])
            done, rows = ids.copy(), np.arange(len(ids))
            while len(rows):
                k = ranks.argmin(1)
                best = ranks[np.arange(len(rows)), k]
                if (ended := best == NEVER).any():
                    done[rows[ended]] = ids[ended]
                    ids, ranks, rows, k, best = (x[~ended] for x in (ids, ranks, rows, k, best))
                line = np.arange(len(rows))
                source = np.minimum(columns + (columns > k[:, None]), len(columns) - 1)
                ids, ranks = np.take_along_axis(ids, source, 1), np.take_along_axis(ranks, source, 1)
                ids[line, k] = self.targets[best]
                ranks[line, k] = self._rank(ids[line, k], ids[line, k + 1])
                ranks[line, k - 1] = self._rank(ids[line, k - 1], ids[line, k])
            out += Ragged(done[done >= 0].astype(np.int32), (done >= 0).sum(1))
        return out.take(np.argsort(order, kind="stable"))

    def merged_long(self, piece: bytes) -> list[int]:
        """The same for one piece of any length, with a heap of merges and links between neighbours."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        n, rank = len(ids), self.rank_of
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(rank[pair], k, pair) for k in range(n - 1) if (pair := (ids[k] << 32) | ids[k + 1]) in rank]
        heapify(heap)
        while heap:
            r, k, pair = heappop(heap)
            right = after[k]
            if ids[k] < 0 or right >= n or (ids[k] << 32) | ids[right] != pair:
                continue
            ids[k], ids[right], after[k] = int(self.targets[r]), -1, after[right]
            if after[k] < n:
                before[after[k]] = k
            for left in (before[k], k):
                if left >= 0 and after[left] < n and (pair := (ids[left] << 32) | ids[after[left]]) in rank:
                    heappush(heap, (rank[pair], left, pair))
        return [k for k in ids if k >= 0]

    def guessed(self, pieces: Ragged) -> Ragged:
        """The longest vocabulary entry at each place, from the left; all pieces move on together."""
        data, ends = np.append(pieces.values, 0).astype(np.int64), pieces.begins + pieces.sizes
        rows, at = np.arange(len(ends)), pieces.begins.copy()
        node, best, best_end = np.zeros((3, len(ends)), np.int64)
        owners, tokens = [], []
        while len(rows):
            step = (node << 8) | data[at]
            found = np.searchsorted(self.steps, step)
            goes = (self.steps[found] == step) & (at < ends[rows])
            node = np.where(goes, self.node[found], 0)
            at = np.where(goes, at + 1, best_end)
            entry = self.token[node]
            full = goes & (entry >= 0)
            stops = ~goes
            owners.append(rows[stops])
            tokens.append(best[stops])
            best, best_end = np.where(full, entry, best), np.where(full, at, best_end)
            if (over := stops & (at >= ends[rows])).any():
                rows, at, node, best, best_end = (x[~over] for x in (rows, at, node, best, best_end))
        owner = np.concatenate([np.empty(0, np.int64), *owners])
        order = np.argsort(owner, kind="stable")
        return Ragged(np.concatenate([np.empty(0, np.int64), *tokens])[order].astype(np.int32), np.bincount(owner, minlength=len(ends)))

    def fits(self, pairs: np.ndarray) -> np.ndarray:
        """Whether the bytes of two tokens merge into just these two."""
        known = self.compatible
        if fresh := [pair for pair in pairs.tolist() if pair not in known]:
            both = np.array([[pair >> 32, pair & 0xFFFFFFFF] for pair in fresh])
            codes = self.merged(self.spelling.take(both.ravel()).merged_rows(np.full(len(fresh), 2)))
            first = codes.values[codes.begins]
            same = (codes.sizes == 2) & (first == both[:, 0]) & (codes.values[np.minimum(codes.begins + 1, len(codes.values) - 1)] == both[:, 1])
            known.update(zip(fresh, same.tolist()))
        return np.fromiter(map(known.__getitem__, pairs.tolist()), bool, len(pairs))

    def learn(self, new: list[str]) -> None:
        """Codes for pieces not met before."""
        spelled = [piece.encode() for piece in new]
        long = [k for k, piece in enumerate(spelled) if len(piece) > SHORT]
        for k in long:
            spelled[k] = b"?"
        pieces = _ragged(spelled)
        codes = self.guessed(pieces)
        owner = np.repeat(np.arange(len(new)), codes.sizes)
        tokens = codes.values.astype(np.int64)
        inner = owner[1:] == owner[:-1]
        pairs, at = np.unique(((tokens[:-1] << 32) | tokens[1:])[inner], return_inverse=True)
        wrong = np.unique(owner[1:][inner][~self.fits(pairs)[at]])
        rows = np.arange(len(new))
        rows[wrong] = len(new) + np.arange(len(wrong))
        codes += self.merged(pieces.take(wrong))
        if long:
            exact = [self.merged_long(new[k].encode()) for k in long]
            rows[long] = len(codes.sizes) + np.arange(len(long))
            codes += Ragged(np.fromiter(chain.from_iterable(exact), np.int32), np.array(list(map(len, exact))))
        self.piece_at.update(zip(new, range(len(self.piece_at), len(self.piece_at) + len(new))))
        self.piece_codes += codes.take(rows)

    def cut(self, chunk: str) -> list[str]:
        """The pieces of a chunk; the file's special tokens are pieces of their own."""
        if not chunk.startswith(FIRST):
            return self.split.findall(" " + chunk)
        parts = self.marks.split(chunk[1:])
        return list(chain.from_iterable([part] if part in self.special else self.split.findall(part) for part in parts))

    def encode(self, texts: pa.Array) -> Ragged:
        """A row of ids for each text.

        A text is first split at its blanks, as no piece goes on from a visible character to a
        blank, and each distinct chunk is coded once. A text stays whole if it has a special
        token, a blank after other white space or white space at its end.
        """
        if self.remembered > REMEMBERED:
            self.forget()
        whole = np.zeros(len(texts), bool)
        for mark in (FIRST, *self.special):
            whole |= pc.match_substring(texts, mark).to_numpy(zero_copy_only=False)
        parts = pc.split_pattern(pc.binary_join_element_wise(pa.scalar(FIRST, texts.type), texts, pa.scalar("", texts.type)), " ")
        coded = parts.flatten().dictionary_encode()
        chunks, at = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        begins = parts.offsets.to_numpy() - parts.offsets[0].as_py()
        uneven = np.fromiter((not c or c[-1].isspace() for c in chunks), bool, len(chunks))
        whole |= per_text(uneven[at], begins) > 0

        owner = owners(begins)
        at, owner = at[~whole[owner]], owner[~whole[owner]]
        if whole.any():
            rows = np.flatnonzero(whole)
            at, owner = np.append(at, len(chunks) + np.arange(len(rows))), np.append(owner, rows)
            chunks += [FIRST + texts[k].as_py() for k in rows.tolist()]
            order = np.argsort(owner, kind="stable")
            at, owner = at[order], owner[order]
        used = np.zeros(len(chunks), bool)
        used[at] = True
        known = np.fromiter((self.chunk_at.get(c, -1) for c in chunks), np.int64, len(chunks))
        if len(fresh := np.flatnonzero(used & (known < 0))):
            known[fresh] = len(self.chunk_at) + np.arange(len(fresh))
            self.meet([chunks[k] for k in fresh.tolist()])
        return self.chunk_codes.take(known[at]).merged_rows(np.bincount(owner, minlength=len(texts)))

    def meet(self, new: list[str]) -> None:
        """Codes for chunks not met before."""
        pieces = list(map(self.cut, new))
        if fresh := list(set(chain.from_iterable(pieces)).difference(self.piece_at)):
            self.learn(fresh)
        at = np.fromiter(map(self.piece_at.__getitem__, chain.from_iterable(pieces)), np.int64)
        self.chunk_codes += self.piece_codes.take(at).merged_rows(np.array(list(map(len, pieces))))
        self.remembered += sum(map(len, new)) + ENTRY * len(new)
        self.chunk_at.update(zip(new, range(len(self.chunk_at), len(self.chunk_at) + len(new))))

    def decode(self, codes: Ragged) -> list[str]:
        spelled = self.spelling.take(codes.values).merged_rows(codes.sizes)
        data, ends = spelled.values.tobytes(), [0, *np.cumsum(spelled.sizes).tolist()]
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=2)
def _loaded(name: str) -> Bpe:
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        return Bpe(json.load(file))


def encode_decode(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids`` (array<int>) and ``decoded``, the text that the ids spell.

    The ids are those of the tokenizer library for the same file: special tokens written in a
    text get their own id, and none is added. A null or empty text has no ids and decodes to "".
    Columns of ``docs`` named ``ids`` or ``decoded`` are replaced. Every row is encoded whole,
    repeated rows included. The file is sent to all workers.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name = tokenizer_file.rsplit("/", 1)[-1]

    def code(texts: pa.Array) -> pa.Array:
        bpe = _loaded(name)
        codes = bpe.encode(pc.fill_null(texts, ""))
        begins = np.append(codes.begins, len(codes.values)).astype(np.int32)
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(begins), pa.array(codes.values)), pa.array(bpe.decode(codes), pa.string())], ["ids", "decoded"]
        )

    coded = text_function(code, "struct<ids:array<int>,decoded:string>", after=lambda: _loaded(name).forget())
    docs = docs.drop("ids", "decoded")
    return docs.withColumn("_coded", coded(text)).select(*docs.columns, "_coded.*")
