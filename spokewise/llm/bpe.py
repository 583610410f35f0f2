"""Byte-level BPE encoding and decoding of whole text columns.

A text is cut into pieces (words with a leading blank, numbers, punctuation, white space) and each
piece is merged on its own: the adjacent pair with the lowest rank, the leftmost of equals, becomes
one token until no pair has a rank. A segment tree over the ranks of adjacent pairs keeps that pair
at its root. A merge changes three leaves, so each costs a logarithmic number of updates, also in
very long pieces. Pieces of up to 32 bytes are merged together, one step of all trees at a time in
numpy; longer ones each have a tree of their own. Words already met are looked up.

Texts that hold a special token's string get that token there, as the tokenizer's file declares.
Null texts count as empty and have no tokens. Decoding ids that are not whole UTF-8 characters
puts U+FFFD in place of the broken bytes; a null list decodes to an empty text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokewise.llm.worker import kept

PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Words with the white space before them. A piece never goes on after such a chunk's end, so chunks
# are cut first and only new ones are searched for pieces, which costs far more.
CHUNK = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
NONE = np.int32(2**31 - 1)
SHORT = 32
# Encoded words that a Python worker remembers; beyond it, it forgets them all and starts anew.
REMEMBERED = 300_000


@dataclass(frozen=True)
class Vocabulary:
    """What a byte-level BPE tokenizer file says: a few megabytes, whatever the corpus."""

    tokens: list[bytes]  # by id
    byte_ids: list[int]  # id of each single byte
    merges: list[tuple[int, int, int]]  # left, right and merged id, by rank
    special: dict[str, int]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a tokenizer file in the JSON format of the tokenizers library."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    # Printable Latin-1 characters stand for their own byte, the following code points from 256 for the rest.
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    byte_of = {chr(b): b for b in own}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in own)}
    ids = spec["model"]["vocab"]
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    tokens = [b""] * (max([*ids.values(), *special.values()]) + 1)
    for text, i in ids.items():
        tokens[i] = bytes(byte_of[c] for c in text)
    for text, i in special.items():
        tokens[i] = text.encode()
    pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
    merges = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
    single = {b: ids[c] for c, b in byte_of.items()}
    return Vocabulary(tokens, [single[b] for b in range(256)], merges, special)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of each range, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class PairRanks:
    """Rank of a pair of ids, or ``NONE``: a hash table that numpy reads for many pairs at once."""

    def __init__(self, merges: list[tuple[int, int, int]]):
        table = np.array(merges, np.int64).reshape(-1, 3)
        self.bits = max(12, int(len(table) * 16).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, NONE, np.int32)
        self.steps = 1
        self.lookup = {}
        for rank, (key, slot) in enumerate(zip(*(x.tolist() for x in self._slots(table[:, 0], table[:, 1])))):
            if key in self.lookup:
                continue
            self.lookup[key] = rank
            steps = 1
            while self.keys[slot] >= 0:
                slot, steps = (slot + 1) % len(self.keys), steps + 1
            self.keys[slot], self.ranks[slot] = key, rank
            self.steps = max(self.steps, steps)

    def _slots(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = (left.astype(np.int64) << 31) | right
        mixed = key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return key, (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Negative ids stand for no symbol and have no rank."""
        key, slot = self._slots(left, right)
        there = self.keys[slot]
        found = np.where(there == key, self.ranks[slot], NONE)
        more = np.flatnonzero((there != key) & (there >= 0))
        for step in range(1, self.steps):
            if not len(more):
                break
            at = (slot[more] + step) % len(self.keys)
            there = self.keys[at]
            hit = there == key[more]
            found[more[hit]] = self.ranks[at[hit]]
            more = more[~hit & (there >= 0)]
        found[(left < 0) | (right < 0)] = NONE
        return found


class Encoder:
    def __init__(self, vocabulary: Vocabulary):
        if len(vocabulary.merges) * SHORT >= NONE:
            raise ValueError("the vocabulary has too many merges")
        self.byte_ids = np.array(vocabulary.byte_ids, np.int32)
        self.rank = PairRanks(vocabulary.merges)
        self.merged = np.array([m[2] for m in vocabulary.merges] or [0], np.int32)
        self.special = vocabulary.special
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self._forget()

    def _forget(self) -> None:
        self.number = {s: i for i, s in enumerate(self.special)}
        self.ids = np.array(list(self.special.values()), np.int32)
        self.starts = np.arange(len(self.ids))
        self.lengths = np.ones(len(self.ids), np.int64)

    def chunks(self, text: str) -> list[str]:
        """Special tokens' strings, and between them words with the white space before them."""
        if self.cut is None or not any(s in text for s in self.special):
            return CHUNK.findall(text)
        parts = self.cut.split(text)
        return [p for k, part in enumerate(parts) for p in ([part] if k % 2 else CHUNK.findall(part))]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and the number of tokens of each."""
        if len(self.number) > REMEMBERED:
            self._forget()
        cut = [self.chunks(t) for t in texts]
        new = list(set(chain.from_iterable(cut)).difference(self.number))
        if new:
            self._learn(new)
        counts = np.fromiter(map(len, cut), np.int64, len(cut))
        which = np.fromiter(map(self.number.__getitem__, chain.from_iterable(cut)), np.int64, int(counts.sum()))
        lengths = self.lengths[which]
        sums = np.concatenate([[0], np.cumsum(lengths)])
        ends = np.cumsum(counts)
        return self.ids[spread(self.starts[which], lengths)], sums[ends] - sums[ends - counts]

    def _learn(self, chunks: list[str]) -> None:
        """Merge the pieces of chunks not seen before; each distinct piece of them once."""
        cut = [PIECE.findall(c) for c in chunks]
        number = {p: i for i, p in enumerate(set(chain.from_iterable(cut)))}
        ids, starts, lengths = self._merge([p.encode() for p in number])
        counts = np.fromiter(map(len, cut), np.int64, len(cut))
        which = np.fromiter(map(number.__getitem__, chain.from_iterable(cut)), np.int64, int(counts.sum()))
        sums = np.concatenate([[0], np.cumsum(lengths[which])])
        ends = np.cumsum(counts)
        self.number.update(zip(chunks, range(len(self.lengths), len(self.lengths) + len(chunks))))
        self.ids = np.concatenate([self.ids, ids[spread(starts[which], lengths[which])]])
        self.lengths = np.concatenate([self.lengths, sums[ends] - sums[ends - counts]])
        self.starts = np.cumsum(self.lengths) - self.lengths

    def _merge(self, raw: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all pieces in some order, where those of each piece start, and how many it has."""
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        flat = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        at = np.cumsum(sizes) - sizes
        ids = []
        starts, lengths, done = np.zeros(len(raw), np.int64), np.zeros(len(raw), np.int64), 0
        width = 1
        while width <= SHORT:
            group = np.flatnonzero((sizes <= width) & (sizes > width // 2))
            for k in range(0, len(group), 8192):
                part = group[k : k + 8192]
                got, n = self._merge_short(flat, at[part], sizes[part], width)
                ids.append(got)
                starts[part], lengths[part] = done + np.cumsum(n) - n, n
                done += len(got)
            width *= 2
        for k in np.flatnonzero(sizes > SHORT):
            got = self._merge_long(flat[at[k] : at[k] + sizes[k]].tolist())
            ids.append(np.array(got, np.int32))
            starts[k], lengths[k] = done, len(got)
            done += len(got)
        return np.concatenate(ids), starts, lengths

    def _merge_short(self, flat: np.ndarray, at: np.ndarray, sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Merge many pieces of up to ``width`` bytes, a power of two.

        ``tree`` has 2 * ``width`` nodes per piece: the root at 1, the leaves from ``width``. A leaf
        holds rank * width + position, so the smallest is the leftmost pair of the lowest rank.
        Each piece has ``width`` + 2 symbols: an empty one stands before the first and after the last.
        """
        n = len(at)
        places = width + 2
        table = np.full((n, places), -1, np.int32)
        table[:, 1:-1][np.arange(width) < sizes[:, None]] = flat[spread(at, sizes)]
        ids = table.ravel()
        after = np.tile(np.minimum(np.arange(1, places + 1), places - 1), n)
        before = np.tile(np.maximum(np.arange(-1, places - 1), 0), n)
        nodes = np.full((n, 2 * width), NONE, np.int32)
        if width > 1:
            pairs = np.flatnonzero((table[:, :-1] >= 0) & (table[:, 1:] >= 0))
            row, place = np.divmod(pairs, places - 1)
            ranks = self.rank(table[row, place], table[row, place + 1])
            nodes[row, width + place - 1] = np.where(ranks < NONE, ranks * width + place - 1, NONE)
            for node in range(width - 1, 0, -1):
                np.minimum(nodes[:, 2 * node], nodes[:, 2 * node + 1], out=nodes[:, node])
        tree = nodes.ravel()
        rows = np.flatnonzero(nodes[:, 1] < NONE)
        while len(rows):
            best = tree[rows * (2 * width) + 1]
            first = rows * places
            a = best % width + 1
            b = after[first + a]
            c = after[first + b]
            p = before[first + a]
            new = self.merged[best // width]
            ids[first + a], ids[first + b] = new, -1
            after[first + a], before[first + c] = c, a
            ranks = self.rank(np.concatenate([new, ids[first + p]]), np.concatenate([ids[first + c], new]))
            leaf = np.concatenate([a, p, b])
            value = np.full(len(leaf), NONE, np.int32)
            value[: len(ranks)] = np.where(ranks < NONE, ranks * width + leaf[: len(ranks)] - 1, NONE)
            root = np.tile(rows * (2 * width), 3)
            inside = leaf > 0
            root, node = root[inside], leaf[inside] + (width - 1)
            tree[root + node] = value[inside]
            for _ in range(width.bit_length() - 1):
                left = root + (node & ~1)
                node >>= 1
                tree[root + node] = np.minimum(tree[left], tree[left + 1])
            rows = rows[tree[rows * (2 * width) + 1] < NONE]
        left = table[:, 1:-1] >= 0
        return table[:, 1:-1][left], left.sum(axis=1)

    def _merge_long(self, ids: list[int]) -> list[int]:
        """Merge one long piece in a segment tree of its own."""
        n, none, lookup = len(ids), int(NONE), self.rank.lookup
        width = 1 << (n - 1).bit_length()
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]

        def value(i: int) -> int:
            rank = lookup.get((ids[i] << 31) | ids[after[i]]) if after[i] < n else None
            return none if rank is None else rank * width + i

        tree = [none] * width + [value(i) for i in range(n)] + [none] * (width - n)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < none:
            rank, a = divmod(tree[1], width)
            b = after[a]
            c = after[b]
            ids[a], ids[b], after[a] = int(self.merged[rank]), -1, c
            if c < n:
                before[c] = a
            for leaf in (b, a, before[a]):
                if leaf >= 0:
                    node = leaf + width
                    tree[node] = none if leaf == b else value(leaf)
                    while node > 1:
                        node >>= 1
                        tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return [i for i in ids if i >= 0]


def _slices(column: pa.Array, most: int = 1 << 20) -> Iterator[pa.Array]:
    """Parts of a string or list column that hold about ``most`` bytes, or one longer row."""
    rows = max(1, int(len(column) * most / max(column.nbytes, 1)))
    for k in range(0, len(column), rows):
        yield column.slice(k, rows)


def encode(df: DataFrame, vocabulary: Vocabulary, text: str = "text", to: str = "token_ids") -> DataFrame:
    """The table with a column of token ids; no shuffle, and only one pass over the texts.

    A column that already has the name ``to`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)
    names = df.columns
    rest = [k for k, n in enumerate(names) if n != to]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Later tasks of the job find the words of earlier ones encoded.
        encoder = kept(shared.value, Encoder)
        for batch in batches:
            ids, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
            for part in _slices(batch.column(names.index(text))):
                got, n = encoder.encode([t or "" for t in part.to_pylist()])
                ids.append(got), counts.append(n)
            ends = np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int32)
            tokens = pa.ListArray.from_arrays(ends, np.concatenate(ids))
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in rest), tokens], [*(names[k] for k in rest), to])

    return df.mapInArrow(run, T.StructType([*(df.schema.fields[k] for k in rest), T.StructField(to, T.ArrayType(T.IntegerType()))]))


def decode(df: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids", to: str = "decoded") -> DataFrame:
    """The table with a column of the texts that the lists of ids stand for.

    A column that already has the name ``to`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)
    names = df.columns
    rest = [k for k, n in enumerate(names) if n != to]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = shared.value.tokens
        sizes = np.array([len(t) for t in tokens])
        starts = np.cumsum(sizes) - sizes
        flat = np.frombuffer(b"".join(tokens), np.uint8)
        for batch in batches:
            out = []
            for part in _slices(batch.column(names.index(ids))):
                values = part.flatten().to_numpy(zero_copy_only=False)
                counts = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                lengths = sizes[values]
                data = flat[spread(starts[values], lengths)].tobytes()
                ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])].tolist()
                out += [data[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in rest), pa.array(out, pa.string())], [*(names[k] for k in rest), to])

    return df.mapInArrow(run, T.StructType([*(df.schema.fields[k] for k in rest), T.StructField(to, T.StringType())]))


def default_vocabulary() -> Vocabulary:
    """The byte-level vocabulary of 50,257 tokens in the folder that ``TOKENIZER_DIR`` names."""
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of tokens, and SHA-256 digests of its ids and of the text decoded from them.

    The digests show, without storing ids, that two tokenizer versions agree on a corpus and that
    decoding restores it. Repeated rows stay repeated.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    vocabulary = default_vocabulary()
    ids = encode(docs, vocabulary).select("doc_id", "token_ids")
    return decode(ids, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )
