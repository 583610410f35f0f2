"""Score texts with a hashed maximum-entropy language model.

Tokens are a text's words (between white space, A to Z lower-cased) and one end. Each token belongs
to one of ``GROUPS`` times ``GROUPS`` classes by its last two bytes. The class-factored softmax
gives the chance of the token's group, then of its class within the group, from hashed features:
the word before, the two words before, and, skipping one, the word before that. Within its class a
token has the smoothed share of its count, with one place for unseen ones. So the probabilities of
all tokens add up to 1, and the model's score is the base score plus what context tells.

Counts cover every learning text. The weights are trained in one pass over all of them: each task
makes gradient updates on its texts, a block at a time, and the tasks' weights are averaged by their
numbers of tokens. Texts are scored in the same blocks. Every task gets the weights (5 MB) and the
``FREQUENT`` commonest tokens; the counts of rarer ones come by a join.

A null text counts as empty: its only token is the end. Repeated rows count each time. Without any
learning text every score follows from the smoothing alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.folds import held_out
from spokewise.llm.text import Block, blocks, mix

GROUPS = 8
BUCKETS = 1 << 14
FREQUENT = 200_000
RATE = 0.3
SMOOTHING = 0.1
END = np.uint64(1)
PARTS = 72  # of the weights, as they are averaged
U = np.uint64


def tokens(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, class and text of each token."""
    last = block.data[block.ends - 1].astype(U)
    before = np.where(block.ends - block.starts > 1, block.data[np.maximum(block.ends - 2, 0)], 0).astype(U)
    low = lambda b: np.where((b >= 65) & (b <= 90), b + U(32), b)
    kind = (mix(low(last) * U(256) + low(before)) % U(GROUPS * GROUPS)).astype(np.int64)
    at = block.bounds[1:]
    return np.insert(block.word_hashes(), at, END), np.insert(kind, at, 0), np.repeat(np.arange(len(block)), np.diff(block.bounds) + 1)


def features(words: np.ndarray) -> np.ndarray:
    """Three buckets for each token; what lies before a text's first word counts as an end."""
    one = np.concatenate([[END], words])[: len(words)]
    two = np.where(one == END, END, np.concatenate([[END, END], words])[: len(words)])
    return np.stack([mix(x) % U(BUCKETS) for x in (one, one * U(3) + mix(two), two ^ U(12345))], axis=1).astype(np.int64)


class Softmax:
    """Weights of the groups (first table) and of the classes in each group (the others)."""

    def __init__(self, weights: np.ndarray | None = None):
        self.weights = np.zeros(((1 + GROUPS) * BUCKETS, GROUPS), np.float32) if weights is None else weights
        self.squares = None

    def _choices(self, kinds: np.ndarray, found: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        group, own = np.divmod(kinds, GROUPS)
        for rows, right in ((found, group), (found + ((1 + group) * BUCKETS)[:, None], own)):
            odds = self.weights[rows].sum(axis=1)
            odds = np.exp(odds - odds.max(axis=1, keepdims=True))
            yield rows, right, odds / odds.sum(axis=1, keepdims=True)

    def log10(self, kinds: np.ndarray, found: np.ndarray) -> np.ndarray:
        """Log probability of each token's class."""
        return sum(np.log10(np.maximum(chance[np.arange(len(right)), right], 1e-30)) for _, right, chance in self._choices(kinds, found))

    def update(self, kinds: np.ndarray, found: np.ndarray) -> None:
        """One gradient step on a block of tokens, each weight at a rate that its past gradients set."""
        if self.squares is None:
            self.squares = np.full(self.weights.shape, 1e-2, np.float32)
        for rows, right, wrong in list(self._choices(kinds, found)):
            wrong[np.arange(len(right)), right] -= 1
            for k in range(GROUPS):
                slope = np.bincount(rows.ravel(), np.repeat(wrong[:, k], rows.shape[1]), len(self.weights)).astype(np.float32)
                self.squares[:, k] += slope * slope
                self.weights[:, k] -= RATE * slope / np.sqrt(self.squares[:, k])


def _count(docs: DataFrame) -> DataFrame:
    """(word, kind, n) of all tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                words, kinds, _ = tokens(block)
                values, first, counts = np.unique(words, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(kinds[first]), pa.array(counts)], ["word", "kind", "n"])

    return docs.select("text").mapInArrow(run, "word long, kind long, n long").groupBy("word", "kind").agg(F.sum("n").alias("n"))


def _mean(table: pa.Table) -> pa.Table:
    """Weights of one part, averaged by number of tokens."""
    n = table.column("n").to_numpy()
    total = sum(np.frombuffer(w.as_py(), np.float32) * (k / n.sum()) for w, k in zip(table.column("weights"), n))
    return pa.table({"part": table.column("part")[:1], "salt": pa.array([0]), "n": pa.array([int(n.sum())]), "weights": pa.array([total.astype(np.float32).tobytes()], pa.binary())})


def train(docs: DataFrame) -> np.ndarray:
    """The weights after one pass over all texts."""
    schema = "part long, salt long, n long, weights binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, n = Softmax(), 0
        for batch in batches:
            for block in blocks(batch.column(0), most=1 << 19):
                words, kinds, _ = tokens(block)
                model.update(kinds, features(words))
                n += len(words)
        if n:
            parts = [p.tobytes() for p in np.split(model.weights.ravel(), PARTS)]
            yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int64()), pa.array([n % 61] * PARTS, pa.int64()), pa.array([n] * PARTS, pa.int64()), pa.array(parts, pa.binary())], ["part", "salt", "n", "weights"])

    trained = docs.select("text").mapInArrow(run, schema)
    rows = trained.groupBy("part", "salt").applyInArrow(_mean, schema).groupBy("part").applyInArrow(_mean, schema).collect()
    if not rows:
        return Softmax().weights
    return np.concatenate([np.frombuffer(r.weights, np.float32) for r in sorted(rows, key=lambda r: r.part)]).reshape(-1, GROUPS)


def score(docs: DataFrame, learning: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every row, in powers of ten."""
    learning = learning.select(F.col(text).alias("text"))
    counts = _count(learning).checkpoint()
    kinds = {r.kind: (r.n, r.v) for r in counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()}
    total, distinct = (sum(x) for x in zip((0, 0), *kinds.values()))
    whole = total + SMOOTHING * (distinct + 1)
    classes = np.array([math.log10(whole / (n + SMOOTHING * (v + 1))) for n, v in (kinds.get(k, (0, 0)) for k in range(GROUPS * GROUPS))])
    common = np.array([tuple(r) for r in counts.orderBy(F.desc("n"), "word").limit(FREQUENT).select("word", "n").collect()], np.int64).reshape(-1, 2)
    common = common[np.argsort(common[:, 0])]
    shared = docs.sparkSession.sparkContext.broadcast((common, classes, train(learning)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, classes, weights = shared.value
        model, known, logs = Softmax(weights), np.append(common[:, 0], 0), np.append(np.log10(common[:, 1] + SMOOTHING), 0)
        for batch in batches:
            for block in blocks(batch.column(1), most=1 << 20):
                words, kinds, rows = tokens(block)
                at = np.searchsorted(known[:-1], words.view(np.int64))
                there = (known[at] == words.view(np.int64)) & (at < len(known) - 1)
                add = lambda values, which=slice(None): np.bincount(rows[which], values, len(block)).astype(float)
                context = add(model.log10(kinds, features(words)) + classes[kinds])
                rare = words[~there].view(np.int64)
                ends = np.concatenate([[0], np.cumsum(np.bincount(rows[~there], minlength=len(block)))]).astype(np.int32)
                columns = [batch.column(0).slice(block.first, len(block)), pa.array(np.bincount(rows, minlength=len(block))), pa.array(add(there).astype(np.int64)), pa.array(add(logs[at[there]], there), pa.float64()), pa.array(context, pa.float64()), pa.ListArray.from_arrays(ends, rare)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "common", "logs", "context", "rare"])

    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    seen = source.mapInArrow(run, f"doc_id {kind}, n_tokens long, common long, logs double, context double, rare array<long>")
    seen = seen.withColumn("row", F.monotonically_increasing_id()).checkpoint()  # row numbers hold from here on
    rare = seen.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
    found = rare.join(counts, "word").groupBy("row").agg(F.sum("times").alias("known"), F.sum(F.col("times") * F.log10(F.col("n") + SMOOTHING)).alias("more"))
    out = seen.drop("rare").join(found, "row", "left").fillna(0, ["known", "more"])
    n_known = F.col("common") + F.col("known")
    unseen = (F.col("n_tokens") - n_known) * math.log10(SMOOTHING)
    base = F.col("logs") + F.col("more") + unseen - F.col("n_tokens") * math.log10(whole)
    return out.select("doc_id", "n_tokens", n_known.alias("n_known"), F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), (base + F.col("context")).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability; a tenth of the documents is kept from learning."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = held_out("doc_id", 10, 0)
    return score(docs, docs.where(~kept)).select("doc_id", kept.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
