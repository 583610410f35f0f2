"""Text quality by similarity-weighted votes of the nearest labelled texts.

A text's terms are the shapes of its words and of neighbouring pairs: case, digits, length, the
character at the end, and whether the word repeats the one before. They show lists of menu items,
shouting, stray symbols and repeated words in any language. Terms are weighted by log frequency and
rarity, and latent semantic analysis turns them into vectors of ``LATENT`` numbers. Each text is
compared with all labelled vectors, exactly, in blocks of texts; its ``NEIGHBOURS`` nearest vote
with their labels, weighted by cosine similarity. A text without words, or like no labelled text,
gets the mean label.

The model is fitted on about ``SAMPLE`` labelled texts, chosen by a hash of their id, so the
labelled vectors that every task gets stay under 4 MB. Null labels don't count; a text with several
labels counts with their mean.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokewise.llm.folds import held_out
from spokewise.llm.text import Block, blocks, mix

SAMPLE = 6_000
LATENT = 32
NEIGHBOURS = 25
TERMS = 1024
KEPT = 0.7

# Kinds of a word's last byte: letter, digit, then ASCII punctuation each by itself.
_LAST = np.zeros(256, np.uint64)
_LAST[48:58] = 1
_LAST[[b for b in range(33, 127) if not chr(b).isalnum()]] = np.arange(2, 34)


def shapes(block: Block) -> np.ndarray:
    """A number for each word's shape."""
    data = block.data

    def inside(kind: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(kind, dtype=np.int32)])
        return sums[block.ends] - sums[block.starts]

    lengths = block.ends - block.starts
    upper = inside((data >= 65) & (data <= 90))
    other = inside(_LAST[data] > 1)
    case = np.where(upper == 0, 0, np.where((upper == 1) & (lengths > 2), 1, 2)).astype(np.uint64)
    words = block.word_hashes()
    repeated = np.zeros(len(words), np.uint64)
    repeated[1:] = words[1:] == words[:-1]
    repeated[block.bounds[:-1][block.bounds[:-1] < len(words)]] = 0
    out = case * np.uint64(64) + _LAST[data[block.ends - 1]]
    out = out * np.uint64(4) + np.minimum(other, 3).astype(np.uint64)
    out = out * np.uint64(4) + np.minimum(np.log2(lengths), 3).astype(np.uint64)
    return out * np.uint64(2) + repeated


def term_weights(block: Block) -> np.ndarray:
    """A row of log term frequencies for each text of the block, relative to its number of words."""
    shape = shapes(block)
    rows = block.rows
    pair = shape[:-1] * np.uint64(1 << 20) + shape[1:] + np.uint64(1 << 50)
    same = rows[1:] == rows[:-1]
    at = np.concatenate([rows * TERMS + (mix(shape) % np.uint64(TERMS)).astype(np.int64), rows[1:][same] * TERMS + (mix(pair[same]) % np.uint64(TERMS)).astype(np.int64)])
    counts = np.bincount(at, minlength=len(block) * TERMS).reshape(-1, TERMS)
    size = np.maximum(np.diff(block.bounds), 1)[:, None]
    return np.log1p(counts * (100 / size)).astype(np.float32)


@dataclass(frozen=True)
class Model:
    latent: np.ndarray  # from terms to latent vectors, with the terms' rarity
    vectors: np.ndarray  # of the labelled texts, of length 1
    labels: np.ndarray
    mean: float

    def __call__(self, terms: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1 of a block of texts."""
        likeness = np.maximum(_unit(terms @ self.latent) @ self.vectors.T, 0)
        if not likeness.shape[1]:
            return np.full(len(terms), self.mean)
        k = min(NEIGHBOURS, likeness.shape[1])
        near = np.argpartition(-likeness, k - 1, axis=1)[:, :k]
        votes = np.take_along_axis(likeness, near, axis=1).astype(np.float64)
        total = votes.sum(axis=1)
        return np.where(total > 0, (votes * self.labels[near]).sum(axis=1) / np.where(total > 0, total, 1), self.mean)


def _unit(vectors: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(lengths > 0, lengths, 1)


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality", sample: int = SAMPLE) -> Model:
    """A model of labels from 0 to 1. About ``sample`` labelled texts' terms come to the driver, 2 kB each."""
    usable = labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("id"), F.col(label).cast("double").alias("label"))
    share = sample / max(usable.count(), 1)
    chosen = usable.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20)).groupBy("id").agg(F.avg("label").alias("label"))
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id").select("id", "label", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(2)):
                terms = [row.tobytes() for row in term_weights(block).astype(np.float16)]
                own = batch.slice(block.first, len(block))
                yield pa.RecordBatch.from_arrays([own.column(0).cast(pa.string()), own.column(1), pa.array(terms, pa.binary())], ["id", "label", "terms"])

    rows = sorted(texts.mapInArrow(run, "id string, label double, terms binary").collect())
    if not rows:
        return Model(np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0), 0.5)
    terms = np.frombuffer(b"".join(r.terms for r in rows), np.float16).reshape(-1, TERMS).astype(np.float32)
    given = np.array([r.label for r in rows])
    rarity = np.log((1 + len(terms)) / (1 + (terms > 0).sum(axis=0))).astype(np.float32) + 0.1
    weighted = terms * rarity
    _, directions = np.linalg.eigh((weighted.T @ weighted).astype(np.float64))
    latent = (rarity[:, None] * directions[:, : -LATENT - 1 : -1]).astype(np.float32)
    return Model(latent, _unit(terms @ latent), given, float(given.mean()))


def score(docs: DataFrame, model: Model, text: str = "text", to: str = "score") -> DataFrame:
    """The table with a column of scores, higher for likelier label 1; an existing one is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = docs.columns
    rest = [k for k, n in enumerate(names) if n != to]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.zeros(0)]
            for block in blocks(batch.column(names.index(text)), most=1 << 20):
                for k, terms in enumerate(np.array_split(term_weights(block), len(block) // 500 + 1)):
                    scores.append(shared.value(terms))
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in rest), pa.array(np.concatenate(scores))], [*(names[k] for k in rest), to])

    return docs.mapInArrow(run, T.StructType([*(docs.schema.fields[k] for k in rest), T.StructField(to, T.DoubleType())]))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score and verdict; a quarter of the documents is kept from learning."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = fit(docs, labels.where(~held_out("doc_id", 4, 2)))
    scored = score(docs.withColumn("held_out", held_out("doc_id", 4, 2)), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= KEPT).cast("int").alias("predicted"))
