"""Language identification by rank-order profiles of frequent character n-grams.

A text's letters are lower-cased and each run of other characters is one border. Its profile ranks
its ``PROFILE`` most frequent runs of one to three of these, equal counts in order of the
characters' code points. Each language has such a profile of all its learning texts together. The
out-of-place distance sums, over the text's n-grams, how far their ranks are apart, and counts
``PROFILE`` for one that the language's profile lacks. The nearest language wins, the first by
name among equals; the score is 1 minus its distance as a share of the largest possible.

A null text, or one without a letter, is ``und`` with a score of 0, and so is every text when
nothing can be learned. Texts of a null language are not learned from. Repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokewise.llm.folds import held_out

PROFILE = 300
UNKNOWN = "und"
# N-grams counted before a task hands on their sums.
COUNTED = 4_000_000

Profiles = dict[str, list[int]]


@cache
def _letters() -> np.ndarray:
    """Each code point's number in n-grams: itself for a letter, else 1, a border."""
    return np.array([k if chr(k).isalpha() else 1 for k in range(0x110000)], np.int64)


def ngrams(text: str | None) -> np.ndarray:
    """The text's runs of one to three letters and borders, as numbers of 21 bits a character; none without a letter."""
    letters = _letters()[np.frombuffer((text or "").lower().encode("utf-32-le"), np.uint32)]
    letters = np.concatenate([[1], letters, [1]])
    letters = letters[np.concatenate([[True], (letters[1:] > 1) | (letters[:-1] > 1)])]
    if len(letters) < 2:
        return np.zeros(0, np.int64)
    pairs = letters[:-1] << 21 | letters[1:]
    return np.concatenate([letters[letters > 1], pairs, pairs[:-1] << 21 | letters[2:]])


def most_frequent(text: str | None, size: int) -> np.ndarray:
    """The text's profile, most frequent n-gram first."""
    grams, counts = np.unique(ngrams(text), return_counts=True)
    return grams[np.argsort(-counts, kind="stable")[:size]]


def learn(docs: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE) -> Profiles:
    """Profiles by language, from all texts. The driver gets ``size`` n-grams of each language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: dict[str, list[np.ndarray]] = {}
            room = COUNTED
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                grams = ngrams(value.as_py())
                held.setdefault(name, []).append(grams)
                room -= len(grams)
                if room < 0:
                    yield from _sums(held)
                    held, room = {}, COUNTED
            yield from _sums(held)

    sums = docs.where(F.col(lang).isNotNull()).select(F.col(lang), F.col(text)).mapInArrow(count, "lang string, gram long, n long")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked = sums.groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("rank", F.row_number().over(order))
    out: Profiles = {}
    for r in sorted(ranked.where(F.col("rank") <= size).collect(), key=lambda r: (r.lang, r.rank)):
        out.setdefault(r.lang, []).append(r.gram)
    return out


def _sums(held: dict[str, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
    for name, grams in held.items():
        values, counts = np.unique(np.concatenate(grams), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(values), pa.string()), pa.array(values), pa.array(counts)], ["lang", "gram", "n"])


class Judge:
    def __init__(self, profiles: Profiles, size: int):
        self.names = sorted(profiles)
        self.size = size
        self.known = np.unique(np.array([g for p in profiles.values() for g in p], np.int64))
        self.ranks = np.full((len(self.names), len(self.known) + 1), -1)
        for k, name in enumerate(self.names):
            self.ranks[k, np.searchsorted(self.known, profiles[name])] = np.arange(len(profiles[name]))

    def __call__(self, text: str | None) -> tuple[str, float]:
        grams = most_frequent(text, self.size)
        if not len(grams) or not self.names:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.known, grams)
        at[np.append(self.known, -1)[at] != grams] = len(self.known)
        ranks = self.ranks[:, at]
        apart = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(grams)))).sum(axis=1)
        best = int(np.argmin(apart))
        return self.names[best], 1 - float(apart[best]) / (self.size * len(grams))


def identify(docs: DataFrame, profiles: Profiles, text: str = "text", to: str = "lang_pred", score: str = "score", size: int = PROFILE) -> DataFrame:
    """The table with the columns ``to`` and ``score``; existing ones of these names are replaced."""
    names = docs.columns
    rest = [k for k, n in enumerate(names) if n not in (to, score)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = Judge(profiles, size)
        for batch in batches:
            found = [judge(value.as_py()) for value in batch.column(names.index(text))]
            new = [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in rest), *new], [*(names[k] for k in rest), to, score])

    return docs.mapInArrow(run, T.StructType([*(docs.schema.fields[k] for k in rest), T.StructField(to, T.StringType()), T.StructField(score, T.DoubleType())]))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, told from its text; a fifth of the documents is kept from learning."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    profiles = learn(docs.where(~held_out("doc_id", 5, 0)))
    return identify(docs.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "text"), profiles).select("doc_id", "held_out", "lang_pred", "score")
