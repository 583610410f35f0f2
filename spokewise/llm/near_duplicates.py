"""Near-duplicate documents: a Jaccard join of word n-gram sets by PartEnum signatures.

A document's set holds its distinct runs of ``SHINGLE`` words (white space apart, A to Z
lower-cased); one of fewer words has its whole sequence as its only run. Documents link when their
sets' Jaccard similarity is at least ``PERCENT`` per cent. A null text, or one without a word, has
an empty set and links with nothing, and so does a document without an id. Ids are whole numbers.

Sets are put into bands of like size, such that similar sets share a band or are neighbours. Within
a band, similarity bounds in how many shingles two sets differ. The domain of shingle hashes is cut
into so many partitions that two similar sets differ by at most one shingle in at least one of
them; that partition is cut into ``PARTS``, and every choice of all parts but one gives a signature.
So similar sets always share a signature. A few partitions more than that let a set leave out its
weakest signatures. Sets that share one, directly or through others, form a cluster; its sets are compared exactly, in blocks of bounded size, leaving out pairs that are
joined already or whose parity sketches prove them too different. No pair is lost.

Sets are known by 64-bit hashes of their shingles, shingles by 64-bit hashes of their words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.components import components, release, stars
from spokewise.llm.text import blocks, mix, shingles

SHINGLE = 4
PERCENT = 85
PARTS = 3
# There is one partition more than needed for every so many differences.
SPARE = 12
SKETCH = 1024
# Signatures are shuffled in so many shares, one after the other, so that only one share is on disk at a time.
SHARES = 2
# Characters of a cluster that are compared with each other at a time.
COMPARED = 48_000_000


def sets_of(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Position and sorted shingle hashes of each text."""
    for block in blocks(texts):
        runs, first = shingles(block.word_hashes(), block.bounds, size)
        for k in range(len(block)):
            yield block.first + k, np.unique(runs[first[k] : first[k + 1]])


def set_id(shingle_hashes: np.ndarray) -> int:
    """One hash of a whole set; positive, so that order is that of the numbers."""
    total = shingle_hashes.sum(keepdims=True) * np.uint64(3) + np.uint64(len(shingle_hashes))
    return int(mix(total)[0] >> np.uint64(1))


@cache
def _bands(percent: int) -> list[int]:
    """Smallest set size of each band."""
    out = [1]
    while out[-1] < 1 << 40:
        out.append(out[-1] * 100 // percent + 1)
    return out


def most_different(a: int, b: int, percent: int) -> int:
    """In how many shingles two linked sets of these sizes can differ at most."""
    return (a + b) * (100 - percent) // (100 + percent)


def signatures(shingle_hashes: np.ndarray, percent: int) -> np.ndarray:
    """The set's signatures for its own band with the one below, and with the one above."""
    bands, out = _bands(percent), []
    own = int(np.searchsorted(bands, len(shingle_hashes), "right")) - 1
    for band in (own, own + 1):
        largest = bands[band + 1] - 1
        differ = most_different(largest, largest, percent)
        # With no more than ``differ`` differences, at least 1 + ``spare`` of so many partitions have
        # at most one. So a set can leave out its smallest choices, which say little as many sets
        # share them, as long as they lie in ``spare`` partitions: of two similar sets, the one
        # that leaves out more still has a common choice, and as it is equal in both, so has the other.
        spare = differ // SPARE
        count = differ // 2 + 1 + spare
        places = mix(shingle_hashes ^ np.uint64(band * 2 + 1))
        part = ((places >> np.uint64(32)) % np.uint64(count * PARTS)).astype(np.int64)
        sums = np.zeros(count * PARTS, np.uint64)
        np.add.at(sums, part, places)
        sizes = np.bincount(part, minlength=count * PARTS).reshape(count, PARTS)
        sums = sums.reshape(count, PARTS)
        rest, held = sums.sum(axis=1, keepdims=True), sizes.sum(axis=1, keepdims=True)
        if differ:
            rest, held = rest - sums, held - sizes
        names = np.arange(rest.size, dtype=np.uint64).reshape(rest.shape) + np.uint64(band << 40)
        found = mix(mix(rest) + names * np.uint64(0x9E3779B97F4A7C15))
        out.append(found[held >= np.partition(held.min(axis=1), spare)[spare]])
    return np.concatenate(out)


def combined(given: np.ndarray, sets: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows of (signature, set) that join the same sets as those given, fewer of them.

    Each signature comes once, with its smallest set; the others are linked to that one under
    signatures of their own, once for all signatures they share. So what a task sends of a
    signature doesn't grow with the number of sets that have it.
    """
    order = np.lexsort((sets, given))
    given, sets = given[order], sets[order]
    first = np.concatenate([[True], given[1:] != given[:-1]])[: len(given)]
    pairs = np.unique(np.stack([sets[first][np.cumsum(first) - 1][~first], sets[~first]]), axis=1)
    pairs = pairs[:, pairs[0] != pairs[1]]
    joined = mix(mix(pairs[0].astype(np.uint64)) + pairs[1].astype(np.uint64))
    names = np.concatenate([given[first], joined, joined]).view(np.int64)
    members = np.concatenate([sets[first], pairs[0], pairs[1]])
    # A set's rows lie side by side, so shuffle files, which are compressed, hardly repeat its hash.
    order = np.argsort(members, kind="stable")
    names, members = names[order], members[order]
    for k in range(0, len(names), 500_000):
        yield pa.RecordBatch.from_arrays([pa.array(names[k : k + 500_000]), pa.array(members[k : k + 500_000])], ["signature", "set"])


def _signature_rows(docs: DataFrame, size: int, percent: int, share: int = 0, shares: int = 1) -> DataFrame:
    """(signature, set) rows that join the sets which have a signature of this share in common."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[int, np.ndarray] = {}
            for _, hashes in sets_of(batch.column(0), size):
                if len(hashes) and (key := set_id(hashes)) not in found:
                    own = signatures(hashes, percent)
                    found[key] = own[own % np.uint64(shares) == share]
            if found:
                yield from combined(np.concatenate([*found.values()]), np.repeat(np.array([*found], np.int64), [len(s) for s in found.values()]))

    return docs.select("text").mapInArrow(run, "signature long, set long")


def linked_pairs(sets: dict[int, np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all sets which links among these sets join."""
    keys = sorted(sets, key=lambda k: (len(sets[k]), k))
    sizes = np.array([len(sets[k]) for k in keys])
    sketch = np.zeros((len(keys), SKETCH // 64), np.uint64)
    for row, k in enumerate(keys):
        odd = np.bincount((sets[k] % np.uint64(SKETCH)).astype(np.int64), minlength=SKETCH) % 2
        sketch[row] = np.packbits(odd.astype(np.uint8)).view(np.uint64)
    group, out = np.arange(len(keys)), []
    for row in range(len(keys) - 1):
        end = int(np.searchsorted(sizes, sizes[row] * 100 // percent, "right"))
        others = row + 1 + np.flatnonzero(group[row + 1 : end] != group[row])
        apart = np.bitwise_count(sketch[others] ^ sketch[row]).sum(axis=1)
        for other in others[apart <= (sizes[others] + sizes[row]) * (100 - percent) // (100 + percent)].tolist():
            if group[other] == group[row]:
                continue
            a, b = sets[keys[row]], sets[keys[other]]
            both = len(a) - len(np.setdiff1d(a, b, assume_unique=True))
            if 100 * both >= percent * (len(a) + len(b) - both):
                group[group == group[other]] = group[row]
                out.append((keys[row], keys[other]))
    return out


def classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id): the smallest id that links lead to, for every row of the table."""
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), set_id(s) if len(s) else None) for _, s in sets_of(batch.column(1), size)]
            columns = [batch.column(0), pa.array([n for n, _ in found], pa.int64()), pa.array([k for _, k in found], pa.int64()), pc.utf8_length(batch.column(1)).cast("int64")]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set", "chars"])

    rows = docs.withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(measure, "doc_id long, n_shingles long, set long, chars long").checkpoint()
    links = []
    for share in range(SHARES):
        links.append(stars(_signature_rows(docs.where("doc_id is not null"), size, percent, share, SHARES), "signature", "set"))
        release(docs.sparkSession)
    clusters = components(reduce(DataFrame.unionByName, links))
    sets = rows.where("doc_id is not null and set is not null").groupBy("set").agg(F.min("doc_id").alias("doc_id"), F.max("chars").alias("chars"))
    members = sets.join(clusters.withColumnRenamed("node", "set"), "set").select("doc_id", "component", "chars").checkpoint()
    release(docs.sparkSession)
    # A cluster's texts go into blocks by a hash; each block is compared with itself and every other, each pair of blocks in a task of its own.
    volume = members.groupBy("component").agg(F.ceil(F.sum("chars") / (COMPARED / 2)).cast("int").alias("blocks"))
    texts = docs.join(members.join(volume, "component").select("doc_id", "component", "blocks"), "doc_id")
    blocked = texts.withColumn("own", F.pmod(F.xxhash64("text"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    compared = blocked.withColumn("other", other).select("component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "text")

    def compare(table: pa.Table) -> pa.Table:
        found = linked_pairs({set_id(s): s for _, s in sets_of(table.column("text"), size) if len(s)}, percent)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    links = compared.groupBy("component", "low", "high").applyInArrow(compare, "a long, b long")
    linked = components(links).withColumnRenamed("node", "set")
    named = sets.join(linked, "set", "left").withColumn("component", F.coalesce("component", "set"))
    lowest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    final = named.join(lowest, "component").select("set", "component_id").checkpoint()
    labelled = rows.join(final, "set", "left")
    return labelled.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the size of its set of four-word runs and its class of near duplicates."""
    return classes(spark.read.parquet(f"{folder}/documents.parquet"))
