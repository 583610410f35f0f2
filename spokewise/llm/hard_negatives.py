"""Mine hard negatives: for a query vector and a match of its label, the likest vectors of other labels that are not too like.

Vectors are scaled and rounded down to whole numbers, so inner products are exact and results don't depend on
the order of the work. An anchor's ``positives`` likest rows of its own label are its positives. For each of them,
the negatives are the rows of other labels whose score lies in a band below the positive's: closer ones may be
matches that lack their label, and farther ones teach little.

Both searches compare each anchor with all rows by lists that a cluster of anchors shares. For every cluster,
candidates are sorted once by an upper bound of their inner product with any member: a candidate of length r at
angle t from the cluster's centre, whose members lie within angle m of it, scores at most r cos(t - m) for each unit of a
member's length (r if t < m). Every member walks the list until what it has found is certain to be complete, because the bound has fallen
below its worst hit or below its band.

Anchors are sent to the tasks in blocks of at most ``BLOCK_BYTES``, and all rows are read once for each block;
rows are never shuffled. Tasks return their few best candidates for each anchor, and a ranking joins these.

Odd input: rows without an id, label or vector, or with a null, NaN or infinite component, take no part. A shorter vector
counts as if filled up with zeros. Rows that share an id are never matched with
each other and each may be found; of anchors that share one, that of the smallest label and vector counts. Scores
of 2**53 or more in size are out of range and count as 2**53.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20
CLUSTERED = 64  # anchors of a cluster, on average
LIST_STEP = 512  # candidates that a cluster's members compare at a time
LIMIT = 2.0**53


@dataclass
class Queries:
    """A block of anchors, sorted by cluster. Each looks for ``best`` rows in each of its score bands."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray  # (anchors, bands): least score, NaN for no band
    high: np.ndarray
    starts: np.ndarray  # where each cluster begins, and the end
    same_label: bool
    best: int


def _unit(vectors: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(lengths > 0, lengths, 1)


def clustered(vectors: np.ndarray, rounds: int = 5) -> np.ndarray:
    """A cluster number for each vector, by direction: a few rounds of spherical k-means from evenly spread starts."""
    units = _unit(vectors)
    centres = units[:: max(1, min(len(units), CLUSTERED))]
    for _ in range(rounds):
        nearest = np.argmax(units @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        centres = np.where(np.bincount(nearest, minlength=len(centres))[:, None] > 0, _unit(sums), centres)
    return np.argmax(units @ centres.T, axis=1)


def upper_bounds(members: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """For each candidate, a bound of its inner product with a unit vector in the direction of any member."""
    units = _unit(members)
    centre = _unit(units.sum(axis=0, keepdims=True))[0]
    widest = np.arccos(np.clip(units @ centre, -1, 1)).max()
    lengths = np.linalg.norm(candidates, axis=1)
    angle = np.arccos(np.clip((candidates @ centre) / np.where(lengths > 0, lengths, 1), -1, 1))
    # The small addition covers rounding.
    return lengths * np.cos(np.maximum(angle - widest, 0)) + 1e-6 * lengths


def _first(scores: np.ndarray, ids: np.ndarray, best: int) -> tuple[np.ndarray, np.ndarray]:
    """The highest ``best`` of each row's scores, ties by smaller id, with their ids."""
    order = np.lexsort((ids, -scores))[:, :best]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _highest(scores: np.ndarray, best: int) -> np.ndarray:
    """Where each row's ``best`` highest scores are, the first of equal ones; columns are in order of id."""
    width = scores.shape[1]
    if width <= best:
        return np.broadcast_to(np.arange(width), scores.shape)
    if np.abs(scores, where=np.isfinite(scores), out=np.zeros_like(scores)).max() * width < LIMIT:
        return np.argpartition(np.arange(width) - scores * width, best - 1, axis=1)[:, :best]
    return np.argsort(-scores, axis=1, kind="stable")[:, :best]


def walk(queries: Queries, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, scores: np.ndarray, hits: np.ndarray) -> None:
    """Bring the best hits, (anchors, bands, best) scores and ids, up to date with more candidates."""
    by_id = np.argsort(ids, kind="stable")
    for a, b in zip(queries.starts[:-1], queries.starts[1:]):
        members = queries.vectors[a:b]
        lengths = np.linalg.norm(members, axis=1)
        bound = upper_bounds(members, vectors)[by_id]
        shared = by_id[np.argsort(-bound, kind="stable")]
        bound = np.sort(bound)[::-1]
        walking = np.arange(a, b)
        for start in range(0, len(shared), LIST_STEP):
            # A band is complete if no further candidate can reach its least score or its worst hit.
            reach = (bound[start] * lengths[walking - a])[:, None]
            open_ = (reach >= queries.low[walking]) & (reach >= scores[walking, :, -1])
            walking = walking[open_.any(axis=1)]
            if not len(walking):
                break
            step = shared[start : start + LIST_STEP]
            step = step[np.argsort(ids[step], kind="stable")]
            products = np.clip(queries.vectors[walking] @ vectors[step].T, -LIMIT, LIMIT)
            fits = (labels[step] == queries.labels[walking, None]) == queries.same_label
            fits &= ids[step] != queries.ids[walking, None]
            products[~fits] = -np.inf
            for band in range(queries.low.shape[1]):
                inside = (products >= np.maximum(queries.low[walking, band], scores[walking, band, -1])[:, None]) & (products <= queries.high[walking, band, None])
                some = np.flatnonzero(inside.any(axis=1))
                if len(some):
                    found = np.where(inside[some], products[some], -np.inf)
                    top = _highest(found, queries.best)
                    rows = walking[some]
                    merged = np.hstack([scores[rows, band], np.take_along_axis(found, top, 1)]), np.hstack([hits[rows, band], ids[step][top]])
                    scores[rows, band], hits[rows, band] = _first(*merged, queries.best)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of doubles as rows of a matrix; shorter ones are filled up with zeros, longer ones cut."""
    sizes, values = np.diff(column.offsets.to_numpy()), column.flatten().to_numpy()
    row, place = np.repeat(np.arange(len(column)), sizes), np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((len(column), width))
    out[row[place < width], place[place < width]] = values[place < width]
    return out


def _search(vectors: DataFrame, queries: Queries) -> DataFrame:
    """(anchor_id, band, id, score, rank): the best rows for every anchor and band of a block, checkpointed."""
    shared = vectors.sparkSession.sparkContext.broadcast(queries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q = shared.value
        scores = np.full((*q.low.shape, q.best), -np.inf)
        hits = np.full(scores.shape, np.iinfo(np.int64).max)
        for batch in batches:
            # Components that no anchor has would be multiplied by zero.
            rows = _matrix(batch.column(2), q.vectors.shape[1])
            walk(q, batch.column(0).to_numpy(), batch.column(1).to_numpy(), rows, scores, hits)
        anchor, band, place = np.nonzero(np.isfinite(scores))
        found = [q.ids[anchor], band, hits[anchor, band, place], scores[anchor, band, place].astype(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["anchor_id", "band", "id", "score"])

    order = Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "id")
    found = vectors.mapInArrow(run, "anchor_id long, band long, id long, score long").withColumn("rank", F.row_number().over(order))
    found = found.where(F.col("rank") <= queries.best).checkpoint()
    shared.unpersist()
    return found


def mine(
    rows: DataFrame,
    anchor: Column,
    row_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 3,
    band: tuple[int, int] = (50, 95),
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows where ``anchor`` holds.

    ``band`` gives the least and highest score of a negative in percent of its positive's score.
    """
    number = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = F.col(row_id).isNotNull() & F.col(label).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    table = rows.where(usable).select(F.col(row_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), number.alias("vector"), anchor.alias("anchor"))
    vectors = table.drop("anchor")
    anchors = table.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("_")).select("id", "_.*").checkpoint()
    size = anchors.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    blocks = -(-size.n * 8 * ((size.width or 0) + 2 * positives + 2) // BLOCK_BYTES)
    out = rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for k in range(blocks):
        block = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == k).orderBy("id").toArrow().combine_chunks()
        if len(block):
            out = out.unionByName(_mine_block(vectors, block, size.width, positives, negatives, band))
    return out


def _mine_block(vectors: DataFrame, block: pa.Table, width: int, positives: int, negatives: int, band: tuple[int, int]) -> DataFrame:
    """``mine`` for a block of anchors, (id, label, vector) in order of id."""
    own = _matrix(block.column("vector").chunk(0), width)
    cluster = clustered(own)
    order = np.argsort(cluster, kind="stable")
    starts = np.append(np.flatnonzero(np.diff(cluster[order], prepend=-1)), len(order))
    ids = block.column("id").to_numpy()
    members = ids[order], block.column("label").to_numpy()[order], own[order]
    any_score = np.full((len(ids), 1), np.inf)
    matches = _search(vectors, Queries(*members, -any_score, any_score, starts, True, positives))
    # The bands of an anchor follow the ranks of its positives; those that are missing keep NaN and take nothing.
    known = matches.select("anchor_id", "rank", "score").toArrow()
    score = known["score"].to_numpy()
    at = np.argsort(order)[np.searchsorted(ids, known["anchor_id"].to_numpy())], known["rank"].to_numpy() - 1
    low, high = np.full((2, len(ids), positives), np.nan)
    low[at], high[at] = -(-score * band[0] // 100), score * band[1] // 100
    others = _search(vectors, Queries(*members, low, high, starts, False, negatives))
    pairs = matches.select("anchor_id", (F.col("rank") - 1).cast("long").alias("band"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return others.join(pairs, ["anchor_id", "band"]).select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
