"""Passages that documents share: paragraph MinHash bands, comparison of the whole stretch, one kept place per cluster.

Copied passages seldom keep to line breaks, so paragraphs are chosen by content: a run of ``RUN`` words is
an anchor if it hashes lowest among ``SPACING`` successive ones, and a paragraph is the ``PARAGRAPH`` words
around an anchor, ``LEAD`` of them before it. Texts that agree in 25 words have an anchor in common there. So do near copies of more than 50
words: with a Jaccard similarity of 0.8 over five-word runs, so few words differ that 25 others agree in a
row. (Words are runs between white space, with A to Z lower-cased.)

A paragraph whose anchor stands in several documents is compared with the anchor's first place, that in the smallest
document. This is enough unless that document only quotes a few words of the passage. So paragraphs that differ from the
first one also get a MinHash signature of their five-word runs, and are compared with the first place of each band of
``ROWS`` minima, and of all their runs together. A quote takes the first place under some bands at most, and under all
runs never that of a longer copy.

Both texts are followed word by word to both sides as far as they agree. Stretches that agree with one document
are joined across differing words while the whole has a similarity of ``PERCENT`` per cent or more, and count
from ``WORDS`` words on. Matching places form clusters, the components of their links. The place in the smallest document
stays and the others are removed, except for words that another cluster keeps there. So each removed
passage, or a near copy of it, still stands whole in the document that ``kept_in`` names.

Shorter texts, null texts and documents without an id have no passages, and what only one document
repeats stays. Ids are whole numbers; rows with the same id count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.llm.components import components, release
from spokewise.llm.text import blocks, mix, shingles

WORDS = 32
RUN = 12
SPACING = 14
PARAGRAPH, LEAD = 36, 12
BANDS, ROWS = 4, 2
SHINGLE = 5
PERCENT = 80
_HASHES = np.random.default_rng(7).integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Words before and from an anchor that are compared. The first paragraph that lies whole in a passage has its anchor
# at most LEAD + SPACING words after the start, and the last one PARAGRAPH - LEAD + SPACING before the end.
BEFORE, FROM = LEAD + SPACING, PARAGRAPH - LEAD + SPACING + 2


def anchors(runs: np.ndarray) -> np.ndarray:
    """Places of a text's anchors, from the hashes of its runs of words; at least ``SPACING`` of them."""
    lowest = np.lib.stride_tricks.sliding_window_view(runs, SPACING).argmin(axis=1) + np.arange(len(runs) - SPACING + 1)
    return lowest[np.concatenate([[True], lowest[1:] != lowest[:-1]])]


def _places(docs: DataFrame) -> DataFrame:
    """(doc_id, version, place, anchor) of all anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(2)):
                runs, first = shingles(block.word_hashes(), block.bounds, RUN)
                long = np.flatnonzero(np.diff(block.bounds) >= WORDS)
                found = [anchors(runs[first[k] : first[k + 1]]) for k in long]
                if found:
                    rows, places = np.repeat(long, [len(a) for a in found]), np.concatenate(found)
                    yield pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(rows + block.first)) for c in (0, 1)), pa.array(places, pa.int32()), pa.array(runs[first[rows] + places].view(np.int64))], ["doc_id", "version", "place", "anchor"])

    return docs.mapInArrow(run, "doc_id long, version int, place int, anchor long")


def around(words: np.ndarray, low: np.ndarray, high: np.ndarray, places: np.ndarray, outside: int) -> np.ndarray:
    """The words around each place, and ``outside`` where its text, from ``low`` to ``high``, has none."""
    at = (low + places)[:, None] + np.arange(-BEFORE, FROM)
    inside = (at >= low[:, None]) & (at < high[:, None])
    return np.where(inside, words[np.where(inside, at, 0)] | np.uint32(2), np.uint32(outside))


def _listed(column: pa.Array, block) -> tuple[np.ndarray, pa.Array]:
    """The entries of a block's lists, and the text of each."""
    part = column.slice(block.first, len(block))
    return np.repeat(np.arange(len(block)), part.value_lengths().to_numpy(zero_copy_only=False)), part.flatten()


def paragraph_keys(runs: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """The keys of paragraphs, (paragraphs, 1 + bands), from the hashes of their five-word runs and of their anchors."""
    lowest = np.stack([(runs * h).min(axis=1) for h in _HASHES], axis=1).reshape(len(runs), BANDS, ROWS)
    bands = mix(lowest * np.arange(1, 2 * ROWS, 2, dtype=np.uint64)).sum(axis=2)
    keys = np.hstack([mix(runs).sum(axis=1, keepdims=True), bands])
    return mix(mix(keys + np.arange(keys.shape[1], dtype=np.uint64)) ^ anchor.astype(np.uint64)[:, None])


def _keys(docs: DataFrame, held: DataFrame) -> DataFrame:
    """(doc_id, version, place, anchor, keys) of the paragraphs at the given anchors."""
    lists = held.groupBy("doc_id", "version").agg(F.collect_list(F.struct("place", "anchor")).alias("places"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(2)):
                rows, entries = _listed(batch.column(3), block)
                runs, first = shingles(block.word_hashes(), block.bounds, SHINGLE)
                for k in range(0, len(rows), 50_000):
                    part, (place, anchor) = rows[k : k + 50_000], entries.slice(k, 50_000).flatten()
                    at = (first[part] + place.to_numpy())[:, None] + np.arange(-LEAD, PARAGRAPH - LEAD - SHINGLE + 1)
                    # A paragraph that its text cuts short repeats its outer run, which changes no minimum.
                    at = np.clip(at, first[part][:, None], first[part + 1][:, None] - 1)
                    keys = paragraph_keys(runs[at], anchor.to_numpy())
                    lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32), keys.ravel().view(np.int64))
                    own = [batch.column(c).take(pa.array(part + block.first)) for c in (0, 1)]
                    yield pa.RecordBatch.from_arrays([*own, place, anchor, lists], ["doc_id", "version", "place", "anchor", "keys"])

    texts = docs.join(lists, ["doc_id", "version"]).dropDuplicates(["doc_id", "version"]).select("doc_id", "version", "text", "places")
    return texts.mapInArrow(run, "doc_id long, version int, place int, anchor long, keys array<long>")


def _first(keys: DataFrame, key: str, *more: str) -> DataFrame:
    """Each place after the first document of its key, with the first place, ``kept``."""
    first = keys.groupBy(key).agg(F.min(F.struct("doc_id", "version", "place", *more)).alias("kept"), F.max("doc_id").alias("high"))
    return keys.join(first.where("kept.doc_id < high").drop("high"), key).where("doc_id > kept.doc_id")


def _anchored(paragraphs: DataFrame) -> DataFrame:
    """Paragraphs with the first place of their anchor, and with their keys if they differ from the paragraph there."""
    found = _first(paragraphs.withColumn("whole", F.col("keys")[0]), "anchor", "whole")
    return found.select("doc_id", "version", "place", "kept", F.when(F.col("whole") != F.col("kept.whole"), F.col("keys")).alias("keys"))


def _candidates(anchored: DataFrame) -> DataFrame:
    """Paragraphs with places of earlier documents to compare them with."""
    other = _first(anchored.where("keys is not null").select("doc_id", "version", "place", F.explode("keys").alias("key")), "key")
    kept = [F.col(f"kept.{c}").alias(name) for c, name in (("doc_id", "kept_in"), ("version", "kept_version"), ("place", "kept_place"))]
    columns = ["doc_id", "version", "place", *kept]
    return anchored.select(columns).unionByName(other.select(columns)).distinct()


def _ends(later: DataFrame) -> DataFrame:
    """Candidates without those between others that agree with the same document.

    Runs of words that touch agree throughout, so only where they begin and end is anything left to
    compare. ``n_sure`` words from a beginning agree.
    """
    row = ["doc_id", "version", "kept_in", "kept_version", F.col("kept_place") - F.col("place")]
    order = Window.partitionBy(*row).orderBy("place")
    begins = F.coalesce(F.col("place") - F.lag("place").over(order) > RUN, F.lit(True))
    ends = F.coalesce(F.lead("place").over(order) - F.col("place") > RUN, F.lit(True))
    edges = later.withColumns({"begins": begins, "ends": ends}).where("begins or ends")
    sure = F.when(F.col("begins") & ~F.col("ends"), F.lead("place").over(order) - F.col("place")).otherwise(0) + RUN
    return edges.withColumn("n_sure", sure).drop("begins", "ends")


def _surroundings(docs: DataFrame, ends: DataFrame) -> DataFrame:
    """(kept_in, kept_version, kept_place, words): the earlier places with the words around them."""
    kept = ends.select(F.col("kept_in").alias("doc_id"), F.col("kept_version").alias("version"), "kept_place").distinct()
    lists = kept.groupBy("doc_id", "version").agg(F.collect_list("kept_place").alias("places"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(2)):
                rows, entries = _listed(batch.column(3), block)
                words = block.word_hashes().astype(np.uint32)
                for k in range(0, len(rows) if len(words) else 0, 50_000):
                    part, place = rows[k : k + 50_000], entries.slice(k, 50_000)
                    found = around(words, block.bounds[part], block.bounds[part + 1], place.to_numpy(), 0)
                    own = [batch.column(c).take(pa.array(part + block.first)) for c in (0, 1)]
                    yield pa.RecordBatch.from_arrays([*own, place, pa.array([f.tobytes() for f in found], pa.binary())], ["kept_in", "kept_version", "kept_place", "words"])

    return docs.join(lists, ["doc_id", "version"]).dropDuplicates(["doc_id", "version"]).select("doc_id", "version", "text", "places").mapInArrow(run, "kept_in long, kept_version int, kept_place int, words binary")


def similar(a: list[int], b: list[int]) -> list[int] | None:
    """Both stretches and what is between as one, if it is similar enough.

    A stretch is its start and end in the later text, those in the earlier one, and how many five-word runs agree.
    """
    if b[0] - a[0] == b[2] - a[2] and b[0] <= a[1] - SHINGLE + 1:  # they overlap
        end = max(a[1], b[1])
        return [a[0], end, a[2], max(a[3], b[3]), a[4] + end - a[1]]
    if b[0] < a[1] - SHINGLE or b[2] < a[3] - SHINGLE:
        return None
    both = a[4] + b[4]
    either = (b[1] - a[0]) + (b[3] - a[2]) - 2 * (SHINGLE - 1) - both
    return [a[0], b[1], a[2], b[3], both] if 100 * both >= PERCENT * either else None


def joined(stretches: list[list[int]]) -> list[list[int]]:
    """Stretches, sorted by start, joined where the whole is similar enough."""
    out: list[list[int]] = []
    for stretch in stretches:
        while out and (whole := similar(out[-1], stretch)):
            stretch = whole
            out.pop()
        out.append(stretch)
    return [s for s in out if s[1] - s[0] >= WORDS]


def _matches(docs: DataFrame, later: DataFrame) -> DataFrame:
    """Passages of documents that an earlier one has, with their places in both."""
    lists = later.groupBy("doc_id", "version").agg(F.collect_list(F.struct("place", "kept_in", "kept_place", "n_sure", "words")).alias("places"))
    names = ["doc_id", "first_word", "n_words", "kept_in", "kept_first", "kept_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for block in blocks(batch.column(2)):
                rows, entries = _listed(batch.column(3), block)
                words, found = block.word_hashes().astype(np.uint32), {}
                for k in range(0, len(rows) if len(words) else 0, 50_000):
                    part = rows[k : k + 50_000]
                    place, kept_in, kept_place, sure, other = entries.slice(k, 50_000).flatten()
                    place, kept_place = place.to_numpy().astype(np.int64), kept_place.to_numpy().astype(np.int64)
                    other = np.frombuffer(b"".join(other.to_pylist()), np.uint32).reshape(-1, BEFORE + FROM)
                    differ = around(words, block.bounds[part], block.bounds[part + 1], place, 1) != other
                    edge = np.ones((len(part), 1), bool)
                    right = np.hstack([differ[:, BEFORE:], edge]).argmax(axis=1)
                    right = np.where(right >= RUN, np.maximum(right, sure.to_numpy()), 0)
                    left = np.hstack([differ[:, :BEFORE][:, ::-1], edge]).argmax(axis=1)
                    values = np.stack([place - left, place + right, kept_place - left, kept_place + right, left + right - SHINGLE + 1], axis=1)
                    for row, kept, value in zip(part[right >= RUN].tolist(), kept_in.to_numpy()[right >= RUN].tolist(), values[right >= RUN].tolist()):
                        found.setdefault((row, kept), []).append(value)
                out = [(ids[block.first + row], s[0], s[1] - s[0], kept, s[2], s[3] - s[2]) for (row, kept), all_of in found.items() for s in joined(sorted(all_of))]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names)

    return docs.join(lists, ["doc_id", "version"]).select("doc_id", "version", "text", "places").mapInArrow(run, ", ".join(f"{n} long" for n in names))


def _longest(matches: DataFrame) -> DataFrame:
    """Matches without those that are a small part of another match of their document."""
    order = Window.partitionBy("doc_id").orderBy("first_word").rangeBetween(Window.unboundedPreceding, SHINGLE)
    end = F.col("first_word") + F.col("n_words")
    widest = F.max(F.struct(end.alias("end"), "n_words")).over(order)
    part = (widest["end"] >= end - SHINGLE) & (100 * F.col("n_words") < PERCENT * widest["n_words"])
    return matches.withColumn("part", part).where("not part").drop("part")


def _spots(matches: DataFrame) -> DataFrame:
    """(doc_id, first_word, n_words, spot) of all matching places; those of a document that are nearly the same share a spot."""
    earlier = matches.select(F.col("kept_in").alias("doc_id"), F.col("kept_first").alias("first_word"), F.col("kept_words").alias("n_words"))
    places = matches.select("doc_id", "first_word", "n_words").unionByName(earlier).distinct()
    order = Window.partitionBy("doc_id").orderBy("first_word", "n_words")
    before, own = F.lag(F.struct("first_word", "n_words")).over(order), F.col("first_word") + F.col("n_words")
    both = F.least(own, before["first_word"] + before["n_words"]) - F.col("first_word")
    same = 100 * both >= PERCENT * F.greatest("n_words", before["n_words"])
    number = F.sum(F.when(same, 0).otherwise(1)).over(order)
    return places.withColumn("spot", F.xxhash64("doc_id", number))


def _clustered(matches: DataFrame) -> DataFrame:
    """(doc_id, first_word, end, passage_id, kept_in, stays) of every spot; one spot of each cluster stays."""
    spots = _spots(matches).checkpoint()
    later = matches.join(spots.withColumnRenamed("spot", "a"), ["doc_id", "first_word", "n_words"])
    links = later.join(spots.select(F.col("doc_id").alias("kept_in"), F.col("first_word").alias("kept_first"), F.col("n_words").alias("kept_words"), F.col("spot").alias("b")), ["kept_in", "kept_first", "kept_words"])
    clusters = components(links.select("a", "b"))
    whole = spots.groupBy("spot", "doc_id").agg(F.min("first_word").alias("first_word"), F.max(F.col("first_word") + F.col("n_words")).alias("end"))
    named = whole.join(clusters.withColumnRenamed("node", "spot"), "spot").checkpoint()
    kept = named.groupBy("component").agg(F.min(F.struct("doc_id", "first_word", "spot")).alias("kept"))
    return named.join(kept, "component").select("doc_id", "first_word", "end", F.col("component").alias("passage_id"), F.col("kept.doc_id").alias("kept_in"), (F.col("spot") == F.col("kept.spot")).alias("stays"))


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every place of a passage that documents share: doc_id, first_word, n_words, passage_id, kept_in, removed."""
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.hash(text).alias("version"), F.col(text).alias("text")).where("doc_id is not null and text is not null")
    # Most anchors stand in one document only, so finding places a second time costs less than keeping all of them on disk.
    places = _places(docs)
    shared = places.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("anchor")
    # The shared ones are stored, so all the others are off the disk before texts are shuffled.
    held = places.join(shared, "anchor").checkpoint()
    release(docs.sparkSession)
    keys = _keys(docs, held).checkpoint()
    del held
    release(docs.sparkSession)
    anchored = _anchored(keys).checkpoint()
    del keys  # and with it its files
    release(docs.sparkSession)
    candidates = _candidates(anchored).checkpoint()
    del anchored
    release(docs.sparkSession)
    ends = _ends(candidates).checkpoint()
    del candidates
    release(docs.sparkSession)
    words = _surroundings(docs, ends).checkpoint()
    release(docs.sparkSession)
    found = _longest(_matches(docs, ends.join(words, ["kept_in", "kept_version", "kept_place"])).distinct()).checkpoint()
    del ends, words
    release(docs.sparkSession)
    # What another cluster keeps in a document isn't removed there. A remainder shorter than a passage stays too.
    order = Window.partitionBy("doc_id").orderBy("first_word", F.desc("end"))
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)
    start = F.greatest("first_word", F.max(F.when(F.col("stays"), F.col("end"))).over(before))
    end = F.least("end", F.min(F.when(F.col("stays"), F.col("first_word"))).over(after))
    cut = _clustered(found).withColumns({"start": start, "stop": end}).withColumn("removed", ~F.col("stays") & (F.col("stop") - F.col("start") >= WORDS))
    first, last = F.when(F.col("removed"), F.col("start")).otherwise(F.col("first_word")), F.when(F.col("removed"), F.col("stop")).otherwise(F.col("end"))
    return cut.select("doc_id", first.alias("first_word"), (last - first).alias("n_words"), "passage_id", "kept_in", "removed")


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents repeat passages of other documents, and which document keeps each."""
    return repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
