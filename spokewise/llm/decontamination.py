"""Find benchmark passages in a corpus with an Aho-Corasick automaton over the benchmark's word windows.

Texts are compared as words of letters and digits: A to Z are lower-cased, ASCII punctuation and
white space only separate words, and every other character belongs to a word. Each run of
``WINDOW`` consecutive words of a benchmark item is a window; an item of fewer words, but not
none, is one window. The automaton reads each normalised text once and finds every occurrence of
every window. Each normalised word keeps its place in the original text, so hits are spans of it.

Null and wordless texts, of documents or items, have no hits. Items with a null id are found under
an empty id. Repeated documents each keep their row.

The driver and every task hold at most ``BLOCK_CHARS`` of benchmark text and its automaton, about
100 MB. A larger benchmark is searched block after block, each a pass over the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokewise.llm.text import Block, blocks
from spokewise.llm.worker import kept

WINDOW = 10
BLOCK_CHARS = 200_000
SPAN = "struct<first_word: int, end_word: int, start: int, end: int>"
HITS = f"struct<n_words: bigint, n_hit: bigint, items: array<string>, spans: array<{SPAN}>>"

_SEPARATORS = np.ones(256, bool)
_SEPARATORS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def normalise(block: Block) -> tuple[str, np.ndarray]:
    """The block's words, lower-cased and each with a blank behind, and where each one starts there.

    Every text begins with a newline and a blank, so no window goes on from one text to the next.
    Bytes stand for characters, one for one.
    """
    lengths = block.ends - block.starts
    places = np.cumsum(lengths + 1) - lengths - 1 + 2 * (block.rows + 1)
    out = np.full(int(lengths.sum()) + len(lengths) + 2 * len(block), 32, np.uint8)
    out[_inside(places, places + lengths, len(out))] = _LOWER[block.data[_inside(block.starts, block.ends, len(block.data))]]
    before = np.concatenate([[0], np.cumsum(lengths + 1)])[block.bounds[:-1]]
    out[before + 2 * np.arange(len(block))] = 10
    return out.tobytes().decode("latin-1"), places


def _inside(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a range; ranges may touch."""
    steps = np.zeros(size + 1, np.int8)
    steps[starts] += 1
    steps[ends] -= 1
    return np.cumsum(steps[:-1], dtype=np.int8).view(bool)


def automaton(items: list[tuple[str, str]], window: int) -> ahocorasick.Automaton:
    """All windows of (id, text) pairs, each with its number of words and the ids of its items."""
    found: dict[str, tuple[int, set[str]]] = {}
    for block in blocks(pa.array([text for _, text in items], pa.string()), separators=_SEPARATORS):
        text, places = normalise(block)
        for row in range(len(block)):
            first, end = block.bounds[row : row + 2].tolist()
            for k in range(first, max(end - window, first) + 1 if end > first else first):
                last = min(k + window, end) - 1
                key = text[places[k] - 1 : places[last] + block.ends[last] - block.starts[last] + 1]
                found.setdefault(key, (last - k + 1, set()))[1].add(items[block.first + row][0])
    out = ahocorasick.Automaton()
    for key, value in found.items():
        out.add_word(key, value)
    out.make_automaton()
    return out


def _search(block: Block, windows: ahocorasick.Automaton, before: list[dict | None]) -> Iterator[dict]:
    """What the windows hit in each text, with what earlier blocks of items have hit in it."""
    text, places = normalise(block)
    steps = np.zeros(len(places) + 1, np.int64)
    items: dict[int, set[str]] = {}
    if len(windows):
        for end, (n, ids) in windows.iter(text):
            last = int(np.searchsorted(places, end, "right"))
            steps[last - n] += 1
            steps[last] -= 1
            items.setdefault(int(np.searchsorted(block.bounds, last - 1, "right")) - 1, set()).update(ids)
    for row, old in enumerate(before):
        if old:
            for span in old["spans"]:
                steps[block.bounds[row] + span["first_word"]] += 1
                steps[block.bounds[row] + span["end_word"]] -= 1
            if old["items"]:
                items.setdefault(row, set()).update(old["items"])
    hit = np.cumsum(steps[:-1]) > 0
    for row in range(len(block)):
        first, end = block.bounds[row : row + 2].tolist()
        out = {"n_words": end - first, "n_hit": 0, "items": [], "spans": []}
        if row in items:
            own = np.concatenate([[False], hit[first:end], [False]])
            turns = np.flatnonzero(own[1:] != own[:-1])
            characters = np.cumsum((block.data[block.offsets[row] : block.offsets[row + 1]] & 0xC0) != 0x80)
            out["n_hit"], out["items"] = int(own.sum()), sorted(items[row])
            for a, b in turns.reshape(-1, 2).tolist():
                start, stop = block.starts[first + a] - block.offsets[row], block.ends[first + b - 1] - block.offsets[row]
                out["spans"].append({"first_word": a, "end_word": b, "start": int(characters[start]) - 1, "end": int(characters[stop - 1])})
        yield out


def _item_blocks(items: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[str, str]]]:
    rows = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")), F.col(text)).where(F.col(text) != "")
    held, size = [], 0
    for row in rows.toLocalIterator():
        if held and size + len(row[1]) > BLOCK_CHARS:
            yield held
            held, size = [], 0
        held.append(tuple(row))
        size += len(row[1])
    yield held


def find_passages(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", to: str = "hits", window: int = WINDOW) -> DataFrame:
    """The documents with a column of what they hold of the items: words hit, item ids, merged spans.

    A column that already has the name ``to`` is replaced. No shuffle: each text is read where it lies.
    """
    out = docs.withColumn(to, F.lit(None).cast(HITS))
    for k, block in enumerate(_item_blocks(items, item_id, item_text)):
        out = _with_hits(out.checkpoint() if k else out, block, text, to, window)
    return out


def _with_hits(docs: DataFrame, items: list[tuple[str, str]], text: str, to: str, window: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)
    names = docs.columns
    at = names.index(to)
    kind = pa.struct({"n_words": pa.int64(), "n_hit": pa.int64(), "items": pa.list_(pa.string()), "spans": pa.list_(pa.struct({k: pa.int32() for k in ("first_word", "end_word", "start", "end")}))})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = kept(shared.value, lambda items: automaton(items, window))
        for batch in batches:
            found = []
            for block in blocks(batch.column(names.index(text)), separators=_SEPARATORS):
                found += _search(block, windows, batch.column(at).slice(block.first, len(block)).to_pylist())
            columns = list(batch.columns)
            columns[at] = pa.array(found, kind)
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.mapInArrow(run, T.StructType([T.StructField(f.name, f.dataType) for f in docs.schema]))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many of its words lie in passages of the benchmark, and of which items."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    hits = find_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return hits.select(
        "doc_id",
        "hits.n_words",
        "hits.n_hit",
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        (F.col("hits.n_hit") > 0).alias("contaminated"),
        "hits.spans",
    )
