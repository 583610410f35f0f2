"""Benchmark passages against a search that compares every window with every place."""

import hashlib
import random
import re

from spokewise.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, size):
    """(number of words, number hit, item ids) of each text."""
    out = []
    for text in docs:
        w, hit, ids = words(text), set(), set()
        for item, item_text in items:
            v = words(item_text)
            windows = [v[k : k + size] for k in range(max(1, len(v) - size + 1))] if v else []
            for x in windows:
                for k in range(len(w) - len(x) + 1):
                    if w[k : k + len(x)] == x:
                        hit.update(range(k, k + len(x)))
                        ids.add("" if item is None else str(item))
        out.append((len(w), len(hit), sorted(ids)))
    return out


def small_tables():
    """Made-up texts of few different words, so that windows often recur and overlap."""
    rng = random.Random(5)
    some = ["a", "b", "É", "c1", "B", "ça"]
    text = lambda n: "".join(rng.choice(some) + rng.choice([" ", ", ", "\n", "--", "\t"]) for _ in range(n))
    docs = [text(rng.randrange(60)) for _ in range(150)] + [None, "", " .,", "a", text(3000)]
    items = [(k, text(rng.randrange(1, 9))) for k in range(12)] + [(12, None), (13, "?!"), (None, "a b a"), (3, "É, b")]
    return docs, items


def check(spark, docs, items, size):
    df = spark.createDataFrame([(k, t, "x") for k, t in enumerate(docs)], "doc_id long, text string, hits string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    rows = decontamination.find_passages(df, bench, window=size).collect()
    assert len(rows) == len(docs)
    for r, want in zip(sorted(rows, key=lambda r: r.doc_id), brute_force(docs, items, size)):
        assert (r.hits.n_words, r.hits.n_hit, r.hits["items"]) == want
        assert sum(len(words(r.text[s.start : s.end])) for s in r.hits.spans) == r.hits.n_hit


def test_hits_equal_brute_force(spark):
    check(spark, *small_tables(), size=4)


def test_a_benchmark_of_many_blocks_gives_the_same_hits(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 60)
    check(spark, *small_tables(), size=3)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert [r.hits.n_hit for r in decontamination.find_passages(docs, bench).collect()] == [0]
    assert decontamination.find_passages(docs.limit(0), bench).count() == 0


def test_leaks_of_the_small_corpus(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    items = [tuple(r) for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").select("item_id", "text").collect()]
    want = {d.doc_id: w for d, w in zip(docs, brute_force([d.text for d in docs], items[:0], 10))}
    flat = {d.doc_id: " " + " ".join(words(d.text)) + " " for d in docs}
    found = {r.doc_id: r for r in decontamination.benchmark_leaks(spark, small_dir).collect()}
    assert any(r.contaminated for r in found.values()) and not all(r.contaminated for r in found.values())
    for k, r in found.items():
        ids = sorted(str(i) for i, t in items if any(" " + " ".join(words(t)[j : j + 10]) + " " in flat[k] for j in range(max(1, len(words(t)) - 9))))
        assert (r.n_words, r.n_items, r.contaminated) == (want[k][0], len(ids), bool(ids))
        assert r.items_sha256 == hashlib.sha256(",".join(ids).encode()).hexdigest()
