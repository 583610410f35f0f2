"""The language model: base scores by plain counting, and better held-out scores."""

import collections
import math
import re

import pytest

from spokewise.llm import language_model


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def test_base_scores_equal_plain_counts(spark, small_dir, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 50)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = language_model.document_scores(spark, small_dir).collect()
    counts = collections.Counter(w for r in rows if not r.held_out for w in words(texts[r.doc_id]))
    n, v = sum(counts.values()), len(counts)
    for r in rows:
        own = words(texts[r.doc_id])
        want = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), n)
        assert r.base_score == pytest.approx(want)
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, None, 2), (1, "", 2), (None, "x " * 90_000, 2), (3, "x", 2), (3, "x", 2)], "doc_id long, text string, score long")
    rows = language_model.score(df, df).collect()
    assert sorted(r.n_tokens for r in rows) == [1, 1, 2, 2, 90_001] and all(r.n_known == r.n_tokens for r in rows)
    assert {r.n_known for r in language_model.score(df, df.limit(0)).collect()} == {0}
    assert language_model.score(df.limit(0), df).count() == 0
