"""Quality votes: exact neighbours, odd texts and held-out accuracy."""

import numpy as np

from spokewise.llm import quality


def test_votes_are_weighted_by_similarity(monkeypatch):
    monkeypatch.setattr(quality, "NEIGHBOURS", 2)
    model = quality.Model(np.eye(2, dtype=np.float32), np.array([[1, 0], [0.6, 0.8], [0, 1]], np.float32), np.array([1.0, 0.0, 0.0]), 0.4)
    assert np.allclose(model(np.array([[2, 0], [0, 0]], np.float32)), [1 / 1.6, 0.4])


def test_odd_rows(spark):
    good, bad = "The cat sat on the mat, and then it slept.", "BUY!! NOW!! BUY!! NOW!! ###"
    rows = [(k, good if k % 2 else bad, k) for k in range(40)] + [(40, None, 0), (41, "", 0), (41, "", 0), (None, good * 5000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score long")
    labels = spark.createDataFrame([(k, k % 2) for k in range(30)] + [(1, 1), (2, None), (None, 1)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.score(docs, quality.fit(docs, labels)).collect()}
    assert len(scores) == 43 and scores[39] > 0.7 > scores[38] and scores[None] > 0.7 and 0 <= scores[40] == scores[41] <= 1
    nothing = quality.fit(docs, labels.limit(0))
    assert {r.score for r in quality.score(docs, nothing).collect()} == {0.5}
    assert quality.score(docs.limit(0), nothing).count() == 0


def test_held_out_documents_get_their_label(spark, small_dir):
    folder = small_dir.replace("sf0.001", "sf0.01")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in quality.document_quality(spark, folder).collect() if r.held_out and labels.get(r.doc_id) is not None]
    assert np.mean([r.predicted == labels[r.doc_id] for r in rows]) > 0.9
