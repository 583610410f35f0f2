"""Language profiles: hand-counted n-grams, odd texts and held-out accuracy."""

import numpy as np

from spokewise.llm import language


def gram(*codes):
    out = 0
    for c in codes:
        out = out << 21 | (ord(c) if c != "_" else 1)
    return out


def test_ngrams_count_letters_and_one_border_per_gap():
    want = ["a", "b", ("_", "a"), ("a", "_"), ("_", "b"), ("b", "_"), ("_", "a", "_"), ("a", "_", "b"), ("_", "b", "_")]
    assert sorted(language.ngrams(" A,, 1b\n")) == sorted(gram(*w) for w in want)
    assert not len(language.ngrams(None)) and not len(language.ngrams("1 + 2"))


def test_distance_is_the_sum_of_rank_differences():
    a, b, c = (language.most_frequent(t, 300).tolist() for t in ("aaa ab", "bbb ba", "aab ba"))
    judge = language.Judge({"x": a, "y": b}, 300)
    apart = {n: sum(abs(p.index(g) - k) if g in p else 300 for k, g in enumerate(c)) for n, p in (("x", a), ("y", b))}
    name = min(apart, key=apart.get)
    assert judge("aab ba") == (name, 1 - apart[name] / (300 * len(c)))


def test_odd_rows(spark):
    rows = [(1, "der die das und", "de", "x"), (2, "the and of", "en", "x"), (2, "the and of", "en", "x"), (3, None, "en", "x"), (None, "12 !", None, None), (4, "und das " * 50_000, None, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    found = language.identify(df, language.learn(df)).collect()
    assert sorted((r.doc_id or 0, r.lang_pred) for r in found) == [(0, "und"), (1, "de"), (2, "en"), (2, "en"), (3, "und"), (4, "de")]
    assert language.learn(df.limit(0)) == {}
    assert {r.lang_pred for r in language.identify(df, {}).collect()} == {"und"}


def test_held_out_documents_get_their_language(spark, small_dir):
    known = {r.doc_id: r.lang for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = [r for r in language.predicted_languages(spark, small_dir).collect() if r.held_out]
    assert np.mean([r.lang_pred == known[r.doc_id] for r in rows]) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)
