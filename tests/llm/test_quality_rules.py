"""Counts against plain Python, and verdicts by rules that agree or abstain."""

import collections
import random
import re

from spokewise.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    words = WORD.findall(text or "")
    windows = collections.Counter(zip(words, words[1:], words[2:]))
    covered = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return len(words), len("".join(words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)


def test_counts_equal_plain_python(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice(["a", "b", "É", "#", " ", " ", "\n", "\t", "\u00a0", "\U0001f600"]) for _ in range(rng.randrange(80))) for _ in range(300)]
    texts += [None, "", " \n ", "a b c", "a a a a", "x y z " * 20_000]
    df = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, measures string")
    for r in quality_rules.measure(df).collect():
        m = r.measures
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == counts(texts[r.doc_id])


def test_estimates_find_the_rules_that_agree():
    # Made-up votes: 100 texts that two rules doubt, 900 that they don't; the third rule votes at random.
    votes = {(-1, -1, 1): 50, (-1, -1, -1): 50, (1, 1, 1): 450, (1, 1, -1): 450}
    prior, weights = quality_rules.estimate(votes)
    assert prior > 0 and weights[0][-1] < -3 and weights[1][-1] < -3 and abs(weights[2][-1]) < 0.1
    assert quality_rules.estimate({}) == (0.0, [])


def test_verdicts(spark, small_dir):
    folder = small_dir.replace("sf0.001", "sf0.01")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect() if r.quality is not None}
    rows = quality_rules.rule_verdicts(spark, folder).collect()
    judged = [r for r in rows if r.doc_id in labels and not r.base_failed]
    assert sum(r.kept == (labels[r.doc_id] == 1) for r in judged) > 0.95 * len(judged)
    assert not any(r.kept and r.base_failed for r in rows)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert quality_rules.judge(quality_rules.measure(empty)).count() == 0
