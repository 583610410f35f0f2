"""Repeated lines: runs at any place, copies, and a plain version of the whole removal."""

import random
from collections import Counter

from spokewise.llm import line_dedup


def shortened(spark, texts):
    df = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, removed string")
    return sorted(line_dedup.remove_repeated(df).collect(), key=lambda r: r.doc_id)


def test_runs_go_from_unlike_texts_whole(spark):
    rng = random.Random(1)
    for n in (2, 5, 40):
        run = [f"line {rng.random()}" for _ in range(n)]
        around = [([f"x{k} {j}" for j in range(rng.randrange(1, 12))], [f"y{k} {j}" for j in range(rng.randrange(1, 12))]) for k in range(30)]
        found = shortened(spark, ["\n".join(a + run + b) for a, b in around])
        assert [r.text for r in found] == ["\n".join(a + run * (k == 0) + b) for k, (a, b) in enumerate(around)]
        assert [r.removed and [tuple(x) for x in r.removed] for r in found] == [[(len(a) + 1, n, 0)] if k else None for k, (a, _) in enumerate(around)]


def test_removal_equals_a_plain_version(spark):
    rng = random.Random(2)
    pool = [["α", "beta", "c"], ["d", "e"], ["f", "g", "h", "i"]] + [[f"{k}", f"{k}x", f"{k}y"] for k in range(8)]
    texts = ["\n".join(line for _ in range(rng.randrange(6)) for line in rng.choice(pool)) for _ in range(120)] + [" \n ", " \n ", "one\ntwo"] * 2
    first, want = {}, []
    pairs = Counter(pair for text in texts for pair in zip(text.split("\n"), text.split("\n")[1:]))
    for k, text in enumerate(texts):
        lines, gone, kept = text.split("\n"), set(), set()
        for at, pair in enumerate(zip(lines, lines[1:])):
            if "".join(pair).strip():
                (kept if first.setdefault(pair, (k, at)) == (k, at) and pairs[pair] > 1 else gone if pairs[pair] > 1 else set()).update({at, at + 1})
        want.append("\n".join(line for at, line in enumerate(lines) if at not in gone - kept))
    found = shortened(spark, texts)
    assert [r.text for r in found] == want
    assert {line for t in texts for line in t.split("\n")} == {line for t in want for line in t.split("\n")}
    assert all(sum(x.n_lines for x in r.removed or []) == len(t.split("\n")) - len(r.text.split("\n")) * (r.text != "") for r, t in zip(found, texts) if t)


def test_removed_runs_stand_whole_in_the_document_named(spark):
    rng = random.Random(3)
    texts = ["a\nb", "a\nb\nc", "b\nc", "x\nx\nx\nx", "c\nx\nx"] + ["\n".join(rng.choices("pqrst", k=rng.randrange(1, 9))) for _ in range(60)]
    found = shortened(spark, texts)
    assert [r.text for r in found[:5]] == ["a\nb", "b\nc", "", "x\nx", "c"]
    for row, text in zip(found, texts):
        for first_line, n_lines, kept_in in row.removed or []:
            run = text.split("\n")[first_line - 1 : first_line - 1 + n_lines]
            kept = found[kept_in].text.split("\n")
            assert any(kept[k : k + n_lines] == run for k in range(len(kept))), (row, kept)


def test_texts_of_one_id_keep_their_own_lines(spark):
    rows = [(1, "a\nb\nc"), (2, "a\nb\nd"), (2, "e\nf\ng")]
    found = line_dedup.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in found) == ["a\nb\nc", "d", "e\nf\ng"]


def test_odd_rows(spark):
    rows = [(1, "a\nb", None), (1, "a\nb", None), (2, "a\nb", 5), (None, "a\nb", 5), (3, None, 5), (4, "z\n" * 50_000, 5)]
    out = line_dedup.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string, hash long")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in out if r.doc_id not in (3, 4)) == [(0, "a\nb"), (1, "a\nb"), (1, "a\nb"), (2, "")]
    assert next(r.text for r in out if r.doc_id == 3) is None
    assert line_dedup.remove_repeated(spark.createDataFrame([], "doc_id long, text string")).count() == 0
