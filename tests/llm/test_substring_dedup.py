"""Shared passages: planted copies at any place, near copies, short repeats and odd rows."""

import random

from spokewise.llm import substring_dedup


def words(rng, n):
    return [f"w{rng.randrange(10**6)}" for _ in range(n)]


def test_planted_passages_are_found_and_nothing_else(spark):
    rng = random.Random(4)
    rows, shared = [], {}
    for k in range(60):
        text = words(rng, 150)
        if k < 30:
            passage = shared.setdefault(k % 10, words(rng, 51 + k % 10 * 8))
            at = rng.randrange(150)
            text[at:at] = passage
        elif k < 40:  # a line that many texts hold, but too short to be a passage
            text[50:50] = [f"hot{j}" for j in range(20)]
        rows.append((k, " ".join(text)))
    twice = " ".join(words(rng, 60))
    rows += [(60, f"{twice} {twice}"), (61, None), (62, ""), (None, rows[0][1]), (63, "same " * 30_000), (64, "same " * 40), (1, rows[1][1])]
    found = substring_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert {r.doc_id for r in found} == {*range(30), 63, 64}
    assert {r.doc_id for r in found if r.removed} == {*range(10, 30), 64}
    # The words around a passage may make a class of two copies only, so any copy can keep one.
    assert all(r.kept_in % 10 == r.doc_id % 10 for r in found if r.doc_id < 30)


def test_near_copies_share_a_class(spark):
    rng = random.Random(5)
    passage = words(rng, 300)
    rows = []
    for k in range(12):
        copy = list(passage)
        for at in range(20 + k, 300, 60):
            copy[at] = f"x{k}"
        rows.append((k, " ".join(words(rng, 40) + copy)))
    found = substring_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found} == set(range(12))
    assert len({r.passage_id for r in found}) < len(found) / 3


def test_short_near_copies_are_found_whole(spark):
    rng, rows, want = random.Random(6), [], {}
    for k, (n, changed) in enumerate([(51, [25]), (55, [27]), (60, [30]), (100, [33, 66])] * 10):
        passage = words(rng, n)
        copy = [f"x{k}" if at in changed else w for at, w in enumerate(passage)]
        before = rng.randrange(60)
        rows += [(k, " ".join(words(rng, 40) + passage + words(rng, 40))), (100 + k, " ".join(words(rng, before) + copy + words(rng, 40)))]
        want |= {k: (40, n, k, False), 100 + k: (before, n, k, True)}
    found = substring_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(want) and {r.doc_id: (r.first_word, r.n_words, r.kept_in, r.removed) for r in found} == want


def test_exact_copies_are_found_whole(spark):
    rng, rows, want = random.Random(7), [], {}
    for k in range(40):
        passage, before = words(rng, 51 + 3 * k), rng.randrange(60)
        rows += [(k, " ".join(passage)), (100 + k, " ".join(words(rng, before) + passage + words(rng, 40)))]
        want |= {k: (0, len(passage)), 100 + k: (before, len(passage))}
    found = substring_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(want) and {r.doc_id: (r.first_word, r.n_words) for r in found} == want


def test_earlier_quotes_do_not_hide_copies(spark):
    """Copies of a quoted passage are all found; of those with a changed word, four fifths at least."""
    rng = random.Random(8)
    for quotes in ([(0, 20), (20, 40), (40, 60)], [(0, 30), (10, 40), (20, 50), (30, 60)], [(0, 45)]):
        for changed in (False, True):
            rows, want = [], {}
            for k in range(40):
                passage = words(rng, 60)
                rows += [(k * 10 + j, " ".join(words(rng, 40) + passage[a:b] + words(rng, 40))) for j, (a, b) in enumerate(quotes)]
                copy = [f"x{k}" if changed and at == 33 else w for at, w in enumerate(passage)]
                before = rng.randrange(60)
                rows += [(1000 + k, " ".join(words(rng, 40) + passage + words(rng, 40))), (2000 + k, " ".join(words(rng, before) + copy + words(rng, 40)))]
                want |= {1000 + k: (40, 60, 1000 + k, False), 2000 + k: (before, 60, 1000 + k, True)}
            found = {(r.doc_id, r.first_word, r.n_words, r.kept_in, r.removed) for r in substring_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
            cut = {doc for doc, *_, removed in found if removed}
            assert sum(2000 + k not in cut for k in range(40)) <= (8 if changed else 0), (quotes, changed)
            if not changed and quotes != [(0, 45)]:
                assert all((doc, *place) in found for doc, place in want.items()), quotes


def test_removed_passages_stand_whole_where_they_are_kept(spark):
    rng = random.Random(9)
    parts = [words(rng, 45) for _ in range(12)]
    texts = []
    for _ in range(120):
        at = rng.randrange(11)
        texts.append(words(rng, rng.randrange(30)) + sum(parts[at : at + rng.randrange(1, 4)], []) + words(rng, rng.randrange(30)))
    found = substring_dedup.repeated_passages(spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")).collect()
    gone = {k: set() for k in range(len(texts))}
    for r in found:
        if r.removed:
            gone[r.doc_id].update(range(r.first_word, r.first_word + r.n_words))
    left = [" ".join("|" if k in gone[d] else w for k, w in enumerate(t)) for d, t in enumerate(texts)]
    for r in found:
        if r.removed:
            assert " ".join(texts[r.doc_id][r.first_word : r.first_word + r.n_words]) in left[r.kept_in], r
    assert all(any(" ".join(part) in text for text in left) for part in parts)
    assert sum(map(len, gone.values())) > 0.8 * (sum(map(len, texts)) - len({w for t in texts for w in t}))


def test_unshared_anchors_are_gone_before_texts_are_shuffled(spark, monkeypatch):
    plans, keys = [], substring_dedup._keys
    monkeypatch.setattr(substring_dedup, "_keys", lambda docs, held: plans.append(held._jdf.queryExecution().executedPlan().toString()) or keys(docs, held))
    text = " ".join(words(random.Random(10), 60))
    assert substring_dedup.repeated_passages(spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string")).count() == 2
    assert "ExistingRDD" in plans[0] and "MapInArrow" not in plans[0]  # stored rows


def test_empty_table(spark):
    assert substring_dedup.repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
