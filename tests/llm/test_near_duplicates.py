"""Near-duplicate classes against a comparison of all pairs, and components against plain union."""

import random
import re

import numpy as np

from spokewise.llm import near_duplicates
from spokewise.llm.components import components


def plain_classes(texts, size=4, percent=85):
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set())
    name = list(range(len(texts)))
    for b, t in enumerate(sets):
        for a, s in enumerate(sets[:b]):
            if s and t and name[a] != name[b] and 100 * len(s & t) >= percent * len(s | t):
                old, new = max(name[a], name[b]), min(name[a], name[b])
                name = [new if x == old else x for x in name]
    return [(k, len(s), c) for k, (s, c) in enumerate(zip(sets, name))]


def made_up_texts():
    """Families of texts with ever more words changed, around the threshold, and of all sizes."""
    rng = random.Random(7)
    out = [None, "", " \n", "one", "ONE", "a b c", "a b c d", "a b c d e", "same " * 30]
    for words in (5, 9, 20, 40, 80, 200, 900):
        base = [f"w{rng.randrange(400)}" for _ in range(words)]
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randrange(1 + words // 25 + 2)):
                copy[rng.randrange(words)] = f"x{rng.randrange(99)}"
            out.append(" ".join(copy[rng.randrange(3) :]))
    return out + out[50:60]


def test_classes_equal_those_of_all_pairs(spark, monkeypatch):
    texts = made_up_texts()
    df = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, set string").repartition(5)
    want = plain_classes(texts)
    assert len({c for _, _, c in want}) < len(texts) - 60
    assert sorted(map(tuple, near_duplicates.classes(df).collect())) == want
    monkeypatch.setattr(near_duplicates, "COMPARED", 20_000)
    assert sorted(map(tuple, near_duplicates.classes(df).collect())) == want


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(3)
    for size in [*range(1, 60), *range(60, 1500, 45)]:
        for _ in range(6):
            base = rng.integers(0, 1 << 63, size, dtype=np.uint64)
            lost = int(rng.integers(0, size * 15 // 100 + 1))
            # So many new ones that 100 * (size - lost) >= 85 * (size + new) just holds.
            new = (100 * (size - lost)) // 85 - size
            other = np.concatenate([base[lost:], rng.integers(0, 1 << 63, new, dtype=np.uint64)])
            found = [near_duplicates.signatures(np.sort(x), 85) for x in (base, other)]
            assert len(np.intersect1d(*found))


def test_odd_tables(spark):
    df = spark.createDataFrame([(5, "a b c d e"), (5, "a b c d e"), (None, "a b c d e"), (7, "A b c d e")], "doc_id long, text string")
    assert sorted(map(tuple, near_duplicates.classes(df).collect()), key=str) == [(5, 2, 5), (5, 2, 5), (7, 2, 5), (None, 2, None)]
    assert near_duplicates.classes(df.limit(0)).count() == 0


def test_components_of_paths_and_stars(spark):
    links = [(k + 1, k) for k in range(100, 160)] + [(5, k) for k in range(6, 40)] + [(3, 5), (70, 71)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 100 for k in range(100, 161)}, **{k: 3 for k in [3, *range(5, 40)]}, 70: 70, 71: 70}


def test_signatures_are_shuffled_in_shares(spark):
    df = spark.createDataFrame([(t,) for t in made_up_texts()], "text string").coalesce(1)
    shares = [near_duplicates._signature_rows(df, 4, 85, k, near_duplicates.SHARES) for k in range(near_duplicates.SHARES)]
    whole = near_duplicates._signature_rows(df, 4, 85).count()
    assert len(shares) > 1 and all(0 < share.count() < 0.7 * whole for share in shares)
