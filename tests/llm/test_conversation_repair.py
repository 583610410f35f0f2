"""Repairs against an enumeration of all edits."""

from __future__ import annotations

import itertools
import random
import re

from spokewise.llm.conversation_repair import apply_edits, cheapest_edits, repair

SOUND = re.compile("(s?(ua)+)?")


def _all_repairs(kinds):
    """Every (cost, letters) of at most two insertions that leaves sound roles."""
    options = []
    for kind in kinds:
        extra = 5 if kind.isupper() else 0
        stay = [] if kind in "bd" else [("K", extra, kind.lower()), ("R", 1 + extra, "u"), ("R", 1 + extra, "a")]
        options.append([("D", 2, ""), *stay])
    for edits in itertools.product(*options):
        for n in range(3):
            for places in itertools.combinations_with_replacement(range(len(edits) + 1), n):
                for roles in itertools.product("ua", repeat=n):
                    done = []
                    for k in range(len(edits) + 1):
                        done += [("I", 5, role) for place, role in zip(places, roles) if place == k] + list(edits[k : k + 1])
                    if SOUND.fullmatch("".join(role for _, _, role in done)):
                        yield sum(cost for _, cost, _ in done), "".join(letter for letter, _, _ in done)


def test_cheapest_edits_equal_an_enumeration():
    rng = random.Random(3)
    cases = ["", *"suaoSUAObd", "uau", "UUA", "suaua"] + ["".join(rng.choices("suaoSUAbd", k=rng.randrange(2, 6))) for _ in range(60)]
    for kinds in cases:
        assert cheapest_edits(kinds) == min(_all_repairs(kinds)), kinds


def test_long_conversations_take_linear_work():
    cost, letters = cheapest_edits("ua" * 20_000 + "a")
    assert (cost, letters) == (2, "KK" * 19_999 + "KDK")
    assert cheapest_edits("a" + "ua" * 20_000)[0] == 2


def test_roles_of_applied_edits():
    turns = [("other", "1."), ("user", "2."), ("user", "3."), ("user", "4.")]
    assert apply_edits(turns, "RDRI") == [("user", "1."), ("assistant", "3."), ("user", "")]


def test_odd_conversations(spark):
    # Made-up turns with every fault.
    rows = [
        (1, 5, "assistant", "Fine.", 0), (1, None, "system", "Be kind.", 0), (1, 2, "user", "Hello!", 0), (1, 2, "user", "Hello!", 0), (1, 3, "user", " \t", 0),
        (2, None, None, None, 0),
        (3, 1, "user", "cut off", 0), (3, 2, "assistant", "Yes. ", 0),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, cost int")
    found = {r.conv_id: r for r in repair(table).collect()}
    assert found[1][1:8] == (1, 1, 1, 0, 2, 4, "KKDDK")
    assert [tuple(t) for t in found[1].repaired] == [("system", "Be kind."), ("user", "Hello!"), ("assistant", "Fine.")]
    assert found[2][1:8] == (0, 1, 0, 0, 0, 2, "D") and found[2].repaired == []
    assert found[3][1:8] == (0, 0, 0, 1, 0, 4, "DD")
    assert repair(table.limit(0)).count() == 0
