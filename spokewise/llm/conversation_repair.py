"""Repair conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation has an optional system turn and then pairs of a user's and an assistant's turn; one
without any turn is sound too. Roles count by their first letter: s, u or a. Four edits lead there:

* K keeps a turn and costs nothing.
* R gives a turn the role that is due, user or assistant, and costs 1.
* D deletes a turn and costs 2. Blank turns and repeats of an earlier turn (same role and text) must go.
* I inserts an empty turn with the role that is due and costs 5.

A turn that stays though it is cut off, without ``.``, ``!`` or ``?`` at its end, costs 5 more.

The cheapest edits are a shortest path over a lattice of (turns read, last role). An auction finds it: each
node has a price, at first 0, and a path grows from an origin. If the price of the path's last node is
below the least cost of going on (a step's cost plus the price of the node after it), the price rises to
that and the path loses this node; else the path extends by the cheapest step. It is complete when it
meets a node whose price has converged. Origins are taken from the last turn to the first, so every path
is short and the work grows in proportion to the turns. In the end each price is the exact cost from
its node to the goal, a step is tight if its cost is the difference of two prices, and tight steps make up
all cheapest repairs. The one whose letters come first in ASCII order is followed.

Odd input: null roles and texts count as empty; turns without a number come first, turns of one number are
ordered by role and text; rows without a conversation id are one conversation. A conversation's result is one row, so its
turns, and nothing else, are gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, REROLE, INSERT, CUT_OFF = 2, 1, 5, 5
WHITE = " \t\n\x0b\f\r"
ROLES = ("", "system", "user", "assistant")
NOTHING, SYSTEM, USER, ASSISTANT = range(4)

# Conversations of up to so many turns share results: most short ones have the same few kinds of turns.
REMEMBERED_TURNS = 32


def kind_of(role: str, text: str, seen: set[tuple[str, str]]) -> str:
    """A turn's kind: "b" for blank, "d" for duplicate, else its role's letter ("o" for others), in upper case if it is cut off."""
    words = text.rstrip(WHITE)
    if not words:
        return "b"
    if (role, text) in seen:
        return "d"
    initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
    return initial if words[-1] in ".!?" else initial.upper()


def _steps(kinds: str, node: int) -> list[tuple[str, int, int]]:
    """The edits possible at a node: letter, cost and next node. A node is 4 x turns read + last role; the goal has number -1."""
    turn, last = divmod(node, 4)
    due = ASSISTANT if last == USER else USER
    insert = ("I", INSERT, 4 * turn + due)
    if turn == len(kinds):
        return [("", 0, -1), insert] if last in (NOTHING, ASSISTANT) else [insert]
    steps = [("D", DELETE, node + 4), insert]
    if kinds[turn] not in "bd":
        extra = CUT_OFF if kinds[turn].isupper() else 0
        said = "osua".index(kinds[turn].lower())
        if said == due or (said == SYSTEM and last == NOTHING):
            steps.append(("K", extra, 4 * turn + 4 + said))
        steps.append(("R", REROLE + extra, 4 * turn + 4 + due))
    return steps


def cheapest_edits(kinds: str) -> tuple[int, str]:
    """The least cost of repairing turns of these kinds, and the letters of the edits."""
    nodes = 4 * len(kinds) + 4
    price = [0] * (nodes + 1)  # the last one, also number -1, is the goal's
    converged = bytearray(nodes + 1)
    converged[-1] = 1
    for origin in range(nodes - 1, -1, -1):
        path = [origin]
        while not converged[path[-1]]:
            node = path[-1]
            least, following = min((cost + price[after], after) for _, cost, after in _steps(kinds, node))
            if price[node] < least:
                price[node] = least
                if len(path) > 1:
                    path.pop()
            else:
                path.append(following)
        for node in path:
            converged[node] = 1
    letters, node = [], 0
    while node != -1:
        letter, node = min((letter, after) for letter, cost, after in _steps(kinds, node) if price[node] == cost + price[after])
        letters.append(letter)
    return price[0], "".join(letters)


_remembered = lru_cache(1 << 16)(cheapest_edits)


def apply_edits(turns: list[tuple[str, str]], letters: str) -> list[tuple[str, str]]:
    """The (role, text) turns that the edits leave."""
    out, rest = [], iter(turns)
    for letter in letters:
        role, text = ("", "") if letter == "I" else next(rest)
        if letter in "IR":
            role = ROLES[ASSISTANT if out and out[-1][0][:1] == "u" else USER]
        if letter != "D":
            out.append((role, text))
    return out


def repair_turns(turns: list[tuple[int | None, str, str]]) -> dict:
    """What is wrong with a conversation of (number, role, text) turns, and how it is repaired; see ``repair``."""
    seen: set[tuple[str, str]] = set()
    kinds = []
    for _, role, text in turns:
        kinds.append(kind_of(role, text, seen))
        seen.add((role, text))
    joined = "".join(kinds)
    cost, audit = (_remembered if len(joined) <= REMEMBERED_TURNS else cheapest_edits)(joined)
    numbers = {n for n, _, _ in turns if n is not None}
    initials = [role[:1] for _, role, _ in turns]
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "blank": joined.count("b"),
        "duplicate": joined.count("d"),
        "truncated": sum(k.isupper() for k in joined),
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "repaired": [{"role": role, "text": text} for role, text in apply_edits([(r, t) for _, r, t in turns], audit)],
    }


def repair(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for every conversation of a table of turns.

    Columns: the conversation's id; ``gaps``, numbers missing between its turns; ``blank``, ``duplicate`` and
    ``truncated``, turns by their first fault; ``illegal``, neighbours whose roles don't follow each other; ``cost`` and
    ``audit``, the price and letters of the cheapest edits; ``repaired``, the turns they leave.
    """
    said = F.struct(F.col(turn).cast("long").alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    gathered = rows.select(F.col(conversation).alias("conversation"), said.alias("said")).groupBy("conversation").agg(F.sort_array(F.collect_list("said")).alias("turns"))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    said_type = pa.struct([("role", pa.string()), ("text", pa.string())])
    found_type = pa.struct([*((name, pa.int64()) for name in counts), ("audit", pa.string()), ("repaired", pa.list_(said_type))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [repair_turns([(t["turn"], t["role"], t["text"]) for t in turns.as_py()]) for turns in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, found_type)], ["conversation", "found"])

    kind = gathered.schema["conversation"].dataType.simpleString()
    fields = ", ".join(f"{name}: long" for name in counts)
    repaired = gathered.mapInArrow(run, f"conversation {kind}, found struct<{fields}, audit: string, repaired: array<struct<role: string, text: string>>>")
    return repaired.select(F.col("conversation").alias(conversation), "found.*")
