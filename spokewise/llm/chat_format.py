r"""Format reply trees and conversations as chat transcripts for training.

In a reply tree every message answers at most one other. Each way from a first message to one that
nobody answered is a branch, and so a possible conversation. ``branches`` enumerates them by
self-joins: every round doubles the distance up the tree that is known, so a tree 1,000 replies deep
takes ten rounds. Branches are ranked by the mean score of their messages, and ``format_trees``
writes the best of each tree as one conversation. ``format_conversations`` does the same for plain
conversations, which are trees without forks.

A turn is written as ``<|im_start|>role\ntext<|im_end|>\n``. Texts may hold such marks themselves: a
backslash is put between the ``<`` and ``|`` of every ``<|``, after any that stand there already, so
nothing in a text reads as a mark and ``read_turns`` restores it exactly. ``loss`` lists the parts of
the transcript that a model learns from, the assistant's texts, as (start, length) in characters.

Odd input:

* Null texts and roles are empty, null scores are 0.
* Rows that share a message id are one message: all of them are written, in order of role and text. Its
  parent is the smallest that they name, its score the highest.
* A message whose parent is null, missing or the message itself starts a tree's branches. One tree id may hold several.
* Replies that answer each other in a circle have no first message and appear in no branch.
* Rows without a tree or message id are left out. In ``format_conversations`` only the conversation's id is needed: turns
  without a number come first.

A transcript is one value, so the turns of one conversation are gathered in one task, and of nothing else.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"

_OPEN = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    return _OPEN.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The transcript of (role, text) turns, and the (start, length) of each text to learn."""
    parts, loss, at = [], [], 0
    for role, text in turns:
        # A role ends at the line's end, so its own line breaks and backslashes are written as \n and \\.
        head = "<|im_start|>" + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
        body = escape(text)
        if role == LEARNED_ROLE:
            loss.append((at + len(head), len(body)))
        parts += [head, body, "<|im_end|>\n"]
        at += len(head) + len(body) + len(parts[-1])
    return "".join(parts), loss


def read_turns(transcript: str) -> list[tuple[str, str]]:
    """The (role, text) turns that ``format_turns`` wrote."""
    role = lambda written: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(written))
    return [(role(head), unescape(body)) for head, body in _TURN.findall(transcript)]


def learned_text(transcript: str, loss: list[tuple[int, int]]) -> str:
    """All text under the loss mask, as it was before it was escaped."""
    return "".join(unescape(transcript[start : start + length]) for start, length in loss)


def _ancestors(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Tables (tree, id, above, score) of the message 1, 2, 4, ... steps up and its score; last, the messages in or under a circle."""
    parents = nodes.select("tree", F.col("id").alias("above"), "score")
    step = nodes.where("parent <> id").select("tree", "id", F.col("parent").alias("above")).join(parents, ["tree", "above"])
    step = step.select("tree", "id", "above", "score").checkpoint()
    steps, before = [], -1
    # Each round leaves out at least the highest messages that reach the top, so an equal count means circles only.
    while (count := step.count()) not in (0, before):
        steps.append(step)
        before = count
        further = step.select("tree", F.col("id").alias("above"), F.col("above").alias("next"), F.col("score").alias("next_score"))
        step = step.join(further, ["tree", "above"]).select("tree", "id", F.col("next").alias("above"), F.col("next_score").alias("score")).checkpoint()
    return steps, step


def branches(links: DataFrame, best: int = 1) -> DataFrame:
    """The messages of each tree's ``best`` branches: (tree, leaf, rank, branch_score, id, back).

    ``links`` has columns tree, id, parent and score. ``leaf`` is the branch's last message, ``back`` counts
    the steps from it up to the message ``id``. Ties in score go to the smaller leaf.
    """
    score = F.coalesce(F.expr("try_cast(score as decimal(20, 6))"), F.lit(0))
    known = links.where("tree is not null and id is not null")
    nodes = known.groupBy("tree", "id").agg(F.min("parent").alias("parent"), F.max(score).alias("score")).checkpoint()
    steps, endless = _ancestors(nodes)
    leaves = nodes.join(endless, ["tree", "id"], "left_anti")
    if steps:
        leaves = leaves.join(steps[0].select("tree", F.col("above").alias("id")), ["tree", "id"], "left_anti")
    paths = leaves.select("tree", F.col("id").alias("leaf"), "id", F.lit(0).cast("long").alias("back"), "score").checkpoint()
    for k, step in enumerate(steps):
        higher = paths.drop("score").join(step, ["tree", "id"])
        higher = higher.select("tree", "leaf", F.col("above").alias("id"), (F.col("back") + (1 << k)).alias("back"), "score")
        paths = paths.unionByName(higher).checkpoint()
    scored = paths.groupBy("tree", "leaf").agg(F.avg("score").cast("double").alias("branch_score"))
    order = Window.partitionBy("tree").orderBy(F.desc("branch_score"), "leaf")
    chosen = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return paths.drop("score").join(chosen, ["tree", "leaf"])


def _transcripts(messages: DataFrame, paths: DataFrame) -> DataFrame:
    """(tree, leaf, rank, branch_score, transcript, loss) of each branch; ``messages`` has tree, id, role and text."""
    turn = F.struct((-F.col("back")).alias("place"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    written = messages.join(paths, ["tree", "id"]).groupBy("tree", "leaf", "rank", "branch_score").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
        for batch in batches:
            found = [format_turns([(t["role"], t["text"]) for t in turns.as_py()]) for turns in batch.column(4)]
            loss = pa.array([[{"start": s, "length": n} for s, n in spans_] for _, spans_ in found], spans)
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array([t for t, _ in found], pa.string()), loss], [*batch.schema.names[:4], "transcript", "loss"])

    kinds = {f.name: f.dataType.simpleString() for f in written.schema.fields[:4]}
    fields = ", ".join(f"{name} {kind}" for name, kind in kinds.items())
    return written.mapInArrow(run, f"{fields}, transcript string, loss array<struct<start: long, length: long>>")


def format_trees(
    messages: DataFrame,
    tree: str = "tree_id",
    message: str = "message_id",
    parent: str = "parent_id",
    role: str = "role",
    text: str = "text",
    score: str = "score",
    best: int = 1,
) -> DataFrame:
    """The ``best`` branches of every reply tree as transcripts: (tree, leaf, rank, branch_score, transcript, loss)."""
    ids = [F.col(tree).alias("tree"), F.col(message).alias("id")]
    links = messages.select(*ids, F.col(parent).alias("parent"), F.col(score).alias("score"))
    return _transcripts(messages.select(*ids, F.col(role).alias("role"), F.col(text).alias("text")), branches(links, best))


def _turn_id(turn: Column) -> Column:
    return F.coalesce(turn.cast("string"), F.lit(""))


def format_conversations(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One transcript for every conversation of a table of turns: (conversation, transcript, loss)."""
    # Only the numbers of the turns are sorted here; each turn answers the one before.
    turns = rows.select(F.col(conversation).alias("tree"), F.col(turn).alias("turn")).distinct()
    before = F.lag(_turn_id(F.col("turn"))).over(Window.partitionBy("tree").orderBy(F.asc_nulls_first("turn")))
    links = turns.select("tree", _turn_id(F.col("turn")).alias("id"), before.alias("parent"), F.lit(0).alias("score"))
    messages = rows.select(F.col(conversation).alias("tree"), _turn_id(F.col(turn)).alias("id"), F.col(role).alias("role"), F.col(text).alias("text"))
    return _transcripts(messages, branches(links)).select(F.col("tree").alias(conversation), "transcript", "loss")
