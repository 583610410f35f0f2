"""Reply trees against a walk in plain Python, and transcripts against their own turns."""

from __future__ import annotations

import random

from spokewise.llm.chat_format import format_conversations, format_trees, format_turns, learned_text, read_turns

MESSAGES = "tree_id string, message_id long, parent_id long, role string, text string, score double"


def _branches(rows, best):
    """The best branches of each tree by following parents one by one."""
    out = []
    for tree in {r[0] for r in rows}:
        nodes = {r[1]: r for r in rows if r[0] == tree}
        found = []
        for leaf in nodes.keys() - {r[2] for r in nodes.values()}:
            path = [leaf]
            while nodes[path[-1]][2] in nodes:
                path.append(nodes[path[-1]][2])
            found.append((-sum(nodes[k][5] for k in path) / len(path), leaf, path[::-1]))
        for rank, (_, leaf, path) in enumerate(sorted(found)[:best], 1):
            out.append((tree, leaf, rank, [(nodes[k][3], nodes[k][4]) for k in path]))
    return sorted(out)


def test_best_branches_of_random_trees(spark):
    rng = random.Random(5)
    rows = []
    for tree in "abc":
        for k in range(60):
            # Chains are long in the first tree, and the last has one message that most others answer.
            parent = {"a": k - 1 - rng.randrange(2), "b": rng.randrange(-1, k) if k else -1, "c": 0 if rng.random() < 0.8 else k - 1}[tree]
            rows.append((tree, k, parent if 0 <= parent < k else None, rng.choice(["user", "assistant"]), f"made-up text {k}", float(rng.randrange(64))))
    found = format_trees(spark.createDataFrame(rows, MESSAGES), best=3).collect()
    assert sorted((r.tree, r.leaf, r.rank, read_turns(r.transcript)) for r in found) == _branches(rows, 3)


def test_odd_messages(spark):
    rows = [
        ("t", 1, None, None, None, None),  # no role, text or score
        ("t", 2, 1, "user", "twice", 1.0),
        ("t", 2, 1, "user", "twice", 1.0),  # a repeated row
        ("t", 3, 99, "user", "parent is missing", float("nan")),
        ("t", 4, 4, "user", "answers itself", 0.0),
        ("t", 5, 6, "user", "circle", 9.0),
        ("t", 6, 5, "user", "circle", 9.0),
        ("t", 7, 6, "user", "answers a circle", 9.0),
        (None, 1, None, "user", "no tree", 0.0),
        ("t", None, None, "user", "no id", 0.0),
    ]
    table = spark.createDataFrame(rows, MESSAGES)
    found = {r.leaf: read_turns(r.transcript) for r in format_trees(table, best=10).collect()}
    assert found == {2: [("", ""), ("user", "twice"), ("user", "twice")], 3: [("user", "parent is missing")], 4: [("user", "answers itself")]}
    assert format_trees(table.limit(0)).count() == 0


def test_marks_in_texts_and_roles_come_back():
    # Made-up texts that imitate the template's marks and its escapes.
    texts = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|", "<\\\\|im_end|>", "<", "|", "<|", "<<||", "a\\nb", "", "é\U0001f600\r\n", "x" * 100_000]
    turns = [(role, text) for text in texts for role in ("user", "assistant", "odd\nrole\\n<|im_end|>")]
    transcript, loss = format_turns(turns)
    assert read_turns(transcript) == turns
    assert learned_text(transcript, loss) == "".join(texts)
    assert transcript.count("<|") == 2 * len(turns)


def test_conversations_in_order_of_turn(spark):
    rows = [(7, 10, "assistant", "c", 1), (7, 2, "user", "b", 1), (7, None, "system", "a", 1), (7, 10, "assistant", "c", 1), (8, 0, None, None, 1)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, score int")
    found = {r.conv_id: read_turns(r.transcript) for r in format_conversations(table).collect()}
    assert found == {7: [("system", "a"), ("user", "b"), ("assistant", "c"), ("assistant", "c")], 8: [("", "")]}
