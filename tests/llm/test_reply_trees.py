"""Reply trees against paths followed one reply at a time."""

import random
from collections import defaultdict

import pytest

from snapmart.llm import chat_format

SCHEMA = "tree_id long, message_id long, parent_id long, score double, role string, text string"


def brute_paths(rows, branches):
    trees = defaultdict(dict)
    for tree, message, parent, score, *_ in rows:
        trees[tree][message] = parent, score or 0.0
    found = set()
    for tree, messages in trees.items():
        ranked = []
        for leaf in messages.keys() - {parent for parent, _ in messages.values()}:
            path, at = [], leaf
            while at in messages:
                path.append(at)
                at = messages[at][0]
            ranked.append((-sum(messages[m][1] for m in path), -len(path), leaf, path[::-1]))
        for *_, leaf, path in sorted(ranked)[:branches]:
            found |= {(tree, leaf, m, i) for i, m in enumerate(path)}
    return found


def test_best_paths_of_random_trees(spark):
    draw = random.Random(5)
    # Made-up replies: bushy trees, one long thread, a NULL tree id and scores, and parents that are absent.
    rows = [(1, m, m - 1 if m else None, 1.0, "user", "x") for m in range(37)]
    for tree in (2, 3, None):
        for m in range(25):
            parent = draw.choice([None, 900, *range(m)]) if m else None
            rows.append((tree, m, parent, draw.choice([None, 0.0, 1.0, 2.0]), "user", "x"))
    messages = spark.createDataFrame(rows, SCHEMA)
    for branches in (1, 3):
        paths = chat_format.best_paths(messages, branches).select("tree_id", "leaf_id", "message_id", "position").collect()
        assert len(paths) == len(set(paths))
        assert set(map(tuple, paths)) == brute_paths(rows, branches)


def test_no_messages_and_single_messages(spark):
    assert chat_format.format_conversations(spark.createDataFrame([], SCHEMA)).isEmpty()
    one = spark.createDataFrame([(1, 5, None, None, None, None)], SCHEMA)
    row = chat_format.format_conversations(one).first()
    assert chat_format.read_turns(row.formatted) == [("", "")] and row.spans == []


def test_cycle_is_an_error(spark, monkeypatch):
    monkeypatch.setattr(chat_format, "MAX_DOUBLINGS", 3)
    with pytest.raises(ValueError, match="cycle"):
        chat_format.best_paths(spark.createDataFrame([(1, 1, 2, 0.0, "a", "b"), (1, 2, 1, 0.0, "a", "b")], SCHEMA))
