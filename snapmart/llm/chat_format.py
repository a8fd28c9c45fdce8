"""Format reply trees as training conversations.

Messages answer one another, so a discussion is a tree and each path from its
root to a leaf is one possible conversation. Branches are ranked by the scores
of their messages and each chosen path is written with a template that marks
turns and escapes control strings inside texts, together with the spans that a
model should learn from.

Paths are found by self-joins that double their reach each time, so a
thread of n messages takes about log2(n) joins of narrow rows. Texts join only
the chosen paths.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.llm.common import stored

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: More doublings than any tree needs; only a cycle of replies gets here.
MAX_DOUBLINGS = 40


def thread_of_turns(conversations: DataFrame) -> DataFrame:
    """Conversations stored as numbered turns, as messages of reply trees: each
    turn answers the one before. Repeated turns all stay, ordered by role and
    text; a NULL conversation id is one conversation."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select(
        F.col("conv_id").alias("tree_id"), F.row_number().over(order).cast("long").alias("message_id"), "role", "text"
    ).withColumns({
        "parent_id": F.when(F.col("message_id") > 1, F.col("message_id") - 1),
        "score": F.lit(0.0),
    })


def _jumps(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Tables of (tree_id, message_id, ancestor, total, steps) with the ancestor
    1, 2, 4, ... replies up, and one table of all messages at their roots.

    `total` and `steps` are the score and number of the messages passed, the
    message itself included. A message whose way up has ended takes no part
    in later tables, so a few long threads do not make all others costly.
    """
    ids = messages.select(F.col("tree_id").alias("t"), F.col("message_id").alias("m"))
    table = stored(
        messages.join(ids, F.col("tree_id").eqNullSafe(F.col("t")) & (F.col("parent_id") == F.col("m")), "left").select(
            "tree_id", "message_id", F.col("m").alias("ancestor"),
            F.coalesce("score", F.lit(0.0)).alias("total"), F.lit(1).cast("long").alias("steps"),
        ),
        "reply-jumps",
    )
    tables, ended = [table], table.where("ancestor IS NULL")
    while not (rising := table.where("ancestor IS NOT NULL")).isEmpty():
        if len(tables) > MAX_DOUBLINGS:
            raise ValueError("replies form a cycle")
        above = ended.unionByName(rising).select(
            F.col("tree_id").alias("t"), F.col("message_id").alias("m"), F.col("ancestor").alias("a"),
            F.col("total").alias("more"), F.col("steps").alias("further"),
        )
        table = stored(
            rising.join(above, F.col("tree_id").eqNullSafe(F.col("t")) & (F.col("ancestor") == F.col("m"))).select(
                "tree_id", "message_id", F.col("a").alias("ancestor"),
                (F.col("total") + F.col("more")).alias("total"), (F.col("steps") + F.col("further")).alias("steps"),
            ),
            "reply-jumps",
        )
        tables.append(table)
        ended = ended.unionByName(table.where("ancestor IS NULL"))
    return tables, ended


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages of each tree's best `branches` root-to-leaf paths: tree_id,
    leaf_id, message_id and `position` (0 at the root).

    A path's score is the sum of its messages' scores (NULL: 0); ties go to
    the longer path, then to the smaller leaf id. `messages` has unique
    (tree_id, message_id); a message whose parent is absent starts a path.
    """
    tables, ended = _jumps(messages)
    parents = tables[0].where("ancestor IS NOT NULL").select(F.col("tree_id").alias("t"), F.col("ancestor").alias("a"))
    leaves = ended.join(parents, F.col("tree_id").eqNullSafe(F.col("t")) & (F.col("message_id") == F.col("a")), "left_anti")
    order = Window.partitionBy("tree_id").orderBy(F.desc("total"), F.desc("steps"), "message_id")
    path = leaves.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= branches).select(
        "tree_id", F.col("message_id").alias("leaf_id"), "message_id", (F.col("steps") - 1).alias("position")
    )
    for doubling, table in enumerate(tables[:-1]):
        jump = table.where("ancestor IS NOT NULL").select(
            F.col("tree_id").alias("t"), F.col("message_id").alias("m"), F.col("ancestor").alias("up")
        )
        above = path.join(jump, F.col("tree_id").eqNullSafe(F.col("t")) & (F.col("message_id") == F.col("m"))).select(
            "tree_id", "leaf_id", F.col("up").alias("message_id"), (F.col("position") - (1 << doubling)).alias("position")
        )
        path = stored(path.unionByName(above), "reply-paths")
    return path


def escape(text: str | None) -> str:
    """Put a backslash before backslashes and control strings."""
    return (text or "").replace("\\", "\\\\").replace("<|", "\\<|")


def unescape(text: str) -> str:
    return re.sub(r"(?s)\\(.)", r"\1", text)


def format_turns(turns: list[tuple[str | None, str | None]], learned: str) -> tuple[str, list[int]]:
    """The conversation as one text, and the start and end (in code points) of
    each text by the `learned` role, one after the other."""
    parts, spans, length = [], [], 0
    for role, text in turns:
        head, body = TURN + escape(role) + TEXT, escape(text)
        if role == learned:
            spans += [length + len(head), length + len(head) + len(body)]
        parts += [head, body, END]
        length += len(head) + len(body) + len(END)
    return "".join(parts), spans


#: A control string outside of an escape; escaped characters are skipped in pairs.
_MARK = re.compile(r"(?s)\\.|(<\|turn\|>|<\|text\|>|<\|end\|>)")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    marks = [m for m in _MARK.finditer(formatted) if m[1]]
    return [
        (unescape(formatted[a.end():b.start()]), unescape(formatted[b.end():c.start()]))
        for a, b, c in zip(marks[::3], marks[1::3], marks[2::3])
    ]


def format_conversations(messages: DataFrame, branches: int = 1, learned: str = "assistant") -> DataFrame:
    """One row per chosen path: tree_id, leaf_id, `formatted` and `spans`.

    NULL roles and texts are written as empty ones.
    """
    texts = messages.select(F.col("tree_id").alias("t"), F.col("message_id").alias("m"), "role", "text")
    turns = (
        best_paths(messages, branches)
        .join(texts, F.col("tree_id").eqNullSafe(F.col("t")) & (F.col("message_id") == F.col("m")))
        .groupBy("tree_id", "leaf_id")
        .agg(F.sort_array(F.collect_list(F.struct("position", "role", "text"))).alias("turns"))
    )

    @F.pandas_udf("formatted string, spans array<int>")
    def write(conversations: pd.Series) -> pd.DataFrame:
        rows = [format_turns([(t["role"], t["text"]) for t in turns], learned) for turns in conversations]
        return pd.DataFrame(rows, columns=["formatted", "spans"])

    return turns.withColumn("out", write("turns")).select("tree_id", "leaf_id", "out.formatted", "out.spans")
