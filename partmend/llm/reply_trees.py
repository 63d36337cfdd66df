r"""Chat transcripts from reply trees.

Messages answer other messages, so a conversation is a tree, and every path
from its root to a leaf is one possible chat.  Repeated self-joins let every
message point to its ancestor 1, 2, 4, ... replies up, with the total score on
the way, so the number of rounds grows with the logarithm of the longest chat.
The branches of a conversation are ranked by the mean score of their messages.
Only the messages of the best ones are then listed, by the same steps, and
written out.

A turn is written as ``<s>role``, a line end, the text, and ``</s>``.  Inside
texts and roles, every control string (``<s>``, ``</s>``, ``[INST]``, ``<<SYS>>``,
``<|`` and their closing forms) gets a backslash after its first character,
and one that already has backslashes there gets one more, so reading back is
exact.  Line ends in roles become ``\n``.  The loss mask lists the character
ranges of the assistant's texts.

Null texts and roles count as empty, and messages without a conv_id as one
conversation.  A message whose parent is missing starts
a conversation of its own; messages in a loop have no root and are left out,
and so are messages without an id.  Of messages with equal ids one counts, the
first by parent and score, role and text.  Columns other than those named are
not read.  A transcript is one row, so a chat must fit into memory.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partmend.llm.tables import extended, stored, with_texts
from partmend.workspace import new_dir

BRANCHES = 1
ASSISTANT = "assistant"

_CONTROL = re.compile(r"([<\[])(\\*)(/?s>|/?INST\]|<SYS>>|</SYS>>|\|)")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(/?s>|/?INST\]|<SYS>>|</SYS>>|\|)")


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The transcript of (role, text) turns and the ranges the loss covers."""
    parts, mask, at = [], [], 0
    for role, text in turns:
        head = "<s>" + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
        body = escape(text)
        if role == ASSISTANT:
            mask.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, "</s>"]
        at += len(head) + len(body) + 4
    return "".join(parts), mask


def read_turns(transcript: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a transcript."""
    turns = []
    for part in transcript.split("</s>")[:-1]:
        role, _, text = part.removeprefix("<s>").partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
        turns.append((role, unescape(text)))
    return turns


# In a struct, null equals null, so joins also find messages without a conversation.
def _conversation() -> Column:
    return F.struct("conv_id").alias("conv_id")


def _ancestors(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Ancestors 2**k steps above the messages that have one, for k = 0, 1, 2, ..., and the paths of all messages.

    A path has the number of its messages (turns) and their total score.  Only
    messages whose path has not reached its root take part in a round; a round
    that brings no further message there has only loops left.
    """
    links = stored(
        messages.where("message_id IS NOT NULL")
        .groupBy(_conversation(), "message_id")
        .agg(F.min(F.struct("parent_id", F.coalesce("score", F.lit(0.0)).alias("score"))).alias("first"))
        .select("conv_id", "message_id", "first.*"),
        "messages",
    )
    known = links.select("conv_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("known"))
    columns = ["conv_id", "message_id", F.when(F.col("known"), F.col("parent_id")).alias("above"), F.lit(1).alias("turns"), "score"]
    reached = stored(links.join(known, ["conv_id", "parent_id"], "left").select(*columns), "ancestors")
    finished = new_dir(messages.sparkSession, "paths")
    steps, paths = [], extended(reached.where("above IS NULL"), finished)
    left_before = None
    while True:
        going = reached.where("above IS NOT NULL")
        left = going.count()
        if left in (0, left_before):
            return steps, paths
        left_before = left
        steps.append(going)
        upper = going.unionAll(paths).select(
            "conv_id", F.col("message_id").alias("above"), F.col("above").alias("next"), F.col("turns").alias("more"), F.col("score").alias("more_score")
        )
        doubled = going.join(upper, ["conv_id", "above"]).select(
            "conv_id", "message_id", F.col("next").alias("above"), (F.col("turns") + F.col("more")).alias("turns"), (F.col("score") + F.col("more_score")).alias("score")
        )
        reached = stored(doubled, "ancestors")
        paths = extended(reached.where("above IS NULL"), finished)


def branches(messages: DataFrame, best: int = BRANCHES) -> DataFrame:
    """The messages of the `best` root-to-leaf paths of each conversation: conv_id (in a struct), branch, place, message_id.

    `messages` has conv_id, message_id, parent_id (null: a root) and score.
    Branches rank by mean score, ties by the smaller id of their last message.
    """
    steps, paths = _ancestors(messages)
    ends = paths
    if steps:
        ends = paths.join(steps[0].select("conv_id", F.col("above").alias("message_id")), ["conv_id", "message_id"], "left_anti")
    ranked = Window.partitionBy("conv_id").orderBy(F.desc(F.col("score") / F.col("turns")), "message_id")
    chosen = ends.withColumn("branch", F.row_number().over(ranked)).where(F.col("branch") <= best)
    folder = new_dir(messages.sparkSession, "branches")
    path = extended(chosen.select("conv_id", "branch", F.col("turns").alias("place"), "message_id"), folder)
    # Every place of a path is a sum of different powers of two above its end.
    for k in reversed(range(len(steps))):
        higher = path.join(steps[k], ["conv_id", "message_id"])
        path = extended(
            higher.select("conv_id", "branch", (F.col("place") - (1 << k)).alias("place"), F.col("above").alias("message_id")), folder
        )
    return path


def transcripts(messages: DataFrame, best: int = BRANCHES) -> DataFrame:
    """The `best` branches of each conversation as text: conv_id, branch, transcript, loss_mask."""
    texts = messages.select(_conversation(), "message_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = (
        branches(messages, best)
        .join(texts, ["conv_id", "message_id"])
        .groupBy("conv_id", "branch")
        .agg(F.array_sort(F.collect_list(F.struct("place", "role", "text"))).alias("turns"))
    )

    def write(batches):
        mask_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            chosen = [{t["place"]: (t["role"], t["text"]) for t in reversed(turns)} for turns in batch.column(2).to_pylist()]
            done = [format_turns([turns[place] for place in sorted(turns)]) for turns in chosen]
            masks = [[{"start": a, "end": b} for a, b in mask] for _, mask in done]
            columns = [batch.column(0), batch.column(1), pa.array([t for t, _ in done], pa.string()), pa.array(masks, mask_type)]
            yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "branch", "transcript", "loss_mask"])

    return with_texts(turns).select(F.col("conv_id.conv_id").cast("long").alias("conv_id"), "branch", "turns").mapInArrow(
        write, "conv_id long, branch int, transcript string, loss_mask array<struct<start:int,end:int>>"
    )


def threads(turns: DataFrame) -> DataFrame:
    """Messages of linear conversations given as rows (conv_id, turn, role, text): each answers the one before."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.select(
        "conv_id", "role", "text", F.row_number().over(order).alias("message_id"), F.lit(0.0).alias("score")
    ).withColumn("parent_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1))


def transcript_report(written: DataFrame) -> DataFrame:
    """What can be read back from each transcript: turns, their digest, and the text under the loss mask."""

    def read(batches):
        for batch in batches:
            rows = []
            for text, mask in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                turns = read_turns(text)
                loss = "".join(unescape(text[m["start"] : m["end"]]) for m in mask)
                rows.append((len(turns), "".join(f"{role}\n{said}\n" for role, said in turns), loss, len(text)))
            kinds = (pa.int64(), pa.string(), pa.string(), pa.int64())
            columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["conv_id", "n_turns", "turns", "loss", "formatted_chars"])

    schema = "conv_id long, n_turns long, turns string, loss string, formatted_chars long"
    return with_texts(written).select("conv_id", "transcript", "loss_mask").mapInArrow(read, schema).select(
        "conv_id",
        "n_turns",
        F.sha2("turns", 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
