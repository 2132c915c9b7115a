"""Chat transcripts as training texts of bounded size, with a mask that trains on each answer once.

Running totals of the turns' tokens decide which window a turn belongs to, so a conversation is cut the same way however
it is spread over tasks. Each window begins with the conversation's system turn and the last few turns before it; these
are there to be read, not learned. Turns are never cut.

Control strings inside texts are escaped with a backslash, and read_turns gives the exact texts back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: New tokens that a window takes before it closes, and the most tokens of repeated turns (no more than the former).
#: A window holds the system turn, HISTORY, NEW and the rest of its last turn at most.
NEW, HISTORY = 1024, 256
#: Tokens that a turn's marks count for.
TURN_MARKS = 4
TURN_START, ROLE_END, TURN_END = "<|turn|>", "<|text|>", "<|end|>"
#: A running total inside a conversation is taken over blocks of so many turn numbers.
_TURN_BLOCK = 1024
_CONTROL = re.compile(r"(<|\[)(?=\||/?s>|/?INST\]|/?SYS>)")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(re.escape(TURN_START) + r"(.*?)" + re.escape(ROLE_END) + r"(.*?)" + re.escape(TURN_END), re.DOTALL)


def escape(text: str) -> str:
    """The text without any control string in it."""
    return _CONTROL.sub(r"\1\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def token_count(text: Column) -> Column:
    """Words and marks in a text, a fair and quick measure of its tokens."""
    return F.regexp_count(text, F.lit(r"\w+|[^\w\s]"))


def _placed(turns: DataFrame) -> DataFrame:
    """Turns with `start`, the tokens of their conversation before them, and `size`."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.floor(F.col("turn") / _TURN_BLOCK).alias("block"))
    rows = rows.withColumn("size", (token_count(F.col("text")) + TURN_MARKS).cast("long"))
    inside = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv_id", "block").agg(F.sum("size").alias("total"))
    blocks = blocks.select(F.col("conv_id").alias("c"), F.col("block").alias("b"), F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    summed = rows.withColumn("start", F.sum("size").over(inside) - F.col("size"))
    joined = summed.join(blocks, F.col("conv_id").eqNullSafe(F.col("c")) & F.col("block").eqNullSafe(F.col("b")))
    return joined.select("conv_id", "role", "text", "size", (F.col("start") + F.col("before")).alias("start"))


def _write(window: list[dict], system: dict | None, history: int) -> dict:
    first = min(t["start"] for t in window if not t["again"])
    turns = [t for t in window if not t["again"] or first - t["start"] <= history]
    if system and system["start"] < min(t["start"] for t in turns):
        turns = [system | {"again": True}, *turns]
    parts, at, fresh, spans = [], 0, 0, []
    for turn in turns:
        head, text = f"{TURN_START}{escape(turn['role'])}{ROLE_END}", escape(turn["text"])
        if turn["role"] == "assistant" and not turn["again"]:
            spans.append({"start": at + len(head), "end": at + len(head) + len(text)})
        parts += [head, text, TURN_END]
        at += len(head) + len(text) + len(TURN_END)
        fresh = at if turn["again"] else fresh
    return {"text": "".join(parts), "new_from": fresh, "learned": spans}


def chat_windows(turns: DataFrame, new: int = NEW, history: int = HISTORY) -> DataFrame:
    """(conv_id, window, text, new_from, learned) from rows (conv_id, turn, role, text).

    new_from is the character at which turns begin that no earlier window held; `learned` lists the character spans to
    train on, one for each assistant text. Null texts and roles count as empty, rows with a null conv_id form one
    conversation, and repeated rows are turns of their own. Rows with equal turn follow by role and text.
    """
    if history > new:
        raise ValueError("history must not exceed new")
    placed = _placed(turns)
    number = F.floor(F.col("start") / new)
    option = lambda window, again: F.struct(window.alias("window"), F.lit(again).alias("again"))
    later = F.when((number + 1) * new - F.col("start") <= history, option(number + 1, True))
    used = placed.withColumn("use", F.explode(F.array_compact(F.array(option(number, False), later))))
    turn = F.struct("start", "role", "text", "use.again")
    windows = used.groupBy("conv_id", F.col("use.window").alias("window")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    windows = windows.where(F.exists("turns", lambda t: ~t["again"]))
    systems = placed.where("role = 'system'").groupBy(F.col("conv_id").alias("c")).agg(F.min(F.struct("start", "role", "text")).alias("system"))
    joined = windows.join(systems, F.col("conv_id").eqNullSafe(F.col("c")), "left")

    @F.arrow_udf("struct<text:string, new_from:int, learned:array<struct<start:int, end:int>>>")
    def write(turns: pa.Array, systems: pa.Array) -> pa.Array:
        kind = pa.struct({"text": pa.string(), "new_from": pa.int32(), "learned": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))})
        return pa.array([_write(t.as_py(), s.as_py(), history) for t, s in zip(turns, systems, strict=True)], kind)

    return joined.select("conv_id", "window", write.asNondeterministic()("turns", "system").alias("w")).select("conv_id", "window", "w.*")


def read_turns(text: str, new_from: int = 0) -> Iterator[tuple[str, str]]:
    """(role, text) of the turns of a window from the character new_from on."""
    return ((unescape(turn[1]), unescape(turn[2])) for turn in _TURN.finditer(text, new_from))
