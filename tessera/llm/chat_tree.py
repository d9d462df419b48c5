"""Chat formatting with shared beginnings: conversations packed as prefix trees.

Conversations that begin with the same turns share the tokens of those turns. Sorted
by the hashes of their turns, they come in depth-first order of one large prefix
tree, which is cut into packs of bounded size. A pack is one training sequence. It
holds each turn once, with the position every token would have in its own
conversation and, for each turn, the intervals of the pack that it may attend to:
its ancestors. Tokens are characters here; a tokenizer can be applied per turn.

Template: ``<|im_start|>role`` and a line feed, the text, ``<|im_end|>`` and a line
feed. Control strings of common chat templates that occur inside texts get a
backslash after their first character, which reading back removes.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTROL_STRINGS = ["<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>",
                   "<|endoftext|>"]
START, STOP = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"
PACK_CHARS = 32768
PACK_CONVERSATIONS = 512
# Conversations and packs taken from an Arrow batch at a time. As Python objects they need many
# times their space in the batch, which holds thousands of either.
CONVERSATIONS_AT_ONCE = 256
PACKS_AT_ONCE = 16

_control = "|".join(sorted({re.escape(c[0]) + r"\\*" + re.escape(c[1:]) for c in CONTROL_STRINGS}))
_first = re.compile(rf"(?=({_control}))")
_escaped = re.compile(rf"(?=({_control.replace(chr(92) * 2 + '*', chr(92) * 2 + '+')}))")

SPAN = pa.struct({"begin": pa.int32(), "end": pa.int32()})
TURN = pa.struct({"begin": pa.int32(), "length": pa.int32(), "position": pa.int32(), "attends": pa.list_(SPAN),
                  "loss": SPAN})
PACK = pa.schema({"text": pa.string(), "position_ids": pa.list_(pa.int32()), "turns": pa.list_(TURN),
                  "conversations": pa.list_(pa.struct({"conv_id": pa.int64(), "last_turn": pa.int32()}))})
READ = pa.schema({"conv_id": pa.int64(), "formatted": pa.string(),
                  "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})), "learned": pa.list_(pa.string())})
PACK_SCHEMA = ("text string, position_ids array<int>, turns array<struct<begin:int,length:int,position:int,"
               "attends:array<struct<begin:int,end:int>>,loss:struct<begin:int,end:int>>>, "
               "conversations array<struct<conv_id:bigint,last_turn:int>>")
READ_SCHEMA = "conv_id bigint, formatted string, turns array<struct<role:string,text:string>>, learned array<string>"


def in_parts(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[list[dict]]:
    """The rows of Arrow batches, at most ``size`` at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            yield batch.slice(start, size).to_pylist()


def escape(text: str) -> str:
    """Put one more backslash after the first character of each control string."""
    places = [m.start() + 1 for m in _first.finditer(text)]
    return "\\".join(text[a:b] for a, b in zip([0, *places], [*places, len(text)]))


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    places = [m.start() + 1 for m in _escaped.finditer(text)]
    return "".join(text[a:b] for a, b in zip([0, *(p + 1 for p in places)], [*places, len(text)]))


def render(role: str, text: str) -> tuple[str, int, int]:
    """A formatted turn, and where its text begins and ends in it."""
    role = escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
    head = f"{START}{role}\n"
    body = escape(text)
    return head + body + STOP, len(head), len(head) + len(body)


def parse(turn: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    role, _, text = turn[len(START):-len(STOP)].partition("\n")
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
    return role, unescape(text)


def in_order(conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its turns by number, and the hashes of the turns.

    Null roles and texts count as empty. Rows without a turn number come last; ties
    and repeated rows stay, ordered by role and text. A null ``conv_id`` is a
    conversation of its own.
    """
    turn = F.struct(F.col("turn").isNull().alias("last"), F.col("turn").alias("turn"),
                    F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", "turns.role", "turns.text",
                    F.transform("turns", lambda t: F.xxhash64(t.role, t.text)).alias("path")))


class Pack:
    """Builds one pack from conversations in path order."""

    def __init__(self) -> None:
        self.parts, self.size, self.turns, self.members = [], 0, [], []
        self.branch: list[tuple[str, int]] = []  # the turns of the conversation added last

    def shared(self, rendered: list[str]) -> int:
        """How many first turns the pack's last conversation has in common with this one."""
        depth = 0
        for (own, _), other in zip(self.branch, rendered):
            if own != other:
                break
            depth += 1
        return depth

    def add(self, conv_id: int, turns: list[tuple[str, int, int]], learned: list[bool]) -> None:
        depth = self.shared([t[0] for t in turns])
        self.branch = self.branch[:depth]
        for (text, begin, end), learn in zip(turns[depth:], learned[depth:]):
            above = self.turns[self.branch[-1][1]] if self.branch else None
            self.branch.append((text, len(self.turns)))
            spans = list(above["attends"]) if above else []
            if spans and spans[-1]["end"] == self.size:
                spans[-1] = {"begin": spans[-1]["begin"], "end": self.size + len(text)}
            else:
                spans.append({"begin": self.size, "end": self.size + len(text)})
            self.turns.append({
                "begin": self.size, "length": len(text), "attends": spans,
                "position": above["position"] + above["length"] if above else 0,
                "loss": {"begin": self.size + begin, "end": self.size + (end if learn else begin)}})
            self.parts.append(text)
            self.size += len(text)
        self.members.append({"conv_id": conv_id, "last_turn": self.branch[-1][1]})

    def row(self) -> dict:
        positions = [np.arange(t["position"], t["position"] + t["length"], dtype=np.int32) for t in self.turns]
        return {"text": "".join(self.parts), "position_ids": np.concatenate(positions), "turns": self.turns,
                "conversations": self.members}


def pack(conversations: DataFrame, pack_chars: int = PACK_CHARS) -> DataFrame:
    """Packs of conversations that share their first turns.

    A turn's ``attends`` lists the intervals of the pack that its tokens may look at
    (itself up to the current token included), ``loss`` the interval of an assistant's text, which
    is empty for other roles. No
    conversation is cut: one longer than ``pack_chars`` has a pack of its own. Very
    many conversations with one beginning are spread over packs that repeat it.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = Pack()
        for part in in_parts(batches, CONVERSATIONS_AT_ONCE):
            done = []
            for row in part:
                turns = [render(r, t) for r, t in zip(row["role"], row["text"])]
                new = sum(len(t[0]) for t in turns[current.shared([t[0] for t in turns]):])
                if current.members and (current.size + new > pack_chars
                                        or len(current.members) == PACK_CONVERSATIONS):
                    done.append(current.row())
                    current = Pack()
                current.add(row["conv_id"], turns, [r == LEARNED_ROLE for r in row["role"]])
            if done:
                yield pa.RecordBatch.from_pylist(done, PACK)
        if current.members:
            yield pa.RecordBatch.from_pylist([current.row()], PACK)

    return (in_order(conversations).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
            .select("conv_id", "role", "text").mapInArrow(build, PACK_SCHEMA))


def read_back(packs: DataFrame) -> DataFrame:
    """The conversations of packs, from their text, turn places, attention intervals and loss mask.

    ``formatted`` is the conversation as its last turn sees it, ``turns`` the original
    roles and texts, and ``learned`` the texts under the loss mask.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches, PACKS_AT_ONCE):
            rows = []
            for pack in part:
                text, turns = pack["text"], pack["turns"]
                begins = [t["begin"] for t in turns]
                # Shared turns are read once for all conversations of the pack.
                parsed = [dict(zip(("role", "text"), parse(text[t["begin"]:t["begin"] + t["length"]]))) for t in turns]
                masked = [unescape(text[t["loss"]["begin"]:t["loss"]["end"]]) for t in turns]
                for member in pack["conversations"]:
                    spans = [(s["begin"], s["end"]) for s in turns[member["last_turn"]]["attends"]]
                    seen = [i for a, b in spans for i in range(bisect_left(begins, a), bisect_left(begins, b))]
                    rows.append((member["conv_id"], "".join(text[a:b] for a, b in spans), [parsed[i] for i in seen],
                                 [masked[i] for i in seen if masked[i]]))
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), READ)], schema=READ)

    return packs.select("text", "turns", "conversations").mapInArrow(read, READ_SCHEMA)
