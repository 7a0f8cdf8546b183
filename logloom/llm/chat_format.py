"""Formats conversations for training with any chat template, and finds what the model should learn from.

A template is a function from a list of turns to one string.  Nothing is known
of its inside, so each turn's span is found from outside: the conversation is
rendered turn by turn, and what an output adds to the one before is the new
turn.  Two renderings with other texts in place of the turn's own show where in
the span the text stands.  A template that rewrites earlier turns is found out
by an output that doesn't continue the one before; the conversation is then cut
there into several samples, so that each turn is learned as it was first shown.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from logloom.llm.common import column, with_library

Turn = tuple[str, str]  # role and text
Template = Callable[[list[Turn]], str]

_SPAN = "struct<role: string, start: int, end: int, text_start: int, text_end: int>"
_SAMPLES = f"conv_id string, sample int, formatted string, turns array<{_SPAN}>"

_ARROW_SPANS = pa.list_(
    pa.struct([("role", pa.string()), *((name, pa.int32()) for name in ("start", "end", "text_start", "text_end"))])
)
BATCH_CHARS = 1 << 22

# The strings that mark turns.  In a text, backslashes after the first character tell them apart.
_CONTROL = re.compile(r"([\[<])(\\*)(/?INST\]|/?s>)")
_ESCAPED = re.compile(r"([\[<])\\(\\*)(/?INST\]|/?s>)")


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2\3", text) if "[" in text or "<" in text else text


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def instruction_template(turns: list[Turn]) -> str:
    """``[INST]question[/INST]answer</s>``; turns of other roles as ``<s>"role" text</s>``."""
    parts: list[str] = []
    for role, text in turns:
        if role == "user":
            parts += "[INST]", escape(text), "[/INST]"
        elif role == "assistant":
            parts += escape(text), "</s>"
        else:
            parts += "<s>", escape(json.dumps(role)), " ", escape(text), "</s>"
    return "".join(parts)


def read_instructions(formatted: str) -> list[Turn]:
    """The turns that :func:`instruction_template` was given."""
    turns, at, decoder = [], 0, json.JSONDecoder()
    while at < len(formatted):
        role, mark = "assistant", "</s>"
        if formatted.startswith("[INST]", at):
            role, mark, at = "user", "[/INST]", at + 6
        end = formatted.index(mark, at)
        text = formatted[at:end]
        if text.startswith("<s>"):
            text = unescape(text[3:])
            role, length = decoder.raw_decode(text)
            text = text[length + 1 :]
        else:
            text = unescape(text)
        turns.append((role, text))
        at = end + len(mark)
    return turns


def _shared(first: str, second: str) -> int:
    """Length of the common prefix."""
    same, most = 0, min(len(first), len(second))
    while same < most:
        middle = (same + most + 1) // 2
        if first[same:middle] == second[same:middle]:
            same = middle
        else:
            most = middle - 1
    return same


def _text_span(template: Template, before: list[Turn], role: str, formatted: str) -> tuple[int, int]:
    """Where the text of the last turn stands in ``formatted``: between what two other texts leave as it is."""
    one, other = (template([*before, (role, text)]) for text in ("a", "b"))
    if one == other:  # the template leaves the text out
        return len(formatted), len(formatted)
    start = _shared(one, other)
    return start, len(formatted) - (len(one) - start - 1)


def render_incrementally(template: Template, turns: list[Turn]) -> Iterator[tuple[str, list[dict[str, Any]]]]:
    """Each sample's string and the spans of the turns that are new in it.

    There is one sample, unless the template rewrites earlier turns.
    """
    formatted, spans = template([]), []
    for i, (role, _) in enumerate(turns):
        longer = template(turns[: i + 1])
        start = len(formatted)
        if not longer.startswith(formatted):
            if spans:
                yield formatted, spans
            start, spans = _shared(formatted, longer), []
        first, last = _text_span(template, turns[:i], role, longer)
        spans.append({"role": role, "start": min(start, first), "end": len(longer), "text_start": first, "text_end": last})
        formatted = longer
    yield formatted, spans


def _batch(samples: list[tuple], key: pa.DataType) -> pa.RecordBatch:
    types = (key, pa.int32(), pa.string(), _ARROW_SPANS)
    columns = [pa.array([s[i] for s in samples], t) for i, t in enumerate(types)]
    return pa.record_batch(columns, ["conv_id", "sample", "formatted", "turns"])


def format_chats(
    conversations: DataFrame,
    template: Template = instruction_template,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """``conv_id``, ``sample``, ``formatted`` and ``turns``: conversations as training samples.

    ``turns`` has the ``role`` of each turn that is new in the sample, its span
    and that of its text, in code points, ends exclusive.  Samples are numbered
    from 1; more than one shows that the template rewrites earlier turns.

    Turns are put in the order of ``turn``, then of role and text, nulls first;
    repeated ones stay.  Null roles and texts count as empty.  Rows without a
    ``conv_id`` form one conversation.  A sample is one string, so a
    conversation has to fit in a task; the time to render it grows with its
    length times its number of turns.
    """
    spark = with_library(conversations.sparkSession)
    key = column(conv_id).alias("conv_id")
    rows = conversations.select(key, F.struct(column(turn).alias("turn"), column(role).alias("role"), column(text).alias("text")).alias("said"))
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))

    def render(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            samples: list[tuple] = []
            size = 0
            for key, said in zip(batch["conv_id"].to_pylist(), batch["said"]):
                turns = [(s["role"] or "", s["text"] or "") for s in said.as_py()]
                for number, sample in enumerate(render_incrementally(template, turns), 1):
                    samples.append((key, number, *sample))
                    size += len(sample[0])
                if size > BATCH_CHARS:
                    yield _batch(samples, batch["conv_id"].type)
                    samples, size = [], 0
            yield _batch(samples, batch["conv_id"].type)

    schema = spark.createDataFrame([], _SAMPLES).schema
    schema["conv_id"].dataType = chats.schema["conv_id"].dataType
    return chats.mapInArrow(render, schema)


_READ = StructType(
    [
        StructField("turns", ArrayType(StructType([StructField("role", StringType()), StructField("text", StringType())]))),
        StructField("learned", StringType()),
    ]
)


@F.arrow_udf(_READ)
def read_back(formatted: pa.Array, turns: pa.Array) -> pa.Array:
    """The turns read from samples of :func:`instruction_template`, and all that the assistant says in them.

    The latter comes from the spans of texts in ``turns``, the loss mask: its
    parts stand one after another, with nothing between.
    """
    said, learned = [], []
    for sample, spans in zip(formatted.to_pylist(), turns.to_pylist()):
        said.append([{"role": role, "text": text} for role, text in read_instructions(sample)])
        own = (s for s in spans if s["role"] == "assistant")
        learned.append("".join(unescape(sample[s["text_start"] : s["text_end"]]) for s in own))
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    return pa.StructArray.from_arrays([pa.array(said, kind), pa.array(learned, pa.string())], ["turns", "learned"])
