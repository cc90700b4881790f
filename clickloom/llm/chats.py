"""Conversations as token sequences with a loss mask.

A turn is written as ``<|turn|>role<|text|>text<|end|>``.  The three markers
are reserved ids that no text can encode to, because roles and texts are
encoded by themselves and spliced between the markers.  Control strings of
this and other common templates that occur inside a text get a backslash after
their first character, so the formatted text can be read back as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom._tasks import ship_with_tasks
from clickloom.llm.tokens import vocabulary_file, word_ids

ship_with_tasks(__name__)

TURN, TEXT, END = MARKERS = ("<|turn|>", "<|text|>", "<|end|>")
# Starts of control strings: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
CONTROL = r"(?<=<)(\\*)(?=\||/?s>|</?SYS>>)|(?<=\[)(\\*)(?=/?INST\])"
ESCAPED = r"(?<=<)\\(\\*)(?=\||/?s>|</?SYS>>)|(?<=\[)\\(\\*)(?=/?INST\])"
FORMATTED = "conv_id bigint, text string, input_ids array<int>, loss_mask array<boolean>"
TURNS = "conv_id bigint, text string, turns array<struct<role:string,text:string>>, loss_text string"


def escape(text: str) -> str:
    """``text`` without any control string; ``unescape`` gives it back."""
    return re.sub(CONTROL, lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return re.sub(ESCAPED, lambda m: m[0][1:], text)


def format_chats(conversations: DataFrame, vocabulary: str | None = None, trained_role: str = "assistant") -> DataFrame:
    """One token sequence for every conversation.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns are ordered by ``turn``, then role and text; repeated rows
    stay as turns of their own.  NULL roles and texts count as empty, and rows
    without ``conv_id`` form one conversation.  Returns ``conv_id``, ``text``
    (with markers), ``input_ids`` and ``loss_mask``, which is true for the ids
    of texts of ``trained_role`` and nothing else.
    """
    path = vocabulary or vocabulary_file()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(path)
        marker_ids = [np.array([encoder.encoding.max_token_value + 2 + k], np.int32) for k in range(3)]
        for batch in batches:
            texts, ids, masks = [], [], []
            for turns in batch["turns"].to_pylist():
                written, segments, trained = [], [], []
                for turn in turns:
                    role, text = escape(turn["role"]), escape(turn["text"])
                    written += [TURN, role, TEXT, text, END]
                    encoded = [np.frombuffer(encoder.encode(part), "<i4") for part in (role, text)]
                    segments += [marker_ids[0], encoded[0], marker_ids[1], encoded[1], marker_ids[2]]
                    trained += [0, 0, 0, int(turn["role"] == trained_role), 0]
                ends = np.cumsum([len(s) for s in segments])
                # +1 where a trained segment starts and -1 where it ends: the running sum is the mask.
                steps = np.zeros(ends[-1] + 1, np.int32)
                np.add.at(steps, np.append(0, ends[:-1]), trained)
                np.subtract.at(steps, ends, trained)
                texts.append("".join(written))
                ids.append(np.concatenate(segments))
                masks.append(np.cumsum(steps[:-1]).astype(bool))
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], pa.array(texts, pa.string()), pa.array(ids, pa.list_(pa.int32())), pa.array(masks, pa.list_(pa.bool_()))],
                ["conv_id", "text", "input_ids", "loss_mask"],
            )

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return grouped.mapInArrow(run, FORMATTED)


def read_chats(formatted: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``turns`` and ``loss_text`` (all trained text) of every formatted
    conversation, read back from ids and mask alone, beside its ``text``."""
    path = vocabulary or vocabulary_file()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = word_ids(path).encoding
        first = encoding.max_token_value + 2
        for batch in batches:
            turns, trained = [], []
            for ids, mask in zip(batch["input_ids"], batch["loss_mask"]):
                ids, mask = ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False)
                marks = np.flatnonzero(ids >= first)
                parts = [(a + 1, b) for a, b in zip(marks, marks[1:]) if ids[a] < ids[b]]
                texts = [unescape(encoding.decode(ids[a:b].tolist())) for a, b in parts]
                turns.append([{"role": r, "text": t} for r, t in zip(texts[::2], texts[1::2])])
                edges = np.flatnonzero(np.diff(np.concatenate(([False], mask, [False]))))
                trained.append("".join(unescape(encoding.decode(ids[a:b].tolist())) for a, b in zip(edges[::2], edges[1::2])))
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], batch["text"], pa.array(turns, kind), pa.array(trained, pa.string())],
                ["conv_id", "text", "turns", "loss_text"],
            )

    return formatted.select("conv_id", "text", "input_ids", "loss_mask").mapInArrow(run, TURNS)

