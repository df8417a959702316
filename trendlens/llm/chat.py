"""Chat formatting: conversations as training text with a loss mask over assistant messages.

Template, one turn after the other:

- an assistant turn is its text followed by ``</s>``;
- any other turn is ``[INST] role``, a line feed, its text and `` [/INST]``.

Where a text or role holds one of the control strings (``<s>``, ``</s>``,
``[INST]``, ``[/INST]``), a backslash goes after its first character, and one
more where backslashes already stand there.  Taking one away restores the text.

Each batch is assembled by columns: lengths of all segments, their cumulative
offsets and scatter indices are computed in numpy, and every source column is
copied into one preallocated buffer, which becomes the Arrow string column.

A conversation longer than a batch becomes several parts, so that its length
is not bounded by a task's memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.common import text_bytes

CONTROL = r"([<\[])(\\*/?(?:s>|INST\]))"
ESCAPED = re.compile(r"([<\[])\\(\\*/?(?:s>|INST\]))")
TURN = re.compile(r"\[INST\] (.*?)\n(.*?) \[/INST\]|(.*?)</s>", re.S)
FORMATTED = "conv_id long, part int, text string, loss array<struct<start: int, end: int>>"
DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
           " formatted_chars long")


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def escape(texts: pa.Array) -> pa.Array:
    """Texts in which no control string is left; null becomes empty."""
    return pc.replace_substring_regex(texts.fill_null(""), CONTROL, r"\1\\\2")


def assemble(columns: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Join the segments of each row: the joined bytes, and the offset of every segment and the end.

    ``columns`` holds for each segment of a row the bytes and offsets of all rows.
    """
    lengths = np.stack([np.diff(offsets) for _, offsets in columns], axis=1)
    places = np.concatenate([[0], np.cumsum(lengths.ravel())])
    out = np.empty(places[-1], np.uint8)
    for k, (data, offsets) in enumerate(columns):
        shift = places[:-1].reshape(lengths.shape)[:, k] - offsets[:-1]
        out[np.repeat(shift, lengths[:, k]) + np.arange(len(data))] = data
    return out, places


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation and part: its text, and the byte spans that count for the loss.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  A
    null text or role is empty; rows with equal turn numbers follow by role
    and text; a null conv_id is a conversation of its own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, part = object(), 0
        for batch in batches:
            if not batch.num_rows:
                continue
            conv = batch.column(0)
            ids = np.asarray(conv.fill_null(0))
            nulls = np.asarray(conv.is_null())
            loss = np.asarray(pc.equal(batch.column(1), "assistant").fill_null(False))
            fixed = lambda prompt, reply: pa.array(np.where(loss, reply, prompt).tolist(), pa.string())
            role = pc.if_else(pa.array(loss), "", escape(pc.replace_substring(
                pc.replace_substring(batch.column(1).fill_null(""), "\\", "\\\\"), "\n", "\\n")))
            data, places = assemble([text_bytes(c) for c in (
                fixed("[INST] ", ""), role, fixed("\n", ""), escape(batch.column(2)), fixed(" [/INST]", "</s>"))])
            first = np.flatnonzero(np.r_[True, (ids[1:] != ids[:-1]) | (nulls[1:] != nulls[:-1])])
            bounds = np.append(first, len(ids))
            text = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(places[bounds * 5].astype(np.int64)),
                                                    pa.py_buffer(data)).cast(pa.string())
            base = np.repeat(places[first * 5], np.diff(bounds))
            starts, ends = (places[np.arange(len(ids)) * 5 + k] - base for k in (3, 4))
            spans = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(loss)])[bounds].astype(np.int32)),
                pa.StructArray.from_arrays([pa.array(x[loss].astype(np.int32)) for x in (starts, ends)],
                                           ["start", "end"]))
            keys = conv.take(pa.array(first))
            part = part + 1 if keys[0].as_py() == last else 0
            parts = np.zeros(len(first), np.int32)
            parts[0] = part
            if len(first) > 1:
                part = 0
            last = keys[-1].as_py()
            yield pa.RecordBatch.from_arrays([keys, pa.array(parts), text, spans],
                                             names=["conv_id", "part", "text", "loss"])

    ordered = (turns.select(F.col("conv_id").cast("long"), "role", "text", "turn")
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn"))
    return ordered.mapInArrow(run, FORMATTED)


def parse(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted text."""
    turns = []
    for m in TURN.finditer(text):
        if m[3] is not None:
            turns.append(("assistant", unescape(m[3])))
        else:
            role = re.sub(r"\\(.)", lambda x: "\n" if x[1] == "n" else x[1], unescape(m[1]))
            turns.append((role, unescape(m[2])))
    return turns


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of every conversation's turns and of its text under the loss mask, parsed from the output.

    turns_sha256 covers role, line feed, text, line feed per turn; loss_sha256
    covers the unescaped text of the loss spans with nothing between them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, key = None, None
        done: list[dict] = []

        def close() -> None:
            if state:
                done.append({"conv_id": key, "n_turns": state[0], "turns_sha256": state[1].hexdigest(),
                             "loss_chars": state[2], "loss_sha256": state[3].hexdigest(),
                             "formatted_chars": state[4]})

        for batch in batches:
            for row in batch.to_pylist():
                if state is None or row["part"] == 0:
                    close()
                    state, key = [0, hashlib.sha256(), 0, hashlib.sha256(), 0], row["conv_id"]
                turns = parse(row["text"])
                state[0] += len(turns)
                state[1].update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
                raw = row["text"].encode()
                masked = "".join(unescape(raw[s["start"]:s["end"]].decode()) for s in row["loss"])
                state[2] += len(masked)
                state[3].update(masked.encode())
                state[4] += len(row["text"])
            if len(done) >= 1000:
                yield pa.RecordBatch.from_pylist(done, schema=DIGEST_ARROW)
                done.clear()
        close()
        if done:
            yield pa.RecordBatch.from_pylist(done, schema=DIGEST_ARROW)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.mapInArrow(run, DIGESTS)


DIGEST_ARROW = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                          ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
