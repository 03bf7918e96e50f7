"""Conversations as training text: one string each, with a mask over what the model learns.

A turn is written as header, text and end mark. The parts of many turns are laid into one
buffer at once: their lengths give each part's offset, and every part is copied there with
array arithmetic. Control strings inside texts are escaped, so that no text can start or
end a turn; ``read_conversations`` gives back exactly what was written.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreline.llm.textbatch import slices, starts_of, text_bytes, texts_of
from scoreline.session import ship_package

SLICE_BYTES = 2 << 20
# Strings that common chat models take for the start or end of a turn.
CONTROLS = ("<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")


@dataclass(frozen=True)
class ChatTemplate:
    """``start``, role, line feed, text, ``end`` for each turn. ``start`` and ``end`` must
    be among the ``controls``."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    controls: tuple[str, ...] = CONTROLS

    def __post_init__(self):
        if self.start == self.end or not {self.start, self.end} <= set(self.controls):
            raise ValueError("start and end must be two of the controls")

    def patterns(self) -> list[str]:
        """For each first character of a control string: that, any backslashes, the rest."""
        rests = {}
        for control in sorted(self.controls, key=len, reverse=True):
            rests.setdefault(control[0], []).append(re.escape(control[1:]))
        return [rf"({re.escape(first)})(\\*)({'|'.join(rest)})" for first, rest in rests.items()]

    def escape(self, texts: pa.Array) -> pa.Array:
        """A backslash more after the first character of every control string."""
        for pattern in self.patterns():
            texts = pc.replace_substring_regex(texts, pattern, r"\1\\\2\3")
        return texts

    def unescape(self, text: Column) -> Column:
        for pattern in reversed(self.patterns()):
            text = F.regexp_replace(text, pattern.replace(r"(\\*)", r"\\(\\*)"), "$1$2$3")
        return text

    def headers(self, roles: pa.Array) -> pa.Array:
        names = self.escape(pc.replace_substring(pc.replace_substring(roles, "%", "%25"), "\n", "%0A"))
        return pc.binary_join_element_wise(self.start, names, "\n", "")


def copy_parts(out: np.ndarray, at: np.ndarray, parts: pa.Array) -> None:
    """Copy each string to its place in ``out``."""
    data, ends = text_bytes(parts)
    place = np.repeat(at - ends[:-1], np.diff(ends))
    place += np.arange(len(place))
    out[place] = data


def assemble(template: ChatTemplate, first: np.ndarray, roles: pa.Array, texts: pa.Array,
             learned: str) -> tuple[pa.Array, pa.Array]:
    """The formatted conversations, which begin at the turns ``first``, and for each the
    places (start and length in characters) of the texts whose role is ``learned``."""
    heads, texts = template.headers(roles), template.escape(texts)
    parts = [heads, texts, pa.array([template.end + "\n"] * len(texts), pa.string())]
    sizes = np.stack([np.diff(text_bytes(part)[1]) for part in parts], axis=1)
    at = starts_of(sizes.ravel()).reshape(sizes.shape)
    ends = np.append(at[first, 0], sizes.sum()).astype(np.int32)
    out = np.empty(ends[-1], np.uint8)
    for k, part in enumerate(parts):
        copy_parts(out, at[:, k], part)
    formatted = pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(out)])

    chars = np.stack([pc.utf8_length(part).to_numpy() for part in parts], axis=1).astype(np.int64)
    begin = starts_of(chars.ravel()).reshape(chars.shape)
    turns = np.diff(np.append(first, len(texts)))
    inside = begin[:, 1] - np.repeat(begin[first, 0], turns)
    own = pc.fill_null(pc.equal(roles, learned), False).to_numpy(zero_copy_only=False)
    spans = pa.StructArray.from_arrays([pa.array(inside[own]), pa.array(chars[own, 1])], names=["start", "length"])
    counts = np.append(0, np.cumsum(own))[np.append(first, len(texts))]
    return formatted, pa.ListArray.from_arrays(pa.array(counts.astype(np.int32)), spans)


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate(), learned: str = "assistant",
                         id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``loss_spans``, the places
    (0-based start and length in characters) of the texts that the model is to produce.

    Turns follow ``turn_col``, nulls first, equal ones by role and text; repeated rows are
    turns of their own. Null roles and texts count as empty. Rows without an id are one
    conversation. A task holds its longest conversation, no other groups.
    """
    ship_package(turns.sparkSession)
    rows = turns.select(turns[id_col].alias("id"), turns[turn_col].alias("turn"), F.coalesce(turns[role_col], F.lit("")).alias("role"),
                        F.coalesce(turns[text_col], F.lit("")).alias("text"))
    rows = rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text").select("id", "role", "text")
    kind = turns.schema[id_col].dataType
    schema = T.StructType([T.StructField(id_col, kind), T.StructField("formatted", T.StringType()),
                           T.StructField("loss_spans", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("length", T.LongType())])))])

    def starts(ids: pa.Array) -> np.ndarray:
        """The rows at which another conversation begins."""
        now, before = ids.slice(1), ids.slice(0, len(ids) - 1)
        same = pc.or_(pc.fill_null(pc.equal(now, before), False), pc.and_(pc.is_null(now), pc.is_null(before)))
        return np.append(0, 1 + np.flatnonzero(~same.to_numpy(zero_copy_only=False)))

    def write(block: pa.RecordBatch, first: np.ndarray) -> pa.RecordBatch:
        done = assemble(template, first, texts_of(block, "role"), texts_of(block, "text"), learned)
        return pa.RecordBatch.from_arrays([block.column("id").take(pa.array(first)), *done], names=schema.names)

    def run(batches):
        open_, kept = [], 0  # parts of conversations that may go on
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                open_.append(part)
                kept += part.num_rows
                last = starts(pa.concat_arrays([p.column("id") for p in (open_[0].slice(0, 1), part)]))[-1] - 1
                if last < 0 or (last == 0 and len(open_) == 1):
                    continue  # one conversation so far
                whole = pa.concat_batches(open_)
                split = kept - part.num_rows + last
                first = starts(whole.column("id"))
                yield write(whole.slice(0, split), first[first < split])
                open_, kept = [whole.slice(split)], kept - split
        if kept:
            whole = pa.concat_batches(open_)
            yield write(whole, starts(whole.column("id")))

    return rows.mapInArrow(run, schema)


def read_conversations(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """``formatted`` conversations with their ``turns`` (role and text) and ``loss_texts``,
    the texts under the loss mask, as they were before formatting."""
    text = F.col("formatted")
    written = F.split(text, re.escape(template.start))
    written = F.slice(written, F.lit(2), F.size(written))
    role = lambda t: F.substring_index(t, "\n", 1)
    body = lambda t: F.substring(t, F.char_length(role(t)) + 2, F.char_length(t) - F.char_length(role(t)) - len(template.end) - 2)
    name = lambda t: F.replace(F.replace(template.unescape(role(t)), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
    turns = F.transform(written, lambda t: F.struct(name(t).alias("role"), template.unescape(body(t)).alias("text")))
    masked = F.transform("loss_spans", lambda s: template.unescape(F.substring(text, (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return formatted.withColumn("turns", turns).withColumn("loss_texts", masked)
