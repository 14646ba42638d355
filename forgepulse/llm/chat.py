"""Render conversation turns with a chat template to produce training text and loss spans."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import groupby, islice, product
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnull,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
)

from forgepulse.llm.templates import compile_template
from forgepulse.llm.text import Columns, map_batches
from forgepulse.operators.ordering import add_group_row_numbers
from forgepulse.session import cut_lineage

TURNS_PER_PART = 512

FORMATTED_SCHEMA = """conv_id long, part long, n_turns long, is_whole boolean, text string,
    loss_spans array<struct<start: int, end: int>>"""
DIGEST_FIELDS = {
    "conv_id": "long",
    "n_turns": "long",
    "turns_sha256": "string",
    "loss_chars": "long",
    "loss_sha256": "string",
    "formatted_chars": "long",
}


@dataclass(frozen=True)
class ChatFormat:
    """A chat template, its constants, and the control strings that must be escaped in messages.

    Escaping inserts a backslash after the first character of a control string, even if backslashes
    are already present there. It is reversible and leaves all other text unchanged.
    """

    template: str
    control_strings: tuple[str, ...]
    constants: Mapping[str, str | int | bool] = field(default_factory=dict)

    def __post_init__(self) -> None:
        compile_template(self.template, self.constants)
        for control, other in product(self.control_strings, repeat=2):
            suffixes = [control[start:] for start in range(1, len(control))]
            if (
                not suffixes
                or "\\" in control
                or any(s.startswith(other) or other.startswith(s) for s in suffixes)
            ):
                raise ValueError(
                    "Control strings need two characters, no backslash, and must not overlap."
                )

    def _slots(self) -> str:
        """Build a regex matching the position after the first character of a control string, escaped or not."""
        patterns = [
            rf"(?<={re.escape(text[0])})(?=\\*+{re.escape(text[1:])})"
            for text in self.control_strings
        ]
        return f"(?:{'|'.join(patterns)})"

    def _is_affected(self, text: str) -> bool:
        return any(control[1:] in text for control in self.control_strings)

    def escape(self, text: str) -> str:
        """Escape all control strings in the text."""
        return re.sub(self._slots(), r"\\", text) if self._is_affected(text) else text

    def unescape(self, text: str) -> str:
        """Reverse ``escape`` to restore the original text."""
        return (
            re.sub(self._slots() + r"\\", "", text) if self._is_affected(text) else text
        )


TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

CHATML = ChatFormat(
    template="""
        {%- for message in messages -%}
            {{ turn_start }}{{ message.role }}{{ '\\n' }}
            {%- if message.role == 'assistant' -%}
                {%- generation %}{{ message.content }}{{ turn_end if train_on_end else '' }}{% endgeneration -%}
                {{ '' if train_on_end else turn_end }}
            {%- else -%}
                {{ message.content }}{{ turn_end }}
            {%- endif -%}
            {{ '\\n' }}
        {%- endfor -%}
        {%- if add_generation_prompt %}{{ turn_start + 'assistant\\n' }}{% endif -%}
    """,
    control_strings=(TURN_START, TURN_END, "<|endoftext|>"),
    constants={
        "turn_start": TURN_START,
        "turn_end": TURN_END,
        "train_on_end": False,
        "add_generation_prompt": False,
    },
)


def _split_conversations(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Return one row per conversation ``part``, with its ordered ``messages`` and the conversation's ``length``."""
    role, text = (
        coalesce(make_valid_utf8(name), lit("")).alias(name)
        for name in ("role", "text")
    )
    messages_df = turns_df.select(
        struct(col("conv_id").cast("long").alias("id")).alias("conversation"),
        struct(isnull("turn").alias("unnumbered"), "turn", role, text).alias("message"),
    )
    oversized_df = cut_lineage(
        messages_df.groupBy("conversation")
        .count()
        .filter(col("count") > turns_per_part)
    )
    sorted_messages = sort_array(collect_list("message")).alias("messages")
    unsplit_df = (
        messages_df
        if oversized_df.isEmpty()
        else messages_df.join(oversized_df, "conversation", "left_anti")
    )
    parts_df = unsplit_df.groupBy("conversation").agg(
        lit(0).alias("part"), count("*").alias("length"), sorted_messages
    )
    if unsplit_df is messages_df:
        return parts_df
    return parts_df.unionByName(
        add_group_row_numbers(
            messages_df.join(oversized_df, "conversation", "left_semi"),
            "conversation",
            ["message"],
        )
        .groupBy("conversation", expr(f"(row_no - 1) div {turns_per_part} AS part"))
        .agg(F.max("group_rows").alias("length"), sorted_messages)
    )


def format_conversations(
    turns_df: DataFrame,
    chat_format: ChatFormat = CHATML,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render turns (``conv_id``, ``turn``, ``role``, ``text``) as one ``FORMATTED_SCHEMA`` row per conversation.

    ``loss_spans`` holds the end-exclusive code point offsets of the template's generation blocks. A
    conversation with more than ``turns_per_part`` turns is split across tasks and returned as several
    rows with ``is_whole`` set to false. Concatenate their texts in ``part`` order to reconstruct it.

    Turns are sorted by ``turn`` (nulls last), then by role and text. Duplicate rows are kept. Null roles
    and texts become empty strings, long texts are not truncated, and rows with a null ``conv_id`` form
    one conversation. Empty input produces empty output, and other columns are ignored.
    """

    def render_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        render = compile_template(chat_format.template, chat_format.constants)
        escape = chat_format.escape
        for batch in batches:
            rendered_parts = [
                render(
                    [
                        (escape(role), escape(text))
                        for role, text in zip(row["role"], row["text"], strict=True)
                    ],
                    row["part"] * turns_per_part,
                    row["length"],
                )
                for row in batch.to_pylist()
            ]
            yield {
                "conv_id": batch["id"],
                "part": batch["part"],
                "n_turns": batch["role"].value_lengths(),
                "is_whole": batch["length"].to_numpy() <= turns_per_part,
                "text": ["".join(part.pieces) for part in rendered_parts],
                "loss_spans": [part.spans for part in rendered_parts],
            }

    parts_df = _split_conversations(turns_df, turns_per_part)
    return map_batches(
        parts_df.select(
            "conversation.id", "part", "length", "messages.role", "messages.text"
        ),
        FORMATTED_SCHEMA,
        render_parts,
    )


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for part in parts:
        text = part["text"]
        for turn in text.split(TURN_START)[1:]:
            turns_hash.update(
                f"{CHATML.unescape(turn[: turn.index(TURN_END)])}\n".encode()
            )
            n_turns += 1
        loss_text = "".join(
            CHATML.unescape(text[span["start"] : span["end"]])
            for span in part["loss_spans"]
        )
        loss_hash.update(loss_text.encode())
        loss_chars = loss_chars + len(loss_text)
        formatted_chars = formatted_chars + len(text)
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def audit_chatml(formatted_df: DataFrame) -> DataFrame:
    """Compute each conversation's ``DIGEST_FIELDS`` from ``CHATML`` output, to reconcile it with the source.

    ``turns_sha256`` covers each turn's role and text, both followed by a newline. ``loss_sha256`` covers
    the unescaped text within the loss spans. A conversation's parts must be hashed in order, so they
    stream through one task, a batch at a time. Single-part conversations are not shuffled.
    """

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        parts = (part for batch in batches for part in batch.to_pylist())
        digests = (
            _digest_conversation(*conversation)
            for conversation in groupby(parts, itemgetter("conv_id"))
        )
        while rows := list(islice(digests, 1_000)):
            yield dict(zip(DIGEST_FIELDS, zip(*rows, strict=True), strict=True))

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in DIGEST_FIELDS.items()
    )
    multipart_df = (
        formatted_df.filter("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return map_batches(
        formatted_df.filter("is_whole").union(multipart_df), schema, compute_digests
    )
