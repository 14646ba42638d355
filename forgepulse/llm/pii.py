"""Detect and redact PII using regex patterns first, then a trained tagger on the unmatched text."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, nvl2, struct

from forgepulse.llm.pii_examples import make_examples, passes_luhn
from forgepulse.llm.segments import Entity, SegmentTagger, train_tagger
from forgepulse.llm.text import Columns, TextBlock, with_text_columns

PATTERN_KINDS = ("email", "ip", "card", "phone")
TRAINING_EXAMPLES = 8_000

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"

# Possessive quantifiers and scanning an email's local part backwards from the @ keep matching linear on any input.
_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9]++(?:[ -][0-9]++)*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _find_emails(text: str) -> Iterator[Entity]:
    cursor = 0
    for domain in _DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_EMAIL_LOCAL_CHARS))
        cursor = domain.start()
        if start < cursor:
            yield Entity("email", start, cursor := domain.end())


def match_patterns(text: str) -> list[Entity]:
    """Return the matches for each kind in ``PATTERN_KINDS``, leftmost first. Different kinds may overlap.

    An IP address must have four octets up to 255, a card number 14 to 19 digits that pass the Luhn check,
    and a phone number a leading plus and 10 to 15 digits. A match that fails validation is dropped without
    retrying its substrings.
    """
    entities = list(_find_emails(text))
    for match in _IP.finditer(text):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            entities.append(Entity("ip", *match.span()))
    for match in _CARD.finditer(text):
        if 14 <= len(digits := re.sub("[^0-9]", "", match[0])) <= 19 and passes_luhn(
            digits
        ):
            entities.append(Entity("card", *match.span()))
    for match in _PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, match[0])) <= 15:
            entities.append(Entity("phone", *match.span()))
    return entities


@cache
def default_tagger() -> SegmentTagger:
    """Return a tagger trained on ``pii_examples``. For better accuracy, pass your annotations to ``train_tagger``."""
    return train_tagger(*make_examples(TRAINING_EXAMPLES))


def _detect_spans(
    block: TextBlock, tagger: SegmentTagger
) -> list[list[tuple[str, int, int, bool]]]:
    """Return each text's PII spans, sorted by start offset.

    The tagger runs on every text. Patterns are skipped for texts without a digit or an @, as none can match.
    """
    is_digit_or_at = (block.points >= ord("0")) & (block.points <= ord("9")) | (
        block.points == ord("@")
    )
    may_match = np.logical_or.reduceat(is_digit_or_at, block.bounds[:-1])
    spans = []
    matches = [
        match_patterns(text) if eligible else []
        for text, eligible in zip(block.texts, may_match)
    ]
    for regex_matches, predictions in zip(
        matches, tagger.tag(block.texts, matches), strict=True
    ):
        text_spans = [
            *((*entity, True) for entity in regex_matches),
            *((*entity, False) for entity in predictions),
        ]
        spans.append(sorted(text_spans, key=lambda span: span[1]))
    return spans


def detect_pii(docs: DataFrame, tagger: SegmentTagger) -> DataFrame:
    """Add a ``pii_spans`` column with the ``kind``, ``start``, ``end`` and ``by_pattern`` of each entity.

    Offsets are in code points and ``end`` is exclusive. Spans are sorted by start, with ties in
    ``PATTERN_KINDS`` order. All matches from ``match_patterns`` are included; the tagger only adds spans
    that do not overlap them.

    Null and empty texts have no spans, and long texts are scanned in full. Duplicate rows get identical
    spans, empty input gives empty output, and an existing ``pii_spans`` column is overwritten. No shuffle
    is required.
    """
    return with_text_columns(
        docs,
        f"pii_spans {SPANS_SCHEMA}",
        lambda block: {"pii_spans": _detect_spans(block, tagger)},
    )


def _redact(text: str, spans: Iterable[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def redact_pii(
    docs: DataFrame, tagger: SegmentTagger, length_column: str = ""
) -> DataFrame:
    """Replace each span found by ``detect_pii`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged. All rows and columns are preserved, and null texts and texts without PII
    are unchanged. If ``length_column`` exists, it is recomputed for redacted rows.
    """

    def redact_block(block: TextBlock) -> Columns:
        texts_with_spans = zip(block.texts, _detect_spans(block, tagger), strict=True)
        return {
            "redacted": [
                _redact(text, spans) if spans else None
                for text, spans in texts_with_spans
            ]
        }

    redacted_df = with_text_columns(
        docs.select("text", struct("*").alias("row")), "redacted string", redact_block
    )
    updated_row = col("row").withField("text", col("redacted"))
    if length_column in docs.columns:
        length = F.length("redacted").cast(docs.schema[length_column].dataType)
        updated_row = updated_row.withField(length_column, length)
    return redacted_df.select(nvl2("redacted", updated_row, "row").alias("row")).select(
        "row.*"
    )
