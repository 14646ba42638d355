"""Vectorized text processing on code point arrays, with Arrow helpers for running it in Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, col, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forgepulse.llm.arrays import (
    RangeHasher,
    counts_to_offsets,
    combine_hashes,
    mix_bits,
    owners,
    chunk_by_size,
)

# Texts are processed in blocks of about this size to limit task memory. A text is never split across blocks.
BLOCK_BYTES = 1 << 18

# With Spark's default limit, a batch of long texts can take several times the memory needed to process it.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

# Character classes. LOWER also includes uncased letters.
SPACE, OTHER, DIGIT, LOWER, UPPER = range(5)
NEWLINE = ord("\n")


@dataclass(frozen=True)
class Spans:
    """Character ranges in a block, ordered by position. The spans of text ``i`` are ``bounds[i]:bounds[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    def follows(self) -> np.ndarray:
        """Return a mask of the spans that have a preceding span in the same text."""
        return np.diff(owners(self.bounds), prepend=-1) == 0

    def room(self) -> np.ndarray:
        """Return, for each span, the number of spans remaining in its text, including itself."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(len(self))


class TextBlock:
    """Complete texts concatenated into one code point array, each followed by a newline."""

    def __init__(self, texts: Sequence[str]):
        self.texts = texts
        self.points = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        self.bounds = counts_to_offsets([len(text) + 1 for text in texts])

    def __len__(self) -> int:
        return len(self.texts)

    def _alphabet(self) -> np.ndarray:
        return np.arange(self.points.max(initial=0) + 1, dtype=np.uint32).view("U1")

    def classes(self) -> np.ndarray:
        """Return the character class of each code point."""
        alphabet = self._alphabet()
        predicates = (
            np.char.isspace,
            np.char.isdigit,
            np.char.isupper,
            np.char.isalpha,
        )
        lookup = np.select(
            [predicate(alphabet) for predicate in predicates],
            [SPACE, DIGIT, UPPER, LOWER],
            OTHER,
        )
        return lookup.astype(np.uint8).take(self.points)

    def hasher(self) -> RangeHasher:
        """Build a case-insensitive hasher for character ranges in the block."""
        alphabet = self._alphabet()
        is_upper = np.char.isupper(alphabet)
        alphabet[is_upper] = np.char.lower(alphabet[is_upper])
        return RangeHasher(alphabet.view(np.uint32).take(self.points))

    def spans(self, start: np.ndarray, end: np.ndarray) -> Spans:
        """Group character ranges by the text that contains them. The ranges must be in ascending order."""
        return Spans(start, end, np.searchsorted(start, self.bounds))

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of characters selected by ``mask``, which must exclude newlines."""
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        return self.spans(edges[::2].copy(), edges[1::2].copy())

    def words(self) -> Spans:
        """Return the spans delimited by ASCII whitespace."""
        return self.runs(
            (self.points != 0x20) & ((self.points < 0x09) | (self.points > 0x0D))
        )

    def tokens(self) -> Spans:
        """Return the spans of consecutive alphanumeric characters."""
        return self.runs(self.classes() >= DIGIT)

    def hashes(self, spans: Spans) -> np.ndarray:
        """Return a case-insensitive hash of each span's text that is stable across blocks."""
        return mix_bits(self.hasher()(spans.start, spans.end))

    def codes(self, spans: Spans) -> np.ndarray:
        """Dictionary-encode the spans by exact text, assigning codes from 0 in order of first appearance."""
        byte_offsets = (
            np.append(np.column_stack([spans.start, spans.end]), len(self.points)) * 4
        )
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(self.points)]
        spans_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), 2 * len(spans), buffers
        )
        return (
            spans_and_gaps.take(np.arange(0, len(spans_and_gaps), 2))
            .dictionary_encode()
            .indices.to_numpy()
        )

    def offsets(self, spans: Spans) -> tuple[np.ndarray, np.ndarray]:
        """Return each span's start and exclusive end offsets within its own text, in code points."""
        text_start = self.bounds[owners(spans.bounds)]
        return spans.start - text_start, spans.end - text_start


def window_hashes(
    hashes: np.ndarray, offsets: Sequence[int], seed: int = 0
) -> np.ndarray:
    """Compute sliding window hashes by combining the values at the ascending ``offsets`` from each position.

    A window may cross into the next text; use ``Spans.room`` to detect this.
    """
    padded = np.append(hashes, np.zeros(offsets[-1], hashes.dtype))
    return combine_hashes(
        *(padded[offset : offset + len(hashes)] for offset in offsets), seed=seed
    )


def iter_text_blocks(
    column: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[TextBlock]:
    """Split a text column into blocks. Nulls become empty strings, and invalid UTF-8 becomes U+FFFD."""
    encoded = column.cast(pa.large_binary()).fill_null(b"")
    for rows in chunk_by_size(pc.binary_length(encoded).to_numpy() + 1, block_bytes):
        yield TextBlock(
            [text.decode(errors="replace") for text in encoded[rows].to_pylist()]
        )


Columns = Mapping[str, Any]


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )


def _limit_arrow_batch_size(df: DataFrame) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless the session already sets a limit."""
    conf = df.sparkSession.conf
    if conf.get(BATCH_SETTING, None) is None:
        conf.set(BATCH_SETTING, BATCH_BYTES)


def with_text_columns(
    docs: DataFrame,
    schema: str,
    func: Callable[[TextBlock], Columns],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the ``schema`` columns that ``func`` computes for each text, replacing columns of the same name.

    No shuffle is required, and only the text column is sent to Python workers.
    """
    _limit_arrow_batch_size(docs)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def compute_columns(texts: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(func(block), arrow_schema)
            for block in iter_text_blocks(texts, block_bytes)
        ]
        return (
            pa.Table.from_batches(batches, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    # Wrap the UDF in a generator (inline) so a filter on the new columns cannot make Spark evaluate it twice.
    return docs.drop(*spark_schema.names).select(
        "*", inline(array(compute_columns(col("text").cast("string"))))
    )


def map_batches(
    df: DataFrame,
    schema: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield the ``schema`` columns as lists or arrays."""
    _limit_arrow_batch_size(df)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(columns, arrow_schema) for columns in func(batches))

    return df.mapInArrow(process_partition, schema)


def collect_arrays(df: DataFrame) -> list[np.ndarray]:
    """Collect each column of a small DataFrame of non-null numbers into an array, flattening list columns.

    Chunks are concatenated with NumPy because Arrow's allocator would retain the memory used for its copies.
    """
    arrays = []
    for column in df.toArrow().columns:
        chunks, is_list = column.chunks or [
            pa.array([], column.type)
        ], pa.types.is_list(column.type)
        arrays.append(
            np.concatenate(
                [(chunk.flatten() if is_list else chunk).to_numpy() for chunk in chunks]
            )
        )
    return arrays


def summarize_texts(
    docs: DataFrame,
    schema: str,
    summarize: Callable[[Iterator[TextBlock]], Iterable[Columns]],
) -> DataFrame:
    """Apply ``summarize`` to each partition's text blocks and return rows matching ``schema``."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterable[Columns]:
        return summarize(
            block for batch in batches for block in iter_text_blocks(batch.column(0))
        )

    return map_batches(
        docs.select(col("text").cast("string")), schema, process_partition
    )
