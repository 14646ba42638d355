"""Join helpers for large corpora: Bloom filters to reduce shuffles and salting to handle skewed keys."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
)

from forgepulse.llm.arrays import combine_hashes
from forgepulse.llm.text import collect_arrays

# Every task gets a copy of the Bloom filter, so it is capped at MAX_FILTER_BITS (32 MB). Beyond that,
# extra keys let more false positives through to the exact join downstream, but never cause false negatives.
FILTER_BITS_PER_KEY = 128
MAX_FILTER_BITS = 1 << 28
FILTER_PROBES = 4

# One salt per bit of a long, so that the salts a key uses can be aggregated into a bitmask. Adaptive
# query execution splits any partitions that are still too large.
SALTS = 64


def _probe_positions(
    keys: np.ndarray, number: int, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's filter word index and bitmask for the given probe ``number``."""
    hashes = combine_hashes(keys, seed=number)
    return ((hashes >> 6) & (num_words - 1)).view(np.int64), np.uint64(1) << (
        hashes & 63
    )


@dataclass(frozen=True)
class BloomFilter:
    """A fixed-size probabilistic set of 64-bit keys, with false positives but no false negatives."""

    words: np.ndarray

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that may be in the set."""
        candidates = np.arange(len(keys))
        for probe in range(FILTER_PROBES):
            word_indices, bitmasks = _probe_positions(keys, probe, len(self.words))
            hits = np.flatnonzero((self.words.take(word_indices) & bitmasks) != 0)
            candidates, keys = candidates[hits], keys[hits]
        return candidates


def build_bloom_filter(keys: DataFrame) -> BloomFilter:
    """Build a Bloom filter from the non-null integers in a single-column DataFrame.

    ``keys`` is evaluated twice, so it should be materialized first.
    """
    keys = keys.dropna().distinct()
    num_bits = min(max(keys.count(), 1) * FILTER_BITS_PER_KEY, MAX_FILTER_BITS)
    num_words = 1 << (num_bits // 64 - 1).bit_length()

    def compute_bitmasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for probe in range(FILTER_PROBES):
                word_indices, bitmasks = _probe_positions(
                    batch.column(0).to_numpy(), probe, num_words
                )
                yield pa.record_batch(
                    [word_indices, bitmasks.view(np.int64)], ["word", "bit"]
                )

    words_df = (
        keys.mapInArrow(compute_bitmasks, "word long, bit long")
        .groupBy("word")
        .agg(bit_or("bit"))
    )
    indices, values = collect_arrays(words_df)
    words = np.zeros(num_words, np.int64)
    words[indices] = values
    return BloomFilter(words.view(np.uint64))


def might_contain(column: str, keys: DataFrame) -> Column:
    """Test the integer ``column`` against a Bloom filter of ``keys``, which should be materialized.

    False positives are possible. Nulls evaluate to false.
    """
    bloom_filter = build_bloom_filter(keys)

    @arrow_udf("boolean")
    def passes_filter(values: pa.Array) -> pa.Array:
        is_candidate = np.zeros(len(values), bool)
        is_candidate[bloom_filter.passing(values.fill_null(0).to_numpy())] = True
        return pa.array(is_candidate & values.is_valid().to_numpy(zero_copy_only=False))

    return passes_filter(col(column).cast("long"))


def add_salt(df: DataFrame, salt_by: str) -> DataFrame:
    """Add a ``salt`` column, hashed from ``salt_by``, to distribute a hot key's rows across tasks."""
    return df.withColumn("salt", pmod(F.hash(salt_by), SALTS))


def collect_salts() -> Column:
    """Aggregate the salt values of a group into a ``salts`` bitmask."""
    return expr("bit_or(shiftleft(1L, salt)) AS salts")


def explode_salts(groups_df: DataFrame) -> DataFrame:
    """Replicate each row only for the salts in its bitmask, so that rare keys add no overhead."""
    exploded_df = groups_df.withColumn(
        "salt", explode(sequence(lit(0), lit(SALTS - 1)))
    )
    return exploded_df.filter("getbit(salts, salt) = 1").drop("salts")


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join, salting the join key to handle skew. ``df`` is evaluated twice."""
    df = add_salt(df, salt_by)
    salted_lookup_df = explode_salts(
        df.groupBy(key).agg(collect_salts()).join(lookup_df, key)
    )
    return df.join(salted_lookup_df, [key, "salt"], how).drop("salt")
