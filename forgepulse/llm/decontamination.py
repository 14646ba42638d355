"""Detect benchmark passages in training documents using spaced seeds, which tolerate token substitutions.

A seed hashes the tokens at the 1s of a mask and ignores those at its 0s (Ma, Tromp and Li, 2002).
The masks are chosen so that every overlap has at least one matching seed, wherever its substitutions
occur. Joining on seeds therefore finds every overlap, and each candidate match is then verified along
its diagonal, the alignment of document and item that it implies.

A Bloom filter of the benchmark's seeds is applied during the scan, so only candidate documents are
materialized or shuffled. Each diagonal is joined only to the document chunks it spans, so even a
document that contains an entire benchmark is verified in linear time and across many tasks.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_set,
    count_distinct,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from forgepulse.llm.arrays import (
    counts_to_offsets,
    reduce_lists,
    to_list_array,
    to_struct_list_array,
)
from forgepulse.llm.joins import (
    BloomFilter,
    build_bloom_filter,
    might_contain,
    salted_join,
)
from forgepulse.llm.text import (
    DIGIT,
    Columns,
    Spans,
    TextBlock,
    window_hashes,
    with_text_columns,
)
from forgepulse.session import cut_lineage, temporary_steps

log = logging.getLogger(__name__)

CHUNK_TOKENS = 512

# Kana and Chinese characters are written without spaces. Each pair is an end-exclusive code point range.
_UNSPACED_SCRIPT_RANGES = (
    (0x3040, 0x3100),
    (0x3400, 0xA000),
    (0xF900, 0xFB00),
    (0xFF66, 0xFFA0),
    (0x20000, 0x40000),
)

_SEEDS_SCHEMA = "seeds array<struct<seed: long, place: int>>, tokens array<long>, starts array<int>, ends array<int>"


def _mask_positions(mask: str) -> list[int]:
    return [position for position, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Define an overlap as ``min_matches`` aligned matching tokens with at most ``max_substitutions`` between them.

    Tokens are case-insensitive alphanumeric runs or single Chinese or Japanese characters.
    An item with fewer than ``min_matches`` tokens must match exactly and in full. Items below both
    ``min_item_tokens`` and ``min_item_characters`` (counted within tokens) are skipped as too generic.
    Masks that could miss an overlap are rejected.
    """

    min_matches: int = 13
    max_substitutions: int = 3
    min_item_tokens: int = 7
    masks: tuple[str, ...] = ("1110111", "111010000011")
    min_item_characters: int = 35

    def __post_init__(self) -> None:
        if not all(mask[0] == mask[-1] == "1" for mask in self.masks):
            raise ValueError("A mask must start and end with 1.")
        seeds = [_mask_positions(mask) for mask in self.masks]
        for matches in self._hardest_overlaps():
            if not any(
                all(start + offset in matches for offset in seed)
                for seed in seeds
                for start in matches
            ):
                raise ValueError(
                    f"No mask fits an overlap whose equal tokens are at {sorted(matches)}."
                )

    def _hardest_overlaps(self) -> Iterator[set[int]]:
        yield set(range(self.min_item_tokens))
        for positions in combinations(
            range(1, self.min_matches + self.max_substitutions), self.min_matches - 1
        ):
            yield {0, *positions}


def _tokens(block: TextBlock) -> Spans:
    """Tokenize text into alphanumeric runs, or single characters for scripts without word separators."""
    in_word = block.classes() >= DIGIT
    is_unspaced = in_word & np.logical_or.reduce(
        [
            (block.points >= low) & (block.points < high)
            for low, high in _UNSPACED_SCRIPT_RANGES
        ]
    )
    in_word &= ~is_unspaced
    is_start = in_word & ~np.roll(in_word, 1) | is_unspaced
    is_end = in_word & ~np.roll(in_word, -1) | is_unspaced
    return block.spans(np.flatnonzero(is_start), np.flatnonzero(is_end) + 1)


def _extract_seeds(
    texts_df: DataFrame,
    rule: OverlapRule,
    short_lengths: Sequence[int],
    seed_filter: BloomFilter | None = None,
) -> DataFrame:
    """Replace each text with its seeds and, if it has any seeds, its token hashes and offsets.

    Rows are treated as documents if ``seed_filter`` is given, and as benchmark items otherwise. An item too
    short for the masks gets one seed over all its tokens, as does each document n-gram of ``short_lengths``.
    """

    def compute_seeds(block: TextBlock) -> Columns:
        tokens = _tokens(block)
        token_counts = np.diff(tokens.bounds)
        hashes = block.hashes(tokens)
        remaining_tokens = tokens.room()
        positions, seeds = [], []
        for mask_index, mask in [
            *enumerate(rule.masks),
            *((len(rule.masks), "1" * length) for length in short_lengths),
        ]:
            all_seeds = window_hashes(hashes, _mask_positions(mask), seed=mask_index)
            if seed_filter is not None:
                candidates = seed_filter.passing(all_seeds)
            elif mask_index < len(rule.masks):
                candidates = np.arange(len(tokens))
            else:
                has_min_chars = (
                    reduce_lists(tokens.end - tokens.start, tokens.bounds)
                    >= rule.min_item_characters
                )
                candidates = tokens.bounds[:-1][
                    has_min_chars & (token_counts == len(mask))
                ]
            positions.append(candidates[remaining_tokens[candidates] >= len(mask)])
            seeds.append(all_seeds[positions[-1]].view(np.int64))
        order = np.argsort(np.concatenate(positions))
        positions = np.concatenate(positions)[order]
        seeds = np.concatenate(seeds)[order]

        seed_offsets = np.searchsorted(positions, tokens.bounds)
        positions -= np.repeat(tokens.bounds[:-1], np.diff(seed_offsets))
        has_seed = np.diff(seed_offsets) > 0
        keep_token = np.repeat(has_seed, token_counts)
        token_offsets = counts_to_offsets(token_counts * has_seed)
        starts, ends = block.offsets(tokens)
        return {
            "seeds": to_struct_list_array(seed_offsets, seed=seeds, place=positions),
            "tokens": to_list_array(hashes[keep_token].view(np.int64), token_offsets),
            "starts": to_list_array(starts[keep_token], token_offsets),
            "ends": to_list_array(ends[keep_token], token_offsets),
        }

    return with_text_columns(texts_df, _SEEDS_SCHEMA, compute_seeds).drop("text")


def _with_content_key(texts_df: DataFrame, id_column: str, key: str) -> DataFrame:
    """Key each text by its id and content hash, so that null and duplicate ids join correctly."""
    composite_key = struct(
        col(id_column).alias("id"), xxhash64("text").alias("content")
    )
    return texts_df.select(composite_key.alias(key), "text")


def _chunk_tokens(candidates_df: DataFrame) -> DataFrame:
    """Split each document's tokens and offsets into chunks, each starting at token index ``origin``."""
    chunk_starts = sequence(lit(0), size("tokens") - 1, lit(CHUNK_TOKENS))
    slices = (
        F.slice(name, col("origin") + 1, CHUNK_TOKENS).alias(name)
        for name in ("tokens", "starts", "ends")
    )
    return candidates_df.withColumn("origin", explode(chunk_starts)).select(
        "doc", "origin", *slices
    )


def _find_matching_tokens(
    diagonals_df: DataFrame, items_df: DataFrame, candidates_df: DataFrame
) -> DataFrame:
    """Return each diagonal's ``item_tokens`` and the sorted positions and offsets of its matches (``equal``)."""
    doc_start = greatest("shift", lit(0))
    chunk_starts = sequence(
        doc_start - doc_start % CHUNK_TOKENS,
        expr("shift + size(tokens) - 1"),
        lit(CHUNK_TOKENS),
    )
    item_chunks_df = (
        salted_join(diagonals_df, items_df.select("item", "tokens"), "item", "doc")
        .withColumn("origin", explode(chunk_starts))
        .withColumns(
            {
                "skipped": expr("greatest(shift - origin, 0)"),
                "item_tokens": size("tokens"),
            }
        )
        .withColumn(
            "wanted",
            expr(
                f"slice(tokens, origin + skipped - shift + 1, {CHUNK_TOKENS} - skipped)"
            ),
        )
        .drop("tokens")
    )
    matches_sql = """array_compact(transform(wanted, (token, i) -> CASE WHEN token = get(tokens, skipped + i)
        THEN struct(origin + skipped + i AS place, starts[skipped + i] AS start, ends[skipped + i] AS end) END))"""
    return (
        item_chunks_df.join(_chunk_tokens(candidates_df), ["doc", "origin"])
        .groupBy("doc", "item", "shift", "item_tokens")
        .agg(sort_array(flatten(collect_set(expr(matches_sql)))).alias("equal"))
    )


def find_overlaps(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per overlapping alignment of a document and a benchmark item (``item_id``, ``text``).

    Each row has ``doc_id``, ``item_id``, the ``start`` and exclusive ``end`` code point offsets in the
    document, the ``matched_tokens`` and ``substitutions`` in that span, and the item's ``item_tokens``.

    Null and empty texts never match, and long texts are searched in full. Null ids are preserved and
    duplicate rows are reported once. The result is empty if either input is. Other columns are ignored.
    The number of items that are too short to search for is logged as a warning.
    """
    items_df = cut_lineage(
        _extract_seeds(
            _with_content_key(benchmark_df, "item_id", "item").distinct(),
            rule,
            range(1, rule.min_item_tokens),
        )
    )
    short_item_counts = dict(
        items_df.filter(size("tokens") < rule.min_item_tokens)
        .groupBy(size("tokens"))
        .count()
        .collect()
    )
    if skipped_count := short_item_counts.pop(0, 0):
        log.warning(
            "Benchmark items that are empty or too short to search for: %d",
            skipped_count,
        )
    item_seeds_df = items_df.select("item", inline("seeds")).withColumnRenamed(
        "place", "item_place"
    )
    doc_seeds_df = _extract_seeds(
        _with_content_key(docs_df, "doc_id", "doc"),
        rule,
        sorted(short_item_counts),
        build_bloom_filter(item_seeds_df.select("seed")),
    )
    candidates_df = cut_lineage(doc_seeds_df.filter("size(seeds) > 0"))

    diagonals_df = cut_lineage(
        salted_join(
            candidates_df.select("doc", inline("seeds")), item_seeds_df, "seed", "doc"
        )
        .selectExpr("doc", "item", "place - item_place AS shift")
        .distinct()
    )

    required_matches = least("item_tokens", lit(rule.min_matches))
    max_span = required_matches + when(
        required_matches == rule.min_matches, rule.max_substitutions
    ).otherwise(0)
    start_tokens = F.filter(
        "equal",
        lambda token, i: get("equal", i + required_matches - 1).place - token.place
        < max_span,
    )
    end_tokens = F.filter(
        "equal",
        lambda token, i: token.place - get("equal", i - required_matches + 1).place
        < max_span,
    )
    return (
        _find_matching_tokens(diagonals_df, items_df, candidates_df)
        .withColumns(
            {"opening": array_min(start_tokens), "closing": array_max(end_tokens)}
        )
        .withColumn(
            "matched",
            expr("size(filter(equal, token -> token BETWEEN opening AND closing))"),
        )
        .selectExpr(
            "doc.id AS doc_id",
            "item.id AS item_id",
            """inline(CASE WHEN opening IS NOT NULL THEN array(struct(
                 opening.start AS start, closing.end AS end, matched AS matched_tokens,
                 closing.place - opening.place + 1 - matched AS substitutions, item_tokens)) END)""",
        )
        .distinct()
    )


def flag_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and ``longest_overlap`` for each row of ``docs_df``.

    The output of ``find_overlaps`` is aggregated by id, so rows with the same id, including null, get the same result.
    """
    overlap_stats_df = (
        find_overlaps(docs_df, benchmark_df, rule)
        .groupBy(col("doc_id").alias("found_id"))
        .agg(
            count_distinct(struct("item_id")).alias("items"),
            F.max("matched_tokens").alias("tokens"),
        )
    )
    return (
        docs_df.select("doc_id")
        .join(overlap_stats_df, expr("doc_id <=> found_id"), "left")
        .selectExpr(
            "doc_id",
            "items IS NOT NULL AS contaminated",
            "coalesce(items, 0) AS n_items",
            "coalesce(tokens, 0) AS longest_overlap",
        )
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, preserving all columns.

    A Bloom filter keeps most rows out of the shuffle.
    """
    with temporary_steps():
        contaminated_df = cut_lineage(
            find_overlaps(docs_df, benchmark_df, rule).select("doc_id").distinct(),
            keep=True,
        )
    is_candidate = might_contain("doc_id", contaminated_df) | col("doc_id").isNull()
    candidates_df = docs_df.filter(is_candidate)
    clean_df = candidates_df.join(
        contaminated_df,
        candidates_df["doc_id"].eqNullSafe(contaminated_df["doc_id"]),
        "left_anti",
    )
    return docs_df.filter(~is_candidate).union(clean_df)
