"""Task-level kernels for the Jaccard join: shingling, MinHash signatures and per-tile comparison.

A tile is a group of rows with the same ``tile`` key. The join bounds the size of each tile.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forgepulse.llm.arrays import (
    counts_to_offsets,
    combine_hashes,
    from_list_array,
    mix_bits,
    owners,
    to_list_array,
)
from forgepulse.llm.joins import BloomFilter
from forgepulse.llm.text import (
    Columns,
    TextBlock,
    map_batches,
    iter_text_blocks,
    window_hashes,
)

SIGNATURE_PLACES, PLACE_BYTES = 128, 4

# Target number of cells in the temporary matrices used to compare a tile's rows.
MATRIX_CELLS = 1 << 21


def shingle_sets(width: int, block: TextBlock) -> Columns:
    """Return each text's distinct ``shingles`` as sorted 64-bit hashes, with the set's ``size`` and ``digest``."""
    words = block.words()
    word_hashes = block.hashes(words)
    shingle_hashes = window_hashes(word_hashes, range(width))
    sets = []
    for start, stop in pairwise(words.bounds.tolist()):
        if start == stop:
            sets.append(word_hashes[:0])
        elif stop - start < width:
            sets.append(combine_hashes(*word_hashes[start:stop, None]))
        else:
            sorted_hashes = np.sort(shingle_hashes[start : stop - width + 1])
            sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
    sizes = [len(shingles) for shingles in sets]
    return {
        "size": sizes,
        "digest": [
            hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets
        ],
        "shingles": to_list_array(
            np.concatenate(sets).view(np.int64), counts_to_offsets(sizes)
        ),
    }


def compute_shingles(texts: DataFrame, id_filter: BloomFilter, width: int) -> DataFrame:
    """Return ``id``, ``size``, ``digest`` and ``shingles`` for texts whose id passes the Bloom filter."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            matched = batch.take(id_filter.passing(batch["id"].to_numpy()))
            offset = 0
            for block in iter_text_blocks(matched["text"]):
                yield {
                    "id": matched["id"][offset : offset + len(block)],
                    **shingle_sets(width, block),
                }
                offset += len(block)

    return map_batches(
        texts,
        "id long, size long, digest binary, shingles array<long>",
        shingle_batches,
    )


def signatures(width: int, block: TextBlock) -> Columns:
    """Return each text's shingle set and its MinHash ``signature``.

    The signature stores the first byte of every MinHash value, then the second, up to the fourth, so
    truncating it gives a lower-precision signature. The first bytes alone form the set's sketch.
    """
    shingle_columns = shingle_sets(width, block)
    shingles, offsets = from_list_array(shingle_columns["shingles"])
    shingles = shingles.to_numpy().view(np.uint64)
    non_empty = np.flatnonzero(np.diff(offsets))
    min_hashes = np.zeros((len(block), SIGNATURE_PLACES), np.uint64)
    for position, multiplier in enumerate(mix_bits(np.arange(SIGNATURE_PLACES)) | 1):
        min_hashes[non_empty, position] = np.minimum.reduceat(
            shingles * multiplier, offsets[non_empty]
        )
    as_bytes = (
        mix_bits(min_hashes)
        .astype("<u4")
        .view(np.uint8)
        .reshape(len(block), SIGNATURE_PLACES, PLACE_BYTES)
    )
    return {**shingle_columns, "signature": [row.T.tobytes() for row in as_bytes]}


def _map_tiles(
    df: DataFrame, schema: str, func: Callable[[pa.RecordBatch, list[slice]], Columns]
) -> DataFrame:
    """Apply ``func`` to batches of complete tiles, each sorted by ``id``.

    Tiles are batched because most are too small to be worth processing individually.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending = []
        for batch in batches:
            (batch,) = (
                pa.Table.from_batches([*pending, batch]).combine_chunks().to_batches()
            )
            tile_starts = [
                0,
                *(np.flatnonzero(np.diff(batch["tile"].to_numpy())) + 1).tolist(),
            ]
            pending = [batch[tile_starts[-1] :]]
            yield func(
                batch[: tile_starts[-1]],
                [slice(*bounds) for bounds in pairwise(tile_starts)],
            )
        for batch in pending:
            yield func(batch, [slice(0, len(batch))])

    return map_batches(
        df.repartition("tile").sortWithinPartitions("tile", "id"),
        schema,
        process_partition,
    )


def _intersection_sizes(
    values: np.ndarray, offsets: np.ndarray, rows: slice
) -> np.ndarray:
    """Return pairwise intersection sizes for ``rows`` of a ragged array of sets. The diagonal is not valid."""
    offsets = offsets[rows.start : rows.stop + 1]
    values = values[offsets[0] : offsets[-1]]
    n_sets = len(offsets) - 1
    order = np.argsort(values)
    is_new = np.ones(len(values) + 1, bool)
    is_new[1:-1] = np.diff(values[order]) != 0
    is_shared = ~(is_new[:-1] & is_new[1:])
    row_idx = owners(offsets)[order[is_shared]]
    col_idx = np.cumsum(is_new[:-1][is_shared]) - 1

    counts = np.zeros((n_sets, n_sets))
    n_cols = col_idx[-1] + 1 if len(col_idx) else 0
    chunk_size = max(MATRIX_CELLS // n_sets, 1)
    for start in range(0, n_cols, chunk_size):
        entries = slice(*np.searchsorted(col_idx, [start, start + chunk_size]))
        incidence = np.zeros((n_sets, min(chunk_size, n_cols - start)), np.float32)
        incidence[row_idx[entries], col_idx[entries] - start] = 1
        counts += incidence @ incidence.T
    return counts


def _count_sketch_matches(sketches: np.ndarray) -> np.ndarray:
    """Count the matching positions for each pair of sketches."""
    chunk_size = max(MATRIX_CELLS // len(sketches) ** 2, 1)
    by_position = np.ascontiguousarray(sketches.T)
    chunks = (
        by_position[start : start + chunk_size]
        for start in range(0, SIGNATURE_PLACES, chunk_size)
    )
    return sum(
        (chunk[:, :, None] == chunk[:, None]).view(np.uint8).sum(0, np.uint8)
        for chunk in chunks
    )


def _to_byte_matrix(values: list[bytes], width: int) -> np.ndarray:
    return np.frombuffer(b"".join(values), np.uint8).reshape(len(values), width)


def screen_tiles(members: DataFrame, min_agreement: int) -> DataFrame:
    """Return ``tile``, ``id``, ``copies`` and ``candidates`` for tile members in at least one candidate pair.

    Two members form a candidate pair if their ``side`` values sum to 0, their sketches match in at
    least ``min_agreement`` positions and their ``earlier_leaves`` are disjoint. ``candidates`` is a
    bitmap over the tile's retained members, ordered by id.
    """

    def screen_batch(batch: pa.RecordBatch, tiles: list[slice]) -> Columns:
        sketches = _to_byte_matrix(batch["sketch"].to_pylist(), SIGNATURE_PLACES)
        side = batch["side"].to_numpy()
        leaves, offsets = from_list_array(batch["earlier_leaves"])
        leaves = leaves.to_numpy()
        keep_mask = np.zeros(len(batch), bool)
        bitmaps = []
        for rows in tiles:
            pairs = (_count_sketch_matches(sketches[rows]) >= min_agreement) & (
                side[rows, None] == -side[rows]
            )
            np.fill_diagonal(pairs, False)
            if (
                pairs.any()
                and (
                    pairs := pairs & (_intersection_sizes(leaves, offsets, rows) == 0)
                ).any()
            ):
                keep_mask[rows] = has_pair = pairs.any(1)
                bitmaps += [
                    bits.tobytes()
                    for bits in np.packbits(pairs[has_pair][:, has_pair], axis=1)
                ]
        passthrough = {
            name: batch[name].filter(keep_mask) for name in ("tile", "id", "copies")
        }
        return {**passthrough, "candidates": bitmaps}

    return _map_tiles(
        members, "tile long, id long, copies long, candidates binary", screen_batch
    )


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the smallest index in its connected component."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while (
        (min_labels := np.where(adjacency, labels, labels[:, None]).min(1)) < labels
    ).any():
        np.minimum.at(labels, labels.copy(), min_labels)
        labels = labels[min_labels]
    return labels


def verify_tiles(members: DataFrame, threshold: float) -> DataFrame:
    """Verify candidate pairs by the exact Jaccard similarity of their ``shingles``, dropping unlinked members.

    For each ``id``, ``leader`` is the smallest id in its connected component within the tile, and
    ``partners`` is the sum of ``copies`` over the members directly linked to it.
    """

    def verify_batch(batch: pa.RecordBatch, tiles: list[slice]) -> Columns:
        ids = batch["id"].to_numpy()
        copies = batch["copies"].to_numpy()
        shingles, offsets = from_list_array(batch["shingles"])
        shingles = shingles.to_numpy()
        sizes = np.diff(offsets)
        bitmaps = batch["candidates"].to_pylist()
        leaders = np.zeros_like(ids)
        partners = np.zeros_like(ids)
        for rows in tiles:
            intersection = _intersection_sizes(shingles, offsets, rows)
            packed = _to_byte_matrix(bitmaps[rows], len(bitmaps[rows.start]))
            candidates = np.unpackbits(packed, axis=1, count=len(intersection)).view(
                bool
            )
            adjacency = candidates & (
                intersection / (sizes[rows, None] + sizes[rows] - intersection)
                >= threshold
            )
            leaders[rows], partners[rows] = (
                ids[rows][_label_components(adjacency)],
                adjacency @ copies[rows],
            )
        has_links = partners > 0
        return {
            "id": ids[has_links],
            "leader": leaders[has_links],
            "partners": partners[has_links],
        }

    return _map_tiles(members, "id long, leader long, partners long", verify_batch)
