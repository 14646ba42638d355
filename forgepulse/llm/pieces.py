"""SentencePiece encoding (batched Viterbi search) and decoding in NumPy.

Texts are split into words at boundaries that no piece can span. Distinct words of equal length are
processed as a batch, one character per step: hashes of the substrings ending at that position are looked
up in the sorted piece keys, and a vectorised argmax selects the best last piece as the backpointer.

For a unigram model, the search maximises the sum of scores. A BPE model's scores only rank its merges,
so summing them yields IDs that differ from those the model was trained with. However, a sequence of
pieces is the BPE encoding if and only if every adjacent pair, encoded in isolation, yields the same two
pieces (Berglund and van der Merwe, 2023). For BPE the search therefore scores transitions: 0 for such a
compatible pair and negative infinity otherwise. The only path with a finite score is the exact encoding.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from forgepulse.llm.arrays import (
    GOLDEN,
    RangeHasher,
    SortedKeyIndex,
    counts_to_offsets,
    concat_ranges,
)
from forgepulse.llm.text import TextBlock

SPACE_MARK = "▁"
NO_PIECE = -1

# SentencePiece scores an out-of-vocabulary character as the minimum score minus this penalty.
UNKNOWN_PENALTY = 10.0

PAIR_CACHE_BITS = 20
WORDS_PER_SEARCH = 4_096
REMEMBERED_STEPS = 256


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a unique hash key for each pair of piece IDs, with well-distributed high bits."""
    return ((left.astype(np.int64) << 32) + right + (2 << 32)).view(np.uint64) * GOLDEN


def _bigram_slots(code_points: np.ndarray) -> np.ndarray:
    """Hash each character bigram to a 20-bit slot. Rare bigrams may collide."""
    return (code_points[:-1] & 1023) << 10 | code_points[1:] & 1023


class MergeOrder:
    """Checks which pieces can be adjacent in a valid BPE encoding.

    Stores the merge history from encoding each piece's own text: the score of each merge, and the first
    and last symbols before it is applied. Two pieces are compatible if, when both histories are replayed
    in score order, the merge across their boundary never has the highest priority.
    """

    def __init__(self, ids: dict[str, int], scores: np.ndarray):
        score_by_piece = dict(
            zip(ids, scores[list(ids.values())].tolist(), strict=True)
        )
        self._history = np.zeros(len(scores) + 1, np.int64)
        self.is_reachable = np.zeros(len(scores), bool)
        states = np.full((1 + sum(map(len, ids)), 3), (-np.inf, NO_PIECE, NO_PIECE))
        state_idx = 1
        for piece, piece_id in ids.items():
            symbols, self._history[piece_id] = list(piece), state_idx
            while True:
                pair_scores = [
                    score_by_piece.get(left + right, -np.inf)
                    for left, right in pairwise(symbols)
                ]
                best_score = max(pair_scores, default=-np.inf)
                states[state_idx] = (
                    best_score,
                    ids.get(symbols[0], NO_PIECE),
                    ids.get(symbols[-1], NO_PIECE),
                )
                state_idx += 1
                if best_score == -np.inf:
                    break
                merge_idx = pair_scores.index(best_score)
                symbols[merge_idx : merge_idx + 2] = [
                    symbols[merge_idx] + symbols[merge_idx + 1]
                ]
            self.is_reachable[piece_id] = len(symbols) == 1
        self._next_score, (self._first, self._last) = np.float32(
            states[:, 0]
        ), states.T[1:].astype(np.int32, "C")

        splits = ((piece[:i], piece[i:]) for piece in ids for i in range(1, len(piece)))
        merges = (
            (ids[a], ids[b], score_by_piece[a + b])
            for a, b in splits
            if a in ids and b in ids
        )
        left, right, merge_scores = np.fromiter(merges, (float, 3)).T
        self._merges = SortedKeyIndex(_pair_keys(left, right.astype(np.int64)))
        self._merge_score = np.append(merge_scores, -np.inf).astype(np.float32)
        self._cache: tuple[np.ndarray, np.ndarray] | None = None

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left = self._history.take(left)
        right = self._history.take(right)
        while len(pending):
            left_score = self._next_score.take(left)
            right_score = self._next_score.take(right)
            boundary_keys = _pair_keys(self._last.take(left), self._first.take(right))
            cross_score = self._merge_score.take(self._merges.find(boundary_keys))
            # Break score ties in favour of the leftmost merge.
            merged = (cross_score > left_score) & (cross_score >= right_score)
            advance_left = left_score >= right_score
            is_compatible[pending[merged]] = False
            active = np.flatnonzero(
                ~merged & (np.maximum(left_score, right_score) > -np.inf)
            )
            pending = pending[active]
            left = (left + advance_left)[active]
            right = (right + ~advance_left)[active]
        return is_compatible

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of pieces encodes to itself, using a fixed-size per-task cache."""
        if self._cache is None:
            self._cache = np.zeros(1 << PAIR_CACHE_BITS, np.uint64), np.zeros(
                1 << PAIR_CACHE_BITS, bool
            )
        cached_keys, cached_results = self._cache
        keys = _pair_keys(left, right)
        slots = (keys >> 64 - PAIR_CACHE_BITS).view(np.int64)
        results = cached_results.take(slots)
        misses = np.flatnonzero(cached_keys.take(slots) != keys)
        if len(misses):
            results[misses] = self._replay(left[misses], right[misses])
            cached_keys[slots[misses]], cached_results[slots[misses]] = (
                keys[misses],
                results[misses],
            )
        return results


class PieceModel:
    """A SentencePiece model with byte fallback. Normalisation only escapes spaces and adds a leading one.

    ``decoded_bytes`` holds the bytes that each ID decodes to, ``ids`` maps normal pieces to their IDs, and
    ``byte_ids`` holds the IDs of the 256 byte tokens.
    """

    def __init__(
        self,
        ids: dict[str, int],
        scores: Sequence[float],
        decoded_bytes: Sequence[bytes],
        byte_ids: Sequence[int],
        is_bpe: bool,
    ):
        scores = np.asarray(scores, float)
        self._merge_order = MergeOrder(ids, scores) if is_bpe else None
        self._scores = np.append(scores, scores.min() - UNKNOWN_PENALTY)
        self._byte_ids = np.asarray(byte_ids, np.int32)
        self._surfaces = pa.array(decoded_bytes, pa.large_binary())
        self._has_space = np.zeros(len(decoded_bytes), bool)
        self._has_space[
            [piece_id for piece, piece_id in ids.items() if piece[0] == SPACE_MARK]
        ] = True

        usable_vocab = {
            piece: i
            for piece, i in ids.items()
            if not is_bpe or self._merge_order.is_reachable[i]
        }
        vocab_block = TextBlock(list(usable_vocab))
        hashes = RangeHasher(vocab_block.points)(
            vocab_block.bounds[:-1], vocab_block.bounds[1:] - 1
        )
        self._keys = SortedKeyIndex(hashes, np.array(list(usable_vocab.values())))
        self._longest = max(map(len, usable_vocab))
        self._may_join = np.zeros(1 << 20, bool)
        bigram_starts = concat_ranges(
            vocab_block.bounds[:-1], np.diff(vocab_block.bounds) - 2
        )
        self._may_join[_bigram_slots(vocab_block.points)[bigram_starts]] = True

    def _best_transitions(
        self, prev_pieces: np.ndarray, pieces: np.ndarray
    ) -> np.ndarray:
        """Return, for each word, the row of the only piece that is BPE-compatible with its predecessor.

        This is usually the longest candidate, so the others are checked only when it is incompatible. If
        none is compatible, fall back to the single character.
        """
        is_candidate = pieces != NO_PIECE
        is_candidate[-1] = True
        best_rows = is_candidate.argmax(0)
        word_idx = np.flatnonzero(best_rows < len(pieces) - 1)
        flat_idx = best_rows[word_idx] * len(best_rows) + word_idx
        word_idx = word_idx[
            ~self._merge_order.stay_apart(
                prev_pieces.take(flat_idx), pieces.take(flat_idx)
            )
        ]
        if len(word_idx):
            is_candidate[best_rows[word_idx], word_idx] = False
            fallback_mask = is_candidate[:, word_idx]
            rows, cols = fallback_mask[:-1].nonzero()
            flat_idx = rows * len(best_rows) + word_idx[cols]
            fallback_mask[rows, cols] = self._merge_order.stay_apart(
                prev_pieces.take(flat_idx), pieces.take(flat_idx)
            )
            best_rows[word_idx] = fallback_mask.argmax(0)
        return best_rows

    def _candidates(
        self, hasher: RangeHasher, positions: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the candidate pieces ending at each step, indexed by length (longest first) and word.

        Smaller batches of words look up more steps at a time.
        """
        steps_per_lookup = WORDS_PER_SEARCH // positions.shape[1]
        for first_step in range(1, len(positions), steps_per_lookup):
            ends = np.arange(
                first_step, min(first_step + steps_per_lookup, len(positions))
            )[:, None]
            starts = np.maximum(
                ends - np.arange(min(self._longest, ends.max()), 0, -1), 0
            )
            for end, pieces in enumerate(
                self._keys.find(hasher(positions[starts], positions[ends])), first_step
            ):
                yield pieces[-end:]

    def _search(
        self, hasher: RangeHasher, starts: np.ndarray, length: int, out: np.ndarray
    ) -> None:
        """Segment equal-length words, writing each piece ID plus 2 to ``out`` at the piece's start offset."""
        word_idx = np.arange(len(starts))
        positions = starts + np.arange(length + 1)[:, None]
        best_scores = np.zeros(positions.shape)
        step_cache = {}
        last_piece = np.full(positions.shape, NO_PIECE, np.int32)
        last_size = np.zeros(positions.shape, np.int32)
        for end, pieces in enumerate(self._candidates(hasher, positions), 1):
            min_start = end - len(pieces)
            if self._merge_order:
                # Memoise steps for very long words: they are mostly runs of one character, so the same steps recur.
                key = (
                    last_piece[min_start:end].tobytes() + pieces.tobytes()
                    if length > REMEMBERED_STEPS
                    else end
                )
                if key not in step_cache:
                    step_cache = (
                        step_cache if len(step_cache) < REMEMBERED_STEPS else {}
                    )
                    step_cache[key] = self._best_transitions(
                        last_piece[min_start:end], pieces
                    )
                best_rows = step_cache[key]
            else:
                path_scores = best_scores[min_start:end] + self._scores.take(pieces)
                path_scores[:-1][pieces[:-1] == NO_PIECE] = -np.inf
                best_scores[end], best_rows = path_scores.max(0), path_scores.argmax(0)
            last_piece[end], last_size[end] = (
                pieces[best_rows, word_idx],
                end - min_start - best_rows,
            )

        piece_ends = np.full(len(starts), length)
        while len(word_idx):
            piece_starts = piece_ends - last_size[piece_ends, word_idx]
            out[starts[word_idx] + piece_starts] = last_piece[piece_ends, word_idx] + 2
            word_idx = word_idx[piece_starts > 0]
            piece_ends = piece_starts[piece_starts > 0]

    def _encode_words(
        self, code_points: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated words into a ragged array of token IDs."""
        hasher = RangeHasher(code_points)
        offsets = counts_to_offsets(lengths)
        shifted_ids = np.zeros(len(code_points), np.int32)
        for length in np.unique(lengths).tolist():
            starts = offsets[:-1][lengths == length]
            for batch_start in range(0, len(starts), WORDS_PER_SEARCH):
                self._search(
                    hasher,
                    starts[batch_start : batch_start + WORDS_PER_SEARCH],
                    length,
                    shifted_ids,
                )

        is_unknown = shifted_ids == NO_PIECE + 2
        counts = (shifted_ids > 0).astype(np.int64)
        counts[is_unknown] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], code_points[is_unknown], "right"
        )
        fallback_bytes = code_points[is_unknown].tobytes().decode("utf-32-le").encode()
        ids = np.repeat(shifted_ids - 2, counts)
        ids[ids == NO_PIECE] = self._byte_ids[np.frombuffer(fallback_bytes, np.uint8)]
        return ids, counts_to_offsets(counts)[offsets]

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a ragged array of token IDs."""
        block = TextBlock(
            [text and f" {text}".replace(" ", SPACE_MARK) for text in texts]
        )
        code_points = block.points
        is_boundary = np.append(True, ~self._may_join.take(_bigram_slots(code_points)))
        is_boundary[block.bounds[:-1]] = is_boundary[block.bounds[1:] - 1] = True
        boundaries = np.flatnonzero(is_boundary)
        is_word = np.ones(len(boundaries), bool)
        is_word[np.searchsorted(boundaries, block.bounds[1:] - 1)] = False
        words = block.spans(boundaries[is_word], boundaries[np.roll(is_word, 1)])

        codes = block.codes(words)
        unique_idx = np.zeros(codes.max(initial=-1) + 1, np.int64)
        unique_idx[codes] = np.arange(len(codes))
        lengths = (words.end - words.start)[unique_idx]
        ids, offsets = self._encode_words(
            code_points[concat_ranges(words.start[unique_idx], lengths)], lengths
        )
        counts = np.diff(offsets)[codes]
        return (
            ids[concat_ranges(offsets[codes], counts)],
            counts_to_offsets(counts)[words.bounds],
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode a ragged array of token IDs into texts. Invalid UTF-8 is replaced with U+FFFD."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._surfaces):
            raise ValueError("An id lies outside the vocabulary.")
        _, byte_offsets, data = self._surfaces.take(ids).buffers()
        byte_offsets, data = (
            np.frombuffer(byte_offsets, np.int64, len(ids) + 1),
            data.to_pybytes(),
        )
        # Strip the leading space added during encoding from the first non-empty piece.
        first_piece_idx = (
            np.searchsorted(byte_offsets, byte_offsets[offsets[:-1]], "right") - 1
        )
        has_prefix = np.append(self._has_space[ids], False)[first_piece_idx]
        spans = zip(
            (byte_offsets[offsets[:-1]] + has_prefix).tolist(),
            byte_offsets[offsets[1:]].tolist(),
            strict=True,
        )
        return [data[start:end].decode(errors="replace") for start, end in spans]
