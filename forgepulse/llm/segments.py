"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) for entity recognition.

A labelling splits the tokens into segments: single non-entity tokens, which score 0, and entities of
up to ``MAX_TOKENS`` tokens, scored by summing their feature weights for the entity kind. Features
describe the whole segment, such as its shape, digit count and checksum. Dynamic programming handles
boundaries and kinds jointly: Viterbi decoding for inference and forward-backward for training.

Every segment within a line is a candidate. Inference prunes only those whose score upper bound
excludes them from the best labelling, so the result is the same as with exhaustive scoring.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from forgepulse.llm.arrays import (
    GOLDEN,
    RangeHasher,
    SortedKeyIndex,
    counts_to_offsets,
    combine_hashes,
    mix_bits,
    owners,
    concat_ranges,
)
from forgepulse.llm.text import DIGIT, LOWER, NEWLINE, OTHER, UPPER, Spans, TextBlock
from forgepulse.llm.training import Adagrad

MAX_TOKENS = 16

START_FEATURES = 14
END_FEATURES = 5
SPAN_FEATURES = 7

STARTS_PER_CHUNK = 4_096
ROUNDING_MARGIN = 1e-9

EPOCHS = 2
EXAMPLES_PER_STEP = 32
MIN_FEATURE_COUNT = 3
WEIGHT_DECAY = 0.003


class Entity(NamedTuple):
    """A labelled text span with code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def _tokens(block: TextBlock, classes: np.ndarray) -> Spans:
    """Split a block into tokens: alphanumeric runs and individual symbols."""
    is_alnum = classes >= DIGIT
    is_symbol = classes == OTHER
    is_start = is_alnum & ~np.roll(is_alnum, 1) | is_symbol
    is_end = is_alnum & ~np.roll(is_alnum, -1) | is_symbol
    return block.spans(np.flatnonzero(is_start), np.flatnonzero(is_end) + 1)


def _hash_features(
    features: Sequence[Sequence[np.ndarray]], feature_offset: int
) -> np.ndarray:
    """Hash each feature's parts into one row. The multiplication mixes the high bits, which lookups use."""
    seeds = mix_bits(feature_offset + np.arange(len(features)))
    hashes = np.repeat(seeds[:, None], len(features[0][0]), axis=1)
    for row, parts in zip(hashes, features, strict=True):
        for part in parts:
            row ^= part.astype(np.uint64, copy=False)
            row *= np.uint64(GOLDEN)
    return hashes


class Lattice:
    """Candidate segments for a batch of texts, as token ranges that do not overlap ``fixed_entities``."""

    def __init__(
        self, texts: Sequence[str], fixed_entities: Sequence[Iterable[Entity]] = ()
    ):
        self.block = block = TextBlock(texts)
        classes = block.classes()
        self.tokens = tokens = _tokens(block, classes)
        self.text_of = owners(tokens.bounds)
        hasher = block.hasher()
        self._words = mix_bits(hasher(tokens.start, tokens.end))
        self._openings = hasher(tokens.start, np.minimum(tokens.start + 4, tokens.end))
        line_offsets = np.append(
            0, np.searchsorted(tokens.start, np.flatnonzero(block.points == NEWLINE))
        )
        self._column = np.arange(len(tokens)) - np.repeat(
            line_offsets[:-1], np.diff(line_offsets)
        )
        self._room = Spans(tokens.start, tokens.end, line_offsets).room()
        self._describe_tokens(classes)
        self._sum_digits()

        def find_next_fixed(fixed_tokens: np.ndarray) -> np.ndarray:
            return np.append(fixed_tokens, len(tokens))[
                np.searchsorted(fixed_tokens, np.arange(len(tokens)))
            ]

        first, stop = self.locate(fixed_entities)
        distance_to_fixed = find_next_fixed(
            np.unique(concat_ranges(first, stop - first))
        ) - np.arange(len(tokens))
        self.longest = np.minimum(distance_to_fixed, self._room).clip(max=MAX_TOKENS)
        self.starts = np.flatnonzero(self.longest)

    def _describe_tokens(self, classes: np.ndarray) -> None:
        """Compute token shapes at three granularities. Symbols are their own shape; range hashes include spacing."""
        start, end = self.tokens.start, self.tokens.end
        prefix_sums = [
            counts_to_offsets(classes == char_class)
            for char_class in (DIGIT, LOWER, UPPER)
        ]
        digits, lower, upper = (
            prefix_sum[end] > prefix_sum[start] for prefix_sum in prefix_sums
        )
        inner_capital = prefix_sums[2][end] > prefix_sums[2][start + 1]
        symbol = np.where(classes[start] == OTHER, self.block.points[start], 0)
        size = np.where(
            lower | upper,
            np.searchsorted([2, 5, 15, 27], end - start),
            np.minimum(end - start, 20),
        )
        coarse = combine_hashes(symbol, digits, lower | upper, upper & ~digits)
        fine = combine_hashes(
            coarse,
            np.where(digits, size, end - start > 15),
            np.where(digits, lower, inner_capital),
        )
        self._shapes = (combine_hashes(symbol), coarse, fine)
        self._spaced = start != np.append(-1, end[:-1])
        self._hashers = [
            RangeHasher(combine_hashes(shape, self._spaced)) for shape in self._shapes
        ]

    def _sum_digits(self) -> None:
        """Precompute prefix sums that give any segment's Luhn checksum, for either parity of its end."""
        is_digit = (self.block.points >= ord("0")) & (self.block.points <= ord("9"))
        digits = self.block.points[is_digit] - ord("0")
        doubled = 2 * digits - 9 * (digits > 4)
        is_even = np.arange(len(digits)) % 2 == 0
        self._digits_before = counts_to_offsets(is_digit)
        self._luhn = np.stack(
            [
                counts_to_offsets(np.where(is_even == even, doubled, digits))
                for even in (True, False)
            ]
        )

    def locate(
        self, entities: Sequence[Iterable[Entity]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``[first, stop)`` range of tokens overlapping each entity of each text."""
        offsets = self.block.bounds.tolist()
        ranges = [
            (offset + span.start, offset + span.end)
            for offset, spans in zip(offsets, entities)
            for span in spans
        ]
        start, end = np.array(ranges, np.int64).reshape(-1, 2).T
        return np.searchsorted(self.tokens.end, start, "right"), np.searchsorted(
            self.tokens.start, end
        )

    def candidates(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``[first, stop)`` token range of every candidate that begins at one of ``starts``."""
        return np.repeat(starts, self.longest[starts]), concat_ranges(
            starts + 1, self.longest[starts]
        )

    def _nearby(
        self, values: np.ndarray, token_idx: np.ndarray, offset: int
    ) -> np.ndarray:
        """Return the value ``offset`` tokens from each token, or 0 if that position is outside the line."""
        in_line = (
            self._column.take(token_idx) >= -offset
            if offset < 0
            else self._room.take(token_idx) > offset
        )
        return values.take(token_idx + offset, mode="clip") * in_line

    def start_features(self, first: np.ndarray) -> np.ndarray:
        """Return the feature hashes shared by all segments starting at a token, indexed by (feature, token)."""
        context = {
            offset: self._nearby(self._words, first, offset)
            for offset in (-3, -2, -1, 1, 2, 3)
        }
        shape = self._shapes[2][first]
        features = (
            [self._openings[first]],
            [self._words[first], shape],
            [shape],
            [self._nearby(self._shapes[1], first, -1) * ~self._spaced[first]],
            *([context[offset]] for offset in (-3, -2, -1, 1, 2)),
            [context[-1], context[-2]],
            [context[-2], context[-3]],
            [context[-1], shape],
            [context[1], context[3]],
            [np.zeros_like(first)],
        )
        return _hash_features(features, 0)

    def end_features(self, last: np.ndarray) -> np.ndarray:
        """Return the feature hashes shared by all segments ending at a token, indexed by (feature, token)."""
        next_shape, second_next_shape = (
            self._nearby(self._shapes[1], last, offset) for offset in (1, 2)
        )
        attached_shape = next_shape * ~self._nearby(self._spaced, last, 1)
        features = (
            [self._words[last]],
            [self._nearby(self._words, last, -1)],
            [self._shapes[2][last]],
            [
                attached_shape,
                second_next_shape
                * ~self._nearby(self._spaced, last, 2)
                * (attached_shape != 0),
            ],
            [self._shapes[1][last], next_shape],
        )
        return _hash_features(features, START_FEATURES)

    def leads(self, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Return each segment's shape prefix: a hash of the shapes of its first two tokens, or of its only one."""
        second = np.minimum(first + 1, len(self.tokens) - 1)
        coarse = self._shapes[1]
        return np.where(
            stop > first + 1,
            combine_hashes(coarse[first], coarse[second], self._spaced[second]),
            coarse[first],
        )

    def span_features(self, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Return whole-span feature hashes, each crossed with the shape prefix, indexed by (feature, segment)."""
        start = self.tokens.start[first]
        end = self.tokens.end[stop - 1]
        prefix = self.leads(first, stop)
        digit_start = self._digits_before[start]
        digit_end = self._digits_before[end]
        passes_luhn = (
            self._luhn[digit_end % 2, digit_end]
            - self._luhn[digit_end % 2, digit_start]
        ) % 10 == 0
        checksum = (digit_end - digit_start >= 13) * (1 + passes_luhn)
        symbol_pattern, coarse, fine = (
            combine_hashes(shape[first], hasher(first + 1, stop))
            for shape, hasher in zip(self._shapes, self._hashers)
        )
        features = (
            [symbol_pattern],
            [coarse],
            [fine],
            [fine, checksum],
            [np.minimum(digit_end - digit_start, 24), checksum],
            [np.minimum((end - start) // 4, 16)],
            [self._openings[first], np.minimum(end - start, 64)],
        )
        return _hash_features(
            [[prefix, *parts] for parts in features], START_FEATURES + END_FEATURES
        )

    def features(self, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Return the start, end and span feature hashes, indexed by (feature, segment)."""
        return np.vstack(
            [
                self.start_features(first),
                self.end_features(stop - 1),
                self.span_features(first, stop),
            ]
        )


def viterbi_decode(
    first: Sequence[int], stop: Sequence[int], scores: Sequence[float]
) -> list[int]:
    """Return the indices of the segments in the best labelling. Input must be sorted by ascending ``stop``."""
    predecessors = [bisect_right(stop, start) for start in first]
    best_scores = [0.0]
    for predecessor, score in zip(predecessors, scores, strict=True):
        best_scores.append(max(best_scores[-1], best_scores[predecessor] + score))
    path, i = [], len(predecessors)
    while i:
        if best_scores[i] > best_scores[i - 1]:
            path.append(i - 1)
            i = predecessors[i - 1]
        else:
            i -= 1
    return path[::-1]


def segment_marginals(
    text_idx: np.ndarray, first: np.ndarray, stop: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Compute marginals per segment and kind by forward-backward. Token indices are relative to each text."""
    n_texts, n_tokens = text_idx.max() + 1, stop.max()
    segment_scores = np.logaddexp.reduce(scores, axis=1)

    def run_forward_pass(ends: np.ndarray) -> np.ndarray:
        edge_scores = np.full((n_tokens + 1, MAX_TOKENS, n_texts), -np.inf)
        edge_scores[ends, MAX_TOKENS - (stop - first), text_idx] = segment_scores
        edge_scores[:, -1] = np.logaddexp(edge_scores[:, -1], 0)
        log_sums = np.zeros((MAX_TOKENS + n_tokens + 1, n_texts))
        for end in range(1, n_tokens + 1):
            log_sums[MAX_TOKENS + end] = np.logaddexp.reduce(
                log_sums[end : end + MAX_TOKENS] + edge_scores[end]
            )
        return log_sums[MAX_TOKENS:]

    alpha = run_forward_pass(stop)
    beta = run_forward_pass(n_tokens - first)
    return np.exp(
        scores
        + (
            alpha[first, text_idx]
            + beta[n_tokens - stop, text_idx]
            - alpha[-1, text_idx]
        )[:, None]
    )


@dataclass(frozen=True)
class SegmentTagger:
    """Semi-Markov CRF tagger with one weight per known feature and entity kind.

    The last rows of ``weights`` are fallbacks for unknown values, one per feature.
    ``span_rows`` holds the shape prefix index, feature index and weight row of each known span feature.
    """

    kinds: tuple[str, ...]
    features: SortedKeyIndex
    weights: np.ndarray
    leads: SortedKeyIndex
    span_rows: np.ndarray

    def rows(self, hashes: np.ndarray, feature_offset: int = 0) -> np.ndarray:
        """Map hashes indexed by (feature, segment) to their rows in ``weights``."""
        rows = self.features.find(hashes)
        return np.where(
            rows < 0,
            len(self.features) + feature_offset + np.arange(len(rows))[:, None],
            rows,
        )

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Sum each segment's rows in ``weights`` into scores indexed by (segment, kind)."""
        total = self.weights.take(rows[0], axis=0)
        for feature_rows in rows[1:]:
            total += self.weights.take(feature_rows, axis=0)
        return total

    def _ceilings(self) -> np.ndarray:
        """Return span score upper bounds by (shape prefix, kind). The last row is for unknown prefixes."""
        prefix, feature, row = self.span_rows
        max_weights = np.tile(
            self.weights[-SPAN_FEATURES:], (len(self.leads) + 1, 1, 1)
        )
        np.maximum.at(max_weights, (prefix, feature), self.weights[row])
        return max_weights.sum(1)

    def _contenders(
        self, lattice: Lattice
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield ``(first, stop, scores)`` per chunk, pruning candidates that cannot score above 0."""
        upper_bounds = self._ceilings() + ROUNDING_MARGIN
        for offset in range(0, len(lattice.tokens), STARTS_PER_CHUNK):
            chunk_tokens = np.arange(
                offset, min(offset + STARTS_PER_CHUNK + MAX_TOKENS, len(lattice.tokens))
            )
            starts = chunk_tokens[:STARTS_PER_CHUNK]
            start_scores = self.scores(self.rows(lattice.start_features(starts)))
            end_scores = self.scores(
                self.rows(lattice.end_features(chunk_tokens), START_FEATURES)
            )
            # End scores that single-token and multi-token segments must exceed to avoid being pruned.
            single_cutoff, multi_cutoff = (
                -start_scores
                - upper_bounds[self.leads.find(lattice.leads(starts, starts + size))]
                for size in (1, 2)
            )
            max_end_scores = end_scores.copy()
            for level in range((MAX_TOKENS - 1).bit_length()):
                step = 1 << level
                max_end_scores[:-step] = np.maximum(
                    max_end_scores[:-step], max_end_scores[step:]
                )
            start_idx, kind = np.divmod(
                np.flatnonzero(max_end_scores[: len(starts)] > multi_cutoff),
                len(self.kinds),
            )
            counts = (lattice.longest[starts[start_idx]] - 1).clip(0)
            last = concat_ranges(start_idx + 1, counts)
            start_idx = start_idx.repeat(counts)
            kind = kind.repeat(counts)
            candidate_mask = np.zeros((len(starts), MAX_TOKENS), bool)
            above_cutoff = end_scores[last, kind] > multi_cutoff[start_idx, kind]
            candidate_mask[
                start_idx[above_cutoff], (last - start_idx)[above_cutoff]
            ] = True
            single_idx = np.flatnonzero(
                end_scores[: len(starts)] > single_cutoff
            ) // len(self.kinds)
            candidate_mask[single_idx, 0] = lattice.longest[starts[single_idx]] > 0

            start_idx, last_offset = np.divmod(
                np.flatnonzero(candidate_mask), MAX_TOKENS
            )
            first = offset + start_idx
            stop = offset + start_idx + last_offset + 1
            span_scores = self.scores(
                self.rows(
                    lattice.span_features(first, stop), START_FEATURES + END_FEATURES
                )
            )
            yield first, stop, start_scores[start_idx] + end_scores[
                start_idx + last_offset
            ] + span_scores

    def tag(
        self, texts: Sequence[str], fixed_entities: Sequence[Iterable[Entity]] = ()
    ) -> list[list[Entity]]:
        """Return the entities in each text's best labelling, excluding its ``fixed_entities``."""
        lattice = Lattice(texts, fixed_entities)
        candidates = []
        for first, stop, scores in self._contenders(lattice):
            # Non-entity tokens score 0, so only segments with a positive score can improve a labelling.
            is_positive = scores.max(1) > 0
            columns = (stop, first, scores.max(1), scores.argmax(1))
            candidates += zip(
                *(column[is_positive].tolist() for column in columns), strict=True
            )

        entities: list[list[Entity]] = [[] for _ in texts]
        if candidates:
            stop, first, score, kind = zip(*sorted(candidates), strict=True)
            start, end = lattice.block.offsets(lattice.tokens)
            for i in viterbi_decode(first, stop, score):
                entity = Entity(
                    self.kinds[kind[i]], int(start[first[i]]), int(end[stop[i] - 1])
                )
                entities[lattice.text_of[first[i]]].append(entity)
        return entities


def _iter_minibatches(
    texts: Sequence[str], entities: Sequence[Sequence[Entity]], kinds: Sequence[str]
) -> Iterator[tuple[Lattice, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each minibatch's lattice and its candidates' first token, stop token and label (-1 for non-entities)."""
    for i in range(0, len(texts), EXAMPLES_PER_STEP):
        lattice, batch_entities = (
            Lattice(texts[i : i + EXAMPLES_PER_STEP]),
            entities[i : i + EXAMPLES_PER_STEP],
        )
        if len(lattice.starts):
            first, stop = lattice.candidates(lattice.starts)
            labels = np.array(
                [
                    kinds.index(entity.kind)
                    for text_entities in batch_entities
                    for entity in text_entities
                ]
            )
            yield lattice, first, stop, SortedKeyIndex(
                combine_hashes(*lattice.locate(batch_entities)), labels
            ).find(combine_hashes(first, stop))


def train_tagger(
    texts: Sequence[str], entities: Sequence[Sequence[Entity]]
) -> SegmentTagger:
    """Train a tagger by maximising conditional likelihood. Texts should be short and already shuffled.

    Entities that span multiple lines or exceed ``MAX_TOKENS`` tokens are not candidates and are ignored.
    """
    kinds = tuple(
        sorted({entity.kind for text_entities in entities for entity in text_entities})
    )
    feature_counts = Counter()
    if not kinds:
        raise ValueError("There is no entity to learn from.")
    span_hashes = []
    for lattice, first, stop, labels in _iter_minibatches(texts, entities, kinds):
        first = first[labels >= 0]
        stop = stop[labels >= 0]
        feature_counts.update(lattice.features(first, stop).ravel().tolist())
        span_hashes.append(
            np.vstack([lattice.leads(first, stop), lattice.span_features(first, stop)])
        )
    features = SortedKeyIndex(
        np.array(
            [
                key
                for key, count in feature_counts.items()
                if count >= MIN_FEATURE_COUNT
            ],
            np.uint64,
        )
    )
    span_hashes = np.hstack(span_hashes)
    prefixes = SortedKeyIndex(np.unique(span_hashes[0]))
    rows = features.find(span_hashes[1:])
    feature, entity = np.nonzero(rows >= 0)
    span_rows = np.unique(
        [prefixes.find(span_hashes[0])[entity], feature, rows[feature, entity]], axis=1
    )
    weights = np.zeros(
        (len(features) + START_FEATURES + END_FEATURES + SPAN_FEATURES, len(kinds))
    )
    tagger = SegmentTagger(kinds, features, weights, prefixes, span_rows)

    optimiser = Adagrad(tagger.weights, rate=0.7, damping=0.3)
    for _ in range(EPOCHS):
        for lattice, first, stop, labels in _iter_minibatches(texts, entities, kinds):
            rows = tagger.rows(lattice.features(first, stop))
            text_idx = lattice.text_of[first]
            offsets = lattice.tokens.bounds[text_idx]
            error = segment_marginals(
                text_idx, first - offsets, stop - offsets, tagger.scores(rows)
            )
            error -= labels[:, None] == np.arange(len(kinds))
            gradient, (segment, kind) = np.zeros_like(tagger.weights), np.nonzero(
                abs(error) > 1e-5
            )
            np.add.at(gradient, (rows[:, segment], kind), error[segment, kind])
            optimiser.step(gradient + WEIGHT_DECAY * tagger.weights)
    return tagger
