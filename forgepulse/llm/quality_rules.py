"""Heuristic quality rules, applied as a short-circuit cascade.

A text is kept if no rule rejects it. Rule order affects the cost but not which texts are kept: each
rule only evaluates texts that passed the earlier rules. Rules are therefore profiled on a sample and
run in descending order of rejections per second.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from forgepulse.llm.arrays import combine_hashes, mix_bits, owners, reduce_lists
from forgepulse.llm.text import (
    LOWER,
    NEWLINE,
    UPPER,
    Columns,
    TextBlock,
    summarize_texts,
    window_hashes,
    with_text_columns,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
SAMPLE_DOCUMENTS = 2_000


def _count_word_chars(block: TextBlock) -> np.ndarray:
    words = block.words()
    return reduce_lists(words.end - words.start, words.bounds)


def _count_symbols(block: TextBlock) -> np.ndarray:
    is_symbol = np.logical_or.reduce(
        [block.points == ord(symbol) for symbol in SYMBOLS]
    )
    return reduce_lists(is_symbol, block.bounds)


def _line_keys(block: TextBlock) -> np.ndarray:
    """Return a key per non-blank line: the text index in the high 32 bits and the content code in the low 32."""
    lines = block.runs(block.points != NEWLINE)
    word_starts = block.words().start
    has_word = np.searchsorted(word_starts, lines.end) > np.searchsorted(
        word_starts, lines.start
    )
    return (owners(lines.bounds) << 32 | block.codes(lines))[has_word]


def _count_duplicate_lines(block: TextBlock) -> np.ndarray:
    keys = np.sort(_line_keys(block))
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(block))


def _count_repeated_ngram_words(block: TextBlock) -> np.ndarray:
    words = block.words()
    ngram_starts = np.flatnonzero(words.room() >= REPEAT_WINDOW)
    ngram_hashes = window_hashes(mix_bits(block.codes(words)), range(REPEAT_WINDOW))
    keys = combine_hashes(ngram_hashes, owners(words.bounds))[ngram_starts]
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    is_repeated = np.zeros(len(words), bool)
    is_repeated[ngram_starts[counts[inverse] > 1, None] + np.arange(REPEAT_WINDOW)] = (
        True
    )
    return reduce_lists(is_repeated, words.bounds)


def _count_consecutive_repeats(block: TextBlock) -> np.ndarray:
    words = block.words()
    return reduce_lists(
        (np.diff(block.codes(words), prepend=-1) == 0) & words.follows(), words.bounds
    )


def _count_words_with_letters(block: TextBlock) -> np.ndarray:
    words = block.words()
    letter_counts = reduce_lists(
        block.classes() >= LOWER, np.append(words.start, len(block.points))
    )
    return reduce_lists(letter_counts > 0, words.bounds)


# Per-text metrics available to rules. Words are split on ASCII whitespace, and lengths are in code points.
TEXT_METRICS: dict[str, Callable[[TextBlock], np.ndarray]] = {
    "n_words": lambda block: np.diff(block.words().bounds),
    "word_chars": _count_word_chars,
    "n_symbols": _count_symbols,
    "n_capitals": lambda block: reduce_lists(block.classes() == UPPER, block.bounds),
    "n_letter_words": _count_words_with_letters,
    # Non-blank lines, and those that duplicate an earlier line.
    "n_lines": lambda block: np.bincount(_line_keys(block) >> 32, minlength=len(block)),
    "n_dup_lines": _count_duplicate_lines,
    # Words that repeat the previous word, and words in any 8-gram that occurs more than once in the text.
    "n_echo_words": _count_consecutive_repeats,
    "n_repeat_words": _count_repeated_ngram_words,
}


class LazyTextMetrics(dict):
    """``TEXT_METRICS`` values for a batch of texts, keyed by name and computed on first access."""

    def __init__(self, texts: Sequence[str], precomputed: Columns):
        super().__init__(precomputed)
        self.texts, self._block = texts, None

    def __missing__(self, name: str) -> np.ndarray:
        self._block = self._block or TextBlock(self.texts)
        return self.setdefault(name, TEXT_METRICS[name](self._block))

    def only(self, mask: np.ndarray) -> LazyTextMetrics:
        """Return the metrics for the texts selected by ``mask``, reusing cached values."""
        cached = {name: values[mask] for name, values in self.items()}
        return LazyTextMetrics(list(compress(self.texts, mask)), cached)


@dataclass(frozen=True)
class QualityRule:
    """A named rejection predicate that evaluates each text independently."""

    name: str
    rejects: Callable[[LazyTextMetrics], np.ndarray]


PROSE_RULES = (
    QualityRule("too_short", lambda metrics: metrics["n_words"] < 20),
    QualityRule(
        "repeated_passages",
        lambda metrics: 100 * metrics["n_repeat_words"] > 30 * metrics["n_words"],
    ),
    QualityRule(
        "repeated_lines",
        lambda metrics: 2 * metrics["n_dup_lines"] > metrics["n_lines"],
    ),
    QualityRule(
        "stuttering", lambda metrics: 4 * metrics["n_echo_words"] > metrics["n_words"]
    ),
    QualityRule(
        "symbols", lambda metrics: 10 * metrics["n_symbols"] > metrics["n_words"]
    ),
    QualityRule(
        "short_words", lambda metrics: metrics["word_chars"] < 2 * metrics["n_words"]
    ),
    QualityRule(
        "long_words", lambda metrics: metrics["word_chars"] > 15 * metrics["n_words"]
    ),
    QualityRule(
        "few_letters",
        lambda metrics: 10 * metrics["n_letter_words"] < 6 * metrics["n_words"],
    ),
    QualityRule(
        "shouting",
        lambda metrics: 10 * metrics["n_capitals"] > 4 * metrics["word_chars"],
    ),
)


def profile_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    report: Sequence[str] = (),
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> DataFrame:
    """Profile each rule separately on a random sample, returning ``documents``, ``rejected`` and CPU ``seconds``.

    Metrics in ``report`` are always computed for every text, so they are excluded from the rule timings.
    """

    def time_rules(blocks: Iterator[TextBlock]) -> Iterator[Columns]:
        for block in blocks:
            precomputed = {name: TEXT_METRICS[name](block) for name in report}
            for rule in rules:
                start_time = time.thread_time()
                n_rejected = int(
                    np.count_nonzero(
                        rule.rejects(LazyTextMetrics(block.texts, precomputed))
                    )
                )
                cpu_seconds = time.thread_time() - start_time
                yield dict(
                    rule=[rule.name],
                    documents=[len(block)],
                    rejected=[n_rejected],
                    seconds=[cpu_seconds],
                )

    sample_df = docs.select("text").sample(
        min(1.0, sample_documents / max(docs.count(), 1)), seed=0
    )
    return (
        summarize_texts(
            sample_df,
            "rule string, documents long, rejected long, seconds double",
            time_rules,
        )
        .groupBy("rule")
        .agg(
            *(F.sum(name).alias(name) for name in ("documents", "rejected", "seconds"))
        )
    )


def order_rules(rules: Sequence[QualityRule], profile: DataFrame) -> list[QualityRule]:
    """Sort rules by cost per rejection. Counts are smoothed by 0.5 so rules with no rejections sort by cost."""
    cost = dict(
        profile.select("rule", col("seconds") / (col("rejected") + 0.5)).collect()
    )
    return sorted(rules, key=lambda rule: cost.get(rule.name, 0.0))


def run_cascade(
    docs: DataFrame, rules: Sequence[QualityRule], report: Sequence[str] = ()
) -> DataFrame:
    """Apply ``rules`` in the given order. See ``apply_quality_rules`` for the output columns."""

    def evaluate_block(block: TextBlock) -> Columns:
        report_metrics = {name: TEXT_METRICS[name](block) for name in report}
        remaining = LazyTextMetrics(block.texts, report_metrics)
        rows = np.arange(len(block))
        rejected_by = np.full(len(block), None)
        for rule in rules:
            if len(rows) and (rejected := np.asarray(rule.rejects(remaining))).any():
                rejected_by[rows[rejected]] = rule.name
                remaining = remaining.only(~rejected)
                rows = rows[~rejected]
        return {
            **report_metrics,
            "rejected_by": rejected_by,
            "kept": np.equal(rejected_by, None),
        }

    columns = [
        *(f"{name} long" for name in report),
        "rejected_by string",
        "kept boolean",
    ]
    return with_text_columns(docs, ", ".join(columns), evaluate_block)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    report: Sequence[str] = (),
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and the metrics named in ``report`` to every row, without a shuffle.

    ``rejected_by`` is the first rule that rejected the text. It depends on the profiled rule order;
    ``kept`` does not. Null text is treated as empty, with all metrics 0. Texts are never truncated.
    Duplicate rows get the same result, empty input gives empty output, and existing columns with
    the same names are replaced.
    """
    if unknown := set(report) - set(TEXT_METRICS):
        raise ValueError(f"Unknown measures: {sorted(unknown)}.")
    ordered_rules = order_rules(
        rules, profile_rules(docs, rules, report, sample_documents)
    )
    return run_cascade(docs, ordered_rules, report)
