import random
import re
from itertools import accumulate

import pytest

from forgepulse.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tests.building import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    prose,
    with_conflicting_columns,
    words,
)

BENCHMARK_ITEM = prose(30, "item")


def benchmark(spark, rows):
    return create_df(spark, rows, "item_id long, text string")


def overlaps_by_brute_force(text, item):
    doc_tokens, item_tokens = (
        re.findall(r"[^\W_]+", body.lower()) for body in (text, item)
    )
    for offset in range(-len(item_tokens), len(doc_tokens)):
        match_positions = [
            i
            for i, token in enumerate(item_tokens)
            if offset + i >= 0 and doc_tokens[offset + i :][:1] == [token]
        ]
        if any(
            last - first < 16
            for first, last in zip(match_positions, match_positions[12:])
        ):
            return True
    return False


def test_overlaps_match_brute_force_alignment(spark):
    rng = random.Random(5)
    items = [prose(15 + 5 * n, f"item {n}") for n in range(6)]
    texts = []
    for seed in range(300):
        passage = rng.choice(items).split()[rng.randrange(6) :]
        noisy_passage = [
            word if rng.random() > seed % 5 / 10 else "replaced" for word in passage
        ]
        texts.append(
            " ".join(
                words(rng.randrange(8), seed)
                + noisy_passage
                + words(rng.randrange(8), -seed)
            )
        )
    expected = {
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if overlaps_by_brute_force(text, item)
    }
    overlaps_df = find_overlaps(
        documents(spark, texts), benchmark(spark, enumerate(items))
    )
    assert 100 < len(expected) < 250
    assert set(collect_sorted_tuples(overlaps_df, "doc_id", "item_id")) == expected


def test_finds_overlap_ignoring_case_and_punctuation(spark):
    passage = BENCHMARK_ITEM.upper().split()[4:22]
    passage[5] = passage[11] = "other"
    prefix = f"😀 {prose(60_000, 1)}. "
    leaked_text = ",\n".join(passage)
    overlaps_df = find_overlaps(
        documents(spark, [f"{prefix}{leaked_text}! Done."]),
        benchmark(spark, [(7, BENCHMARK_ITEM)]),
    )
    assert collect_sorted_tuples(overlaps_df) == [
        (0, 7, len(prefix), len(prefix + leaked_text), 16, 2, 30)
    ]


def test_finds_all_items_in_document_containing_entire_benchmark(spark):
    items = [prose(31, f"item {n}") for n in range(3_000)]
    offsets = accumulate((len(item) + 1 for item in items), initial=0)
    overlaps_df = find_overlaps(
        documents(spark, ["\n".join(items)]), benchmark(spark, enumerate(items))
    )
    assert collect_sorted_tuples(overlaps_df) == [
        (0, n, start, start + len(item), 31, 0, 31)
        for (n, item), start in zip(enumerate(items), offsets)
    ]


def test_merges_matching_segments_even_if_item_extends_past_document(spark):
    item_tokens = words(2_000, "long item")
    prefix = f"{prose(700, 1)} "
    excerpt = " ".join(
        [*item_tokens[600:1_000], *["replaced"] * 600, *item_tokens[1_600:1_900]]
    )
    overlaps_df = find_overlaps(
        documents(spark, [excerpt, prefix + excerpt]),
        benchmark(spark, [(1, " ".join(item_tokens))]),
    )
    assert collect_sorted_tuples(overlaps_df) == [
        (n, 1, start, start + len(excerpt), 700, 600, 2_000)
        for n, start in enumerate((0, len(prefix)))
    ]


def test_short_items_require_full_match_and_items_below_min_length_are_skipped(spark):
    short_item = words(8, "short")
    too_short_item = words(6, "tiny")
    texts = [
        " ".join(["so", *short_item]),
        " ".join([*short_item[:-1], "other"]),
        " ".join(too_short_item),
    ]
    benchmark_df = benchmark(
        spark, [(1, " ".join(short_item)), (2, " ".join(too_short_item))]
    )
    assert collect_sorted_tuples(
        find_overlaps(documents(spark, texts), benchmark_df), "doc_id", "item_id"
    ) == [(0, 1)]


def test_item_with_few_long_words_requires_full_match_and_skipped_count_is_logged(
    spark, caplog
):
    item = "Define pneumonoultramicroscopicsilicovolcanoconiosis briefly"
    docs_df = documents(
        spark, [f"So: {item.upper()}!", item.replace("briefly", "now"), "yes or no"]
    )
    overlaps_df = find_overlaps(
        docs_df, benchmark(spark, [(1, item), (2, "yes or no"), (3, None)])
    )
    assert collect_sorted_tuples(overlaps_df) == [(0, 1, 4, 4 + len(item), 3, 0, 3)]
    assert "too short to search for: 2" in caplog.text


def test_finds_overlaps_in_unsegmented_cjk_text(spark):
    chinese = "世界上海拔最高的山峰位于哪两个国家之间"
    japanese = "日本で一番長い川は何ですか"
    texts = [
        f"老师问{chinese}呢",
        f"では{japanese}と聞いた",
        chinese.replace("峰", "脉"),
        "世界上的国家很多",
    ]
    overlaps_df = find_overlaps(
        documents(spark, texts), benchmark(spark, [(1, chinese), (2, japanese)])
    )
    assert collect_sorted_tuples(
        overlaps_df, "doc_id", "item_id", "start", "substitutions"
    ) == [(0, 1, 3, 0), (1, 2, 2, 0), (2, 1, 0, 1)]


def test_overlaps_do_not_cross_document_boundaries(spark):
    fragments = [
        " ".join(BENCHMARK_ITEM.split()[:10]),
        " ".join(BENCHMARK_ITEM.split()[10:20]),
    ]
    assert find_overlaps(
        documents(spark, fragments).coalesce(1), benchmark(spark, [(1, BENCHMARK_ITEM)])
    ).isEmpty()


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="No mask fits"):
        OverlapRule(masks=("111111",))


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, BENCHMARK_ITEM),
        (50, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
        (51, "fine"),
        (51, "fine"),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, rows, "doc_id long, text string")
    )
    benchmark_df = benchmark(
        spark,
        [
            (1, BENCHMARK_ITEM),
            (1, BENCHMARK_ITEM),
            (None, BENCHMARK_ITEM),
            (2, None),
            (3, ""),
        ],
    )
    flagged_df = flag_contaminated(docs_df, with_conflicting_columns(benchmark_df))
    assert flagged_df.count() == len(rows)
    assert collect_sorted_tuples(flagged_df.filter("contaminated")) == [
        (None, True, 2, 30),
        (50, True, 2, 30),
        (50, True, 2, 30),
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == [
        row for row in rows if row[1] != BENCHMARK_ITEM
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        drop_contaminated(
            documents(spark, [BENCHMARK_ITEM]), benchmark(spark, [])
        ).count()
        == 1
    )
    assert flag_contaminated(
        documents(spark, []), benchmark(spark, [(1, BENCHMARK_ITEM)])
    ).isEmpty()
