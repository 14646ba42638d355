import random
from itertools import combinations

import pytest

from forgepulse.llm import similarity
from forgepulse.llm.shingles import screen_tiles
from forgepulse.llm.similarity import JoinSettings, drop_near_duplicates, jaccard_join
from tests.building import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    prose,
    with_conflicting_columns,
    words,
)


def join_by_brute_force(texts):
    def get_shingles(text):
        tokens = (text or "").lower().split()
        return {
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
        }

    shingle_sets = list(map(get_shingles, texts))
    link_counts = [0] * len(texts)
    class_ids = list(range(len(texts)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if left and 5 * len(left & right) >= 4 * len(left | right):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            min_id, max_id = sorted((class_ids[a], class_ids[b]))
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    return list(zip(range(len(texts)), class_ids, link_counts, strict=True))


def apply_random_edits(tokens, num_edits, rng):
    edited = list(tokens)
    for index in rng.sample(range(len(tokens)), num_edits):
        edited[index] = f"new{rng.randrange(10**6)}"
    return edited


def test_jaccard_join_matches_brute_force(spark, monkeypatch):
    """Cover a near-duplicate cluster spanning many tiles and a chain whose ends are only linked transitively."""
    rng = random.Random(1)
    cluster_tokens = words(150, "crowd")
    passage = prose(70, "passage")
    texts = [
        " ".join(apply_random_edits(cluster_tokens, rng.randrange(5), rng))
        for _ in range(150)
    ]
    texts += [f"{passage} {prose(30, n)}" for n in range(60)]
    texts += [
        " ".join(words(400, "chain")[start : start + 100]) for start in range(0, 300, 8)
    ]
    for seed in range(60):
        base_tokens = words(rng.randint(20, 120), seed)
        texts += [
            " ".join(apply_random_edits(base_tokens, rng.randrange(3), rng))
            for _ in range(rng.randint(1, 3))
        ]
    rng.shuffle(texts)
    monkeypatch.setattr(similarity, "BLOCK_SETS", 16)
    result_df = jaccard_join(
        documents(spark, texts), JoinSettings(leaf_sets=8, max_depth=3)
    )
    assert collect_sorted_tuples(result_df.drop("n_rows")) == join_by_brute_force(texts)


def test_near_duplicate_cluster_is_compared_once_across_runs(spark, monkeypatch):
    def spy_screen_tiles(members, min_agreement):
        tile_sizes.extend(
            row_count for _, row_count in members.groupBy("tile").count().collect()
        )
        return screen_tiles(members, min_agreement)

    tile_sizes, shared_text = [], prose(200, "crowd")
    monkeypatch.setattr(similarity, "screen_tiles", spy_screen_tiles)
    result_df = jaccard_join(
        documents(spark, [f"{shared_text} page{n}" for n in range(2_000)])
    )
    assert set(collect_sorted_tuples(result_df, "class_id", "n_links")) == {(0, 1_999)}
    assert sum(tile_sizes) == 2_000 * 5 and max(tile_sizes) < 1_000


def test_links_pairs_at_threshold_but_not_below(spark):
    texts = [
        prose(length, seed)
        for seed in range(400)
        for length in (104, 84 if seed < 300 else 83)
    ]
    assert collect_sorted_tuples(
        jaccard_join(documents(spark, texts)), "doc_id", "n_links"
    ) == [(doc_id, int(doc_id < 600)) for doc_id in range(800)]


def test_higher_recall_or_max_depth_requires_more_runs():
    low_recall = JoinSettings(recall=0.9)
    default = JoinSettings()
    deep = JoinSettings(max_depth=12)
    assert low_recall.runs < default.runs < deep.runs
    assert (
        default.recall_after(default.runs - 1)
        < default.recall
        <= default.recall_after(default.runs)
    )


def test_jaccard_join_handles_edge_cases_and_long_shared_prefixes(spark):
    prefix = prose(40_000, 1)
    texts = [
        *EDGE_CASE_TEXTS[:5],
        *EDGE_CASE_TEXTS[:5],
        "ONE\n",
        "one two",
        prefix,
        f"{prefix} {prose(20_000, 2)}",
    ]
    texts.append(f"{prefix} end")
    assert collect_sorted_tuples(
        jaccard_join(documents(spark, texts)).drop("n_rows")
    ) == join_by_brute_force(texts)


def test_deduplication_keeps_one_row_per_class_and_preserves_schema(spark):
    text_a, text_b = prose(50, 1), prose(50, 2)
    rows = [
        (-5, text_a),
        (3, text_a),
        (3, text_a),
        (4, text_b),
        (4, text_b),
        (None, text_a),
        (6, None),
        (7, None),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, [*rows, (8, "a"), (8, "b")], "doc_id long, text string")
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == [
        (None, text_a),
        (-5, text_a),
        (4, text_b),
        (6, None),
        (7, None),
        (8, "b"),
    ]


def test_drops_duplicate_that_shares_doc_id_with_unique_text(spark):
    duplicate_text = f"z {prose(30, 1)}"
    unique_text = f"a {prose(60, 2)}"
    docs_df = create_df(
        spark,
        [(1, duplicate_text), (2, duplicate_text), (2, unique_text), (2, None)],
        "doc_id long, text string",
    )
    assert collect_sorted_tuples(drop_near_duplicates(docs_df)) == [
        (1, duplicate_text),
        (2, unique_text),
    ]


@pytest.mark.parametrize("texts", [[], ["alone"]])
def test_deduplication_handles_empty_and_single_row_input(spark, texts):
    assert drop_near_duplicates(documents(spark, texts)).count() == len(texts)
