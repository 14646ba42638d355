import random

import pytest

from forgepulse.llm import queries
from forgepulse.llm.quality_rules import (
    PROSE_RULES,
    QualityRule,
    apply_quality_rules,
    order_rules,
    profile_rules,
    run_cascade,
)
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    collect_in_order,
    prose,
    with_conflicting_columns,
    words,
)

# Deliberately corrupted texts, keyed by the rule each one violates.
LOW_QUALITY_TEXTS = {
    "too_short": prose(19, 1),
    "repeated_passages": f"{prose(30, 1)} {prose(10, 1)} {prose(20, 2)}",
    "repeated_lines": "\n".join(
        line for n in range(12) for line in (prose(3, n), "go back", "see more")
    ),
    "stuttering": " ".join(word for word in words(20, 1) for _ in range(2)),
    "symbols": "# ".join(words(30, 1)),
    "short_words": " ".join("abcdefghijklmnopqrstuvwxyz"),
    "long_words": " ".join(word * 5 for word in words(30, 1)),
    "few_letters": " ".join(map(str, range(100, 130))),
    "shouting": prose(30, 1).upper(),
}


@pytest.mark.parametrize("source", ["sf0.01", "odd rows"])
def test_text_metrics_match_reference_sql(spark, snapshots, tmp_path, source):
    folder, rng = snapshots / source, random.Random(3)
    if source == "odd rows":
        repetitive_texts = [
            " ".join(rng.choices(["a", "A", "a\n"], [6, 1, 2], k=n)) for n in range(60)
        ]
        texts = [
            *EDGE_CASE_TEXTS,
            *LOW_QUALITY_TEXTS.values(),
            *repetitive_texts,
            *repetitive_texts,
            prose(90_000, 1),
        ]
        documents(spark, texts).coalesce(1).write.parquet(
            f"{(folder := tmp_path)}/documents.parquet"
        )
    result_df = queries.evaluate_quality_rules(spark, str(folder))
    assert_same_rows(
        result_df.drop("kept").toArrow(), run_sql(queries.TEXT_MEASURES_SQL, folder)
    )
    assert result_df.filter("base_failed AND kept").isEmpty()


@pytest.mark.parametrize(
    "rules", [PROSE_RULES, PROSE_RULES[::-1]], ids=["forwards", "backwards"]
)
def test_each_rule_rejects_only_its_target_text_regardless_of_order(spark, rules):
    result_df = run_cascade(
        documents(spark, [*LOW_QUALITY_TEXTS.values(), prose(20, 1), prose(500, 2)]),
        rules,
    )
    assert collect_in_order(result_df, "rejected_by") == [
        *LOW_QUALITY_TEXTS,
        None,
        None,
    ]
    assert collect_in_order(result_df, "kept") == [False] * len(LOW_QUALITY_TEXTS) + [
        True,
        True,
    ]


def test_cascade_short_circuits_after_first_rejection(spark):
    raises_on_empty_rule = QualityRule(
        "picky", lambda block: [1 / len(text) > 1 for text in block.texts]
    )
    result_df = run_cascade(
        documents(spark, ["", prose(20, 1), None]).coalesce(1),
        [PROSE_RULES[0], raises_on_empty_rule],
    )
    assert collect_in_order(result_df, "kept") == [False, True, False]


def test_rules_are_ordered_by_rejections_per_cost(spark):
    rule_stats = [
        ("slow", 90, 9.0),
        ("idle", 0, 0.5),
        ("cheap", 10, 0.1),
        ("idle and slow", 0, 2.0),
    ]
    profile_df = create_df(
        spark, rule_stats, "rule string, rejected long, seconds double"
    )
    ordered_rules = order_rules(
        [QualityRule(name, len) for name, *_ in rule_stats], profile_df
    )
    assert [rule.name for rule in ordered_rules] == [
        "cheap",
        "slow",
        "idle",
        "idle and slow",
    ]


def test_profiling_evaluates_every_rule_on_full_sample(spark):
    profile_rows = profile_rules(
        documents(spark, [*LOW_QUALITY_TEXTS.values(), prose(50, 1)])
    ).collect()
    assert {(row.rule, row.documents, row.rejected) for row in profile_rows} == {
        (name, 10, 1) for name in LOW_QUALITY_TEXTS
    }


def test_handles_conflicting_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(documents(spark, [prose(30, 1), None]))
    result_df = apply_quality_rules(docs_df, report=["n_words"])
    assert (
        collect_in_order(result_df, "kept"),
        collect_in_order(result_df, "score"),
    ) == ([True, False], ["theirs"] * 2)
    assert apply_quality_rules(docs_df.limit(0)).isEmpty()
