"""Parsing and screening of archive lines. The damaged lines are made up for the tests."""

import json
import random
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from forgepulse.functions.documents import is_json_object
from forgepulse.operators import flatten
from tests.building import (
    EDGE_CASE_PAYLOADS,
    at,
    day,
    exact_value,
    line,
    create_lines_df,
    records,
    collect_sorted_tuples,
)

FILE = "2024-01-06-09.json.gz"
LOADED_AT = at("2024-01-07T12:00")


def validate_texts(spark, *texts):
    return records(
        flatten.validate_lines(
            create_lines_df(spark, {FILE: texts}), LOADED_AT
        ).orderBy("line_id")
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            line(),
            {
                "repo_owner": "acme",
                "event_date": day("2024-01-06"),
                "loaded_at": LOADED_AT,
                "public": True,
            },
        ),
        (line(12), {"event_id": "12"}),
        (line(10**25), {"event_id": str(10**25)}),
        (
            line(None, actor=None, repo={}),
            {"event_id": "", "actor_login": "", "repo_name": ""},
        ),
        (line(without=["payload", "public"]), {"payload": "{}", "public": False}),
        (line(payload=None, public=None), {"payload": "{}", "public": False}),
        (line(payload='{"a": 1}'), {"payload": json.dumps('{"a": 1}')}),
        (line(repo={"name": "noslash"}), {"repo_name": "noslash", "repo_owner": ""}),
        (line(without=["type"], Type="x"), {"event_type": ""}),
        (line(actor="ada"), {"actor_login": "", "repo_name": "acme/app"}),
        (
            line(actor=[{"login": "ada"}], repo=""),
            {"actor_login": "", "repo_name": "", "event_id": "1"},
        ),
        (line()[:-1] + ', "id": "2"}', {"event_id": "2"}),
        (
            line(when="2024-01-06T23:30:00-08:00"),
            {"event_date": day("2024-01-06"), "created_at": at("2024-01-07T07:30")},
        ),
    ],
)
def test_parses_valid_lines(spark, text, expected):
    (row,) = validate_texts(spark, text)
    assert row["reason"] is None
    assert {name: row[name] for name in expected} == expected


def test_rejected_lines_keep_raw_text_and_first_failure_reason(spark):
    reasons = {
        "": "malformed",
        "[1]": "malformed",
        line()[:-1]: "malformed",
        line() + line(): "malformed",
        "{}": "bad_timestamp",
        line(when="2024-02-30T09:00:00Z"): "bad_timestamp",
        line(when="2024-01-06T09:00:60Z"): "bad_timestamp",
        line(when="2024-01-06T09:00:00"): "bad_timestamp",
        line(when="2024-01-06T09:00:00+0100"): "bad_timestamp",
        line(when=1704531600): "bad_timestamp",
        line(when="0000-01-01T00:00:00Z"): "bad_timestamp",
        line(when="2024-01-05T23:00:00-10:00"): "off_date",
    }
    assert {
        row["line_text"]: row["reason"] for row in validate_texts(spark, *reasons)
    } == reasons


def python_reads_an_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text, parse_constant=reject_constant), dict)
    except ValueError:
        return False


def generate_mutations(text):
    """Return every truncation, single-character deletion and JSON token insertion of the text."""
    mutations = {text[:end] for end in range(len(text) + 1)}
    for position in range(len(text) + 1):
        mutations.add(text[:position] + text[position + 1 :])
        mutations |= {
            text[:position] + token + text[position:]
            for token in [*"{}[],:\"'\\0 \t", "NaN", ",{}"]
        }
    return sorted(mutations)


def test_is_json_object_matches_strict_parser_on_mutated_input(spark):
    texts = generate_mutations(
        '{"a": [1, -2.5e3, null], "b": {"c": "x\\n\\u00e9"}, "d": true}'
    )
    lines_df = create_lines_df(spark, {FILE: texts})
    actual = dict(
        collect_sorted_tuples(lines_df, "line_text", is_json_object(col("line_text")))
    )
    assert actual == {text: python_reads_an_object(text) for text in texts}


@pytest.mark.parametrize(
    "sound",
    [
        '{"id": 1, "actor": {"login": "a\\n"}, "payload": {"b": [1, {}]}, "created_at": "c"}',
        '{"actor": "a", "repo": [{"name": "b"}], "payload": [1, true], "public": {}, "created_at": "c"}',
    ],
)
def test_invalid_json_in_parsed_fields_marks_line_malformed(spark, sound):
    rng, texts = random.Random(4), generate_mutations(sound)
    texts += [
        mutation
        for text in rng.sample(texts, 100)
        for mutation in rng.sample(generate_mutations(text), 10)
    ]
    parsed_df = flatten.parse_events(create_lines_df(spark, {FILE: texts}))
    for row in records(parsed_df):
        assert (row["event"] is not None) == python_reads_an_object(
            row["line_text"]
        ), row
        if row["event"] and isinstance(
            expected := json.loads(row["line_text"]).get("created_at"), str
        ):
            assert row["event"]["created_at"] == expected


JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=4), children, max_size=3),
    max_leaves=8,
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(values=st.lists(JSON_VALUES, min_size=10, max_size=20))
def test_payload_preserves_json_value(spark, values):
    payloads = [{"value": value} for value in values]
    rows = validate_texts(spark, *[line(payload=payload) for payload in payloads])
    assert [json.loads(row["payload"]) for row in rows] == payloads


def test_payload_preserves_numbers_beyond_double_precision(spark):
    rows = validate_texts(
        spark,
        *[
            f'{line(without=["payload"])[:-1]}, "payload": {text}}}'
            for text in EDGE_CASE_PAYLOADS
        ],
    )
    assert [exact_value(row["payload"]) for row in rows] == list(
        map(exact_value, EDGE_CASE_PAYLOADS)
    )


def test_malformed_lines_do_not_count_toward_per_file_cap(spark):
    other_file = "2024-01-06-10.json.gz"
    lines_df = create_lines_df(
        spark,
        {FILE: ["{bad", line(1), "", "{}", line(3)], other_file: [line(4), "{bad"]},
    )
    assert collect_sorted_tuples(flatten.cap_per_file(lines_df, 2)) == [
        (3, FILE, 1),
        (9, FILE, 2),
        (15, other_file, 1),
    ]


def test_rejects_naive_load_timestamp(spark):
    with pytest.raises(ValueError, match="time zone"):
        flatten.validate_lines(create_lines_df(spark, {}), datetime(2024, 1, 7))
