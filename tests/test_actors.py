import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forgepulse import schemas
from forgepulse.operators import actors
from forgepulse.operators.actors import ActorRules, ActorRule
from forgepulse.session import create_small_df
from tests.building import records
from tests.messy_snapshot import LOGINS, RULES


def classify_logins(spark, rules, logins):
    logins_df = create_small_df(
        spark, [{"actor_login": login} for login in logins], "actor_login string"
    )
    rows = records(rules.explain(logins_df))
    assert len(rows) == len(logins)
    return {
        row["actor_login"]: (row["rule_id"], row["actor_type"], row["is_ai_agent"])
        for row in rows
    }


def first_match(rules, login):
    matchers = {"exact": str.__eq__, "prefix": str.startswith, "suffix": str.endswith}
    for rule in sorted(rules):
        if (
            login is not None
            and rule.match_kind in matchers
            and matchers[rule.match_kind](login, rule.match_text)
        ):
            return rule.rule_id, rule.actor_type, rule.is_ai
    return None, "Human", False


def create_rules_df(spark, rules):
    return create_small_df(spark, [rule._asdict() for rule in rules], schemas.RULES)


def test_default_rules_classify_known_accounts(spark):
    expected = {
        login: (actor_type, is_ai)
        for actor_type, is_ai, match_kind, match_texts in actors.KNOWN_ACCOUNTS
        for login in match_texts
        if match_kind == "exact"
    }
    assert (len(expected), sum(is_ai for _, is_ai in expected.values())) == (34, 15)
    actual = classify_logins(spark, actors.get_default_rules(), expected)
    assert {
        login: classification[1:] for login, classification in actual.items()
    } == expected


def test_default_rules_do_not_flag_similar_logins_as_ai(spark):
    expected = {
        "dependabot[bot]": "Dependabot",
        "dependabotfan": "Dependabot",
        "pyup[bot]": "Other Bot",
        "Cursor[bot]": "Other Bot",
        "copilot": "Human",
        "robot": "Human",
        "": "Human",
        None: "Human",
    }
    actual = classify_logins(spark, actors.get_default_rules(), expected)
    assert {
        login: classification[1] for login, classification in actual.items()
    } == expected
    assert not any(is_ai for *_, is_ai in actual.values())


TEXTS = st.text("ab%[é'\\", max_size=3)
RULE_BODIES = st.tuples(
    st.sampled_from([*actors.MATCH_KINDS, "like"]),
    TEXTS,
    st.sampled_from(["A", "B", "Human"]),
    st.booleans(),
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    bodies=st.lists(RULE_BODIES, max_size=8),
    logins=st.sets(TEXTS, min_size=15, max_size=30),
)
def test_compiled_rules_match_sequential_evaluation(spark, bodies, logins):
    rules = [ActorRule(-index, *body) for index, body in enumerate(bodies)]
    assert classify_logins(spark, ActorRules(rules), logins) == {
        login: first_match(rules, login) for login in logins
    }


@pytest.mark.parametrize("extra_rules", [0, 1_500])
def test_classifies_without_join_regardless_of_rule_count(spark, capsys, extra_rules):
    match_kinds = actors.MATCH_KINDS
    filler_rules = [
        ActorRule(1000 + n, match_kinds[n % 3], f"user{n // 2}", f"Bot {n // 3}", False)
        for n in range(extra_rules)
    ]
    rules = [
        *RULES,
        *filler_rules,
        ActorRule(4000, "exact", "${env:HOME}", "It's", True),
        ActorRule(5000, "suffix", "", "Any", False),
    ]
    loaded_rules = actors.load_rules(create_rules_df(spark, rules))
    logins = [*LOGINS, "${env:HOME}", None]
    assert classify_logins(spark, loaded_rules, logins) == {
        login: first_match(rules, login) for login in logins
    }
    loaded_rules.classify(
        spark.range(1).selectExpr("string(id) AS actor_login")
    ).explain()
    assert "Join" not in capsys.readouterr().out
