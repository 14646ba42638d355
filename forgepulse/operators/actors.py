"""Classify logins as AI coding agents, other bots or humans with an ordered list of rules.

A rule matches a login that equals (``exact``), starts with (``prefix``) or ends with (``suffix``)
its text. Matching is literal and case-sensitive. The matching rule with the lowest ID takes precedence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse import schemas
from forgepulse.functions.sql import literal
from forgepulse.session import create_small_df

HUMAN = "Human"
MATCH_KINDS = ("exact", "prefix", "suffix")

# Default known accounts in order of precedence: (actor type, is AI, match kind, match texts).
KNOWN_ACCOUNTS = (
    ("Claude", True, "exact", ("Claude", "claude[bot]", "Claude[bot]")),
    (
        "Copilot",
        True,
        "exact",
        (
            "Copilot",
            "copilot[bot]",
            "github-copilot[bot]",
            "copilot-pull-request-review[bot]",
        ),
    ),
    ("Cursor", True, "exact", ("cursor[bot]",)),
    (
        "CodeRabbit",
        True,
        "exact",
        ("coderabbitai[bot]", "coderabbitai-qa[bot]", "coderabbitaidev[bot]"),
    ),
    ("Lovable", True, "exact", ("lovable-dev[bot]",)),
    ("Gemini", True, "exact", ("gemini[bot]", "gemini-code-assist[bot]")),
    ("ChatGPT", True, "exact", ("chatgpt[bot]",)),
    ("Dependabot", False, "prefix", ("dependabot",)),
    (
        "Dependabot",
        False,
        "exact",
        ("renovate[bot]", "greenkeeper[bot]", "pyup-bot", "pyup%[bot]"),
    ),
    (
        "CI/CD Bot",
        False,
        "exact",
        (
            "github-actions[bot]",
            "vercel[bot]",
            "netlify[bot]",
            "circleci[bot]",
            "travis-ci[bot]",
            "pull[bot]",
            "mergify[bot]",
            "pytorch-bot[bot]",
            "kennethreitz-release-bot",
        ),
    ),
    (
        "Security/Quality Bot",
        False,
        "exact",
        (
            "snyk-bot",
            "codecov-io[bot]",
            "codecov[bot]",
            "coveralls[bot]",
            "imgbot",
            "imgbot[bot]",
        ),
    ),
    ("Other Bot", False, "suffix", ("[bot]",)),
)

ACTOR_TYPES = (*dict.fromkeys(actor_type for actor_type, *_ in KNOWN_ACCOUNTS), HUMAN)


class ActorRule(NamedTuple):
    """One row of a rule table."""

    rule_id: int
    match_kind: str
    match_text: str
    actor_type: str
    is_ai: bool


class ActorRules:
    """A rule list, compiled to CASE expressions for a batch, a stream or a view.

    The list does not grow with event volume, so classification never needs a join. Consecutive rules with
    the same result share a branch, with one hash set lookup for exact matches and one per affix length.
    """

    def __init__(self, rules: Iterable[ActorRule]):
        self.rules = sorted(rule for rule in rules if rule.match_kind in MATCH_KINDS)

    def class_columns(self, login_col: str = "actor_login") -> dict[str, str]:
        """Return SQL for ``is_ai_agent`` and ``actor_type``. Null or unmatched logins get false and ``Human``."""
        return {
            "is_ai_agent": self._first_match(login_col, "is_ai", False),
            "actor_type": self._first_match(login_col, "actor_type", HUMAN),
        }

    def classify(self, df: DataFrame, login_col: str = "actor_login") -> DataFrame:
        """Add or replace the :meth:`class_columns` for a column of logins."""
        return df.withColumns(
            {name: F.expr(sql) for name, sql in self.class_columns(login_col).items()}
        )

    def explain(self, df: DataFrame, login_col: str = "actor_login") -> DataFrame:
        """Apply :meth:`classify` and add the first matching ``rule_id``, or null if no rule matches."""
        rule_id = F.expr(self._first_match(login_col, "rule_id", None)).cast("bigint")
        return self.classify(df, login_col).withColumn("rule_id", rule_id)

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per rule."""
        return create_small_df(
            spark, [rule._asdict() for rule in self.rules], schemas.RULES
        )

    def _first_match(
        self, login_col: str, field: str, default: str | bool | None
    ) -> str:
        groups = [
            (value, list(group))
            for value, group in groupby(self.rules, attrgetter(field))
        ]
        if groups and groups[-1][0] == default:
            groups.pop()
        branches = " ".join(
            f"WHEN {_matches_any(login_col, group)} THEN {literal(value)}"
            for value, group in groups
        )
        return (
            f"CASE {branches} ELSE {literal(default)} END"
            if groups
            else literal(default)
        )


def _matches_any(login_col: str, rules: list[ActorRule]) -> str:
    literals_by_expr = defaultdict(list)
    for rule in rules:
        length = len(rule.match_text)
        exprs = {
            "exact": login_col,
            "prefix": f"left({login_col}, {length})",
            "suffix": f"right({login_col}, {length})",
        }
        literals_by_expr[exprs[rule.match_kind]].append(literal(rule.match_text))
    return " OR ".join(
        f"{expr} IN ({', '.join(literals)})"
        for expr, literals in literals_by_expr.items()
    )


def get_default_rules() -> ActorRules:
    """Build the default rules from :data:`KNOWN_ACCOUNTS`, for use without a custom rule table."""
    entries = [
        (kind, text, actor_type, is_ai)
        for actor_type, is_ai, kind, texts in KNOWN_ACCOUNTS
        for text in texts
    ]
    return ActorRules(
        ActorRule(rule_id, *entry) for rule_id, entry in enumerate(entries, start=1)
    )


def load_rules(rules: DataFrame) -> ActorRules:
    """Collect a rule table to the driver as :class:`ActorRules`."""
    return ActorRules(
        ActorRule(*row) for row in rules.select(*ActorRule._fields).collect()
    )
