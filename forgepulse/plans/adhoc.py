"""Ad-hoc SQL on the warehouse, with a guard against accidental full table scans.

The guard inspects the partition filters of each scan in Spark's query plan, so views, subqueries,
aliases and comments are resolved exactly as they will be at execution time. This is a cost control,
not a security boundary: a determined user can bypass it.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from forgepulse.plans import tables
from forgepulse.sources.warehouse import Warehouse

_DATE, _COLUMN = r"[-+]?\d+-\d\d-\d\d", r"event_date#\d+"
_DATE_BOUND_PATTERN = re.compile(
    rf"\({_COLUMN} [<=>]+ {_DATE}\)|\({_DATE} [<=>]+ {_COLUMN}\)"
    rf"|{_COLUMN} IN \((?:{_DATE}|null|,)+\)"
    rf"|{_COLUMN} INSET (?:{_DATE}(?:, )?)*{_DATE}(?:, \.\.\. \d+ more fields)?",
    re.IGNORECASE,
)
_INNERMOST_PARENS_PATTERN = re.compile(r"\(([^()]*)\)")


class QueryRejectedError(ValueError):
    """Raised when a statement is not a valid query or scans the fact table without a date bound."""


def _has_date_bound(filters: str) -> bool:
    """Check that partition filters imply a constant date bound: AND needs one in either operand, OR in both."""

    def evaluate_group(match: re.Match) -> str:
        is_bounded = all(
            "bound" in disjunct.split(" AND ") for disjunct in match[1].split(" OR ")
        )
        return "bound" if is_bounded else "open"

    filters = _DATE_BOUND_PATTERN.sub("bound", filters)
    changed = True
    while changed:
        filters, changed = _INNERMOST_PARENS_PATTERN.subn(evaluate_group, filters)
    return "bound" in filters.split(", ")


def guarded_query(warehouse: Warehouse, statement: str) -> DataFrame:
    """Query the warehouse's tables and views, referenced by their unqualified names.

    Raises :class:`QueryRejectedError` before execution unless every scan of the fact table has a
    constant bound on ``event_date``. A lower or upper bound is enough, and materialized marts need none.
    """
    fact_table = warehouse.table(tables.EVENTS).name
    session = warehouse.new_session()
    try:
        # DESCRIBE QUERY rejects commands, which Spark would otherwise execute eagerly.
        session.sql(f"DESCRIBE QUERY {statement}")
    except AnalysisException as error:
        raise QueryRejectedError(f"This is not a valid query: {error}") from error
    (plan,) = session.sql(f"EXPLAIN FORMATTED {statement}").first()
    for node in plan.split("\n\n"):
        if re.match(
            rf"\s*\(\d+\) Scan \w+ \w+\.{re.escape(fact_table)}\b", node, re.IGNORECASE
        ):
            filters = re.search(r"^PartitionFilters: \[(.*)\]$", node, re.MULTILINE)
            if not (filters and _has_date_bound(filters[1])):
                raise QueryRejectedError(
                    "Each read of fact_events needs a constant bound on event_date."
                )
    return session.sql(statement)


def export_query_result(warehouse: Warehouse, statement: str, output_path: str) -> None:
    """Write the full result of a :func:`guarded_query` to a new Parquet directory."""
    guarded_query(warehouse, statement).write.parquet(output_path)
