"""Helpers for escaping SQL literals and validating identifiers."""

from __future__ import annotations

import re


def literal(value: str | int | bool | None) -> str:
    """Format a value as a SQL literal. Dollar signs are also escaped to prevent Spark variable substitution."""
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    return "NULL" if value is None else str(value)


def identifier(name: str) -> str:
    """Return a table or database name after checking that it is a valid unquoted identifier."""
    if not re.fullmatch(r"[A-Za-z_]\w*", name, re.ASCII):
        raise ValueError(f"{name!r} is not a plain SQL name.")
    return name
