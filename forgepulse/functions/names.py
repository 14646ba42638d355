"""Parsing helpers for repository names (``owner/name``) and hourly file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, substring, substring_index, when

from forgepulse.functions.calendar import parse_date

_HOURLY_FILE = r"\A\d{4}-\d{2}-\d{2}-([01]?\d|2[0-3])\.json\.gz\z"


def owner_segment(repo_name: Column) -> Column:
    """Return the text before the first slash, or the whole name if there is no slash."""
    return substring_index(repo_name, "/", 1)


def repo_owner(repo_name: Column) -> Column:
    """Return the owner as stored at load time: the text before the first slash, or '' if there is no slash."""
    return when(repo_name.contains("/"), owner_segment(repo_name)).otherwise("")


def repo_full_name(repo_name: Column) -> Column:
    """Return the first two segments of the name, or null if there is no slash."""
    return when(repo_name.contains("/"), substring_index(repo_name, "/", 2))


def name_segment(repo_name: Column) -> Column:
    """Return the second segment of the name (possibly empty), or null if there is no slash."""
    return substring_index(repo_full_name(repo_name), "/", -1)


def file_date(file_name: Column) -> Column:
    """Parse the date prefix of a file name; return null if it is missing or invalid."""
    return parse_date(substring(file_name, 1, 10))


def file_hour(file_name: Column) -> Column:
    """Extract the optionally zero-padded hour from ``YYYY-MM-DD-H.json.gz``; return null for other names."""
    return regexp_extract(file_name, _HOURLY_FILE, 1).try_cast("int")
