"""Builders for small inputs. All logins, repositories and payloads are made up for the tests."""

import gzip
import json
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from forgepulse import schemas
from forgepulse.session import create_small_df
from forgepulse.sources.snapshot import DATASETS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# JSON values that do not round-trip through a double, a variant or a Java string.
EDGE_CASE_PAYLOADS = (
    '{"big": '
    + "1234567890" * 5
    + ', "list": [12345678901234567.89, 1e400, -1.5E-400]}',
    r'{"cut": "\ud83d", "quoted 1.5": "\"a\": 2.50, \\", "payload": "inner", "x": 0.1000000000000000001}',
    '{"many": [' + ", ".join(['"text"'] * 20_000) + ", 0.30000000000000000004]}",
    "0.12345678901234567890123456789",
    "12",
    "true",
    '"text"',
    '""',
    '"12"',
    r'"cut \ud83d \"{}\" \\ é"',
)


def exact_value(text):
    return json.loads(text, parse_float=Decimal)


def at(text):
    """Parse an ISO timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def day(text):
    return date.fromisoformat(text)


def event(
    event_id="1",
    kind="PushEvent",
    login="ada",
    repo="acme/app",
    when="2024-01-08T12:00",
    **overrides,
):
    """Build an event fact row."""
    created_at = at(when) if isinstance(when, str) else when
    return {
        "event_id": str(event_id),
        "event_type": kind,
        "actor_login": login,
        "repo_name": repo,
        "repo_owner": repo.partition("/")[0] if "/" in repo else "",
        "created_at": created_at,
        "event_date": created_at.date(),
        "payload": "{}",
        "public": True,
        "loaded_at": at("2024-01-09T12:00"),
        **overrides,
    }


def create_events_df(spark, events):
    return create_small_df(spark, events, schemas.EVENTS)


def line(event_id="1", when="2024-01-06T09:00:00Z", without=(), **fields):
    """Build a JSON archive line, omitting the keys in ``without``."""
    raw_event = {
        "id": event_id,
        "type": "PushEvent",
        "actor": {"id": 7, "login": "ada"},
        "repo": {"id": 9, "name": "acme/app"},
        "payload": {"size": 1},
        "public": True,
        "created_at": when,
        **fields,
    }
    return json.dumps(
        {key: value for key, value in raw_event.items() if key not in without}
    )


def numbered_lines(lines_by_file):
    file_lines = [
        (file_name, text)
        for file_name, lines in lines_by_file.items()
        for text in lines
    ]
    return [
        {"line_id": 3 * index, "file_name": file_name, "line_text": text}
        for index, (file_name, text) in enumerate(file_lines)
    ]


def create_lines_df(spark, lines_by_file):
    return create_small_df(spark, numbered_lines(lines_by_file), schemas.ARCHIVE_LINES)


def write_files(folder: Path, lines_by_file) -> str:
    """Write hourly gzip files from a mapping of file names to lines, without Spark."""
    folder.mkdir(parents=True, exist_ok=True)
    for file_name, lines in lines_by_file.items():
        (folder / file_name).write_bytes(
            gzip.compress("".join(f"{text}\n" for text in lines).encode())
        )
    return str(folder)


def write_parquet(path: Path, rows, schema):
    columns = [column.split() for column in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in columns]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema), path)


def write_snapshot(folder: Path, **datasets) -> str:
    """Write a snapshot, using empty tables for any omitted datasets."""
    for name, schema in DATASETS.items():
        write_parquet(folder / f"{name}.parquet", datasets.get(name, []), schema)
    return str(folder)


def records(df):
    """Collect a DataFrame as a list of dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in records(selected_df)), key=_nulls_first
    )


def _nulls_first(row):
    return [(value is not None, value) for value in row]
