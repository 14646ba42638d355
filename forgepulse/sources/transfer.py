"""File I/O inside Spark tasks, for files whose exact name and bytes matter.

Spark's built-in writers generate their own file names. Here each file is written to a hidden temporary
path and renamed on completion, so a failed or retried task never exposes a partial file to readers.
"""

from __future__ import annotations

import gzip
import sys
import time
import urllib.error
import urllib.request
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from http import HTTPStatus
from http.client import HTTPException
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle

COPY_ATTEMPTS = 3
HTTP_TIMEOUT_SECONDS = 30
GZIP_LEVEL = 4
UNPACK_BYTES = 1 << 20

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

LANDED = "landed"
MISSING = "missing"
FAILED = "failed"

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Folder:
    """A folder on any file system that Arrow supports: local, HDFS or an object store."""

    def __init__(self, location: str):
        uri = urlparse(location)
        if uri.scheme in ("", "file"):
            self._files = fs.LocalFileSystem()
            self._path = uri.path
        else:
            scheme = ARROW_SCHEMES.get(uri.scheme, uri.scheme)
            self._files, self._path = fs.FileSystem.from_uri(
                scheme + location.removeprefix(uri.scheme)
            )

    def make(self) -> None:
        """Create the folder if it does not exist."""
        self._files.create_dir(self._path)

    def size(self, name: str) -> int | None:
        """Return a file's size in bytes, or None if it does not exist."""
        return self._files.get_file_info(self._child(name)).size

    def open(self, name: str) -> BinaryIO:
        """Open a file for reading without decompressing it."""
        return self._files.open_input_stream(self._child(name), compression=None)

    @contextmanager
    def create(self, name: str) -> Iterator[BinaryIO]:
        """Open a temporary file for writing and rename it to ``name`` only if the block succeeds."""
        final_path = self._child(name)
        temp_path = self._child(f".{uuid.uuid4().hex}.part")
        try:
            with self._files.open_output_stream(temp_path, compression=None) as stream:
                yield stream
            self._files.move(temp_path, final_path)
        except Exception:
            with suppress(OSError):
                self._files.delete_file(temp_path)
            raise

    def _child(self, name: str) -> str:
        if "/" in name or name in ("", ".", ".."):
            raise ValueError(f"{name!r} is not a plain file name.")
        return f"{self._path}/{name}"


class WebFolder:
    """Read-only access to the files under an HTTP base URL."""

    def __init__(self, location: str):
        self._base = location.rstrip("/")

    @contextmanager
    def open(self, name: str) -> Iterator[BinaryIO]:
        """Stream a file, raising ``FileNotFoundError`` on HTTP 404."""
        try:
            response = urllib.request.urlopen(
                f"{self._base}/{name}", timeout=HTTP_TIMEOUT_SECONDS
            )
        except urllib.error.HTTPError as error:
            if error.code == HTTPStatus.NOT_FOUND:
                raise FileNotFoundError(name) from error
            raise
        with response:
            yield response
            if response.length:
                raise OSError(
                    f"The download of {name} ended {response.length} bytes early."
                )


def open_source(location: str) -> Folder | WebFolder:
    """Return the source of hourly files: a ``WebFolder`` for an HTTP(S) URL, otherwise a ``Folder``."""
    is_http = urlparse(location).scheme in ("http", "https")
    return WebFolder(location) if is_http else Folder(location)


class _TeeReader:
    """A stream wrapper that writes everything it reads to a second stream."""

    def __init__(self, src: BinaryIO, copy: BinaryIO):
        self._original, self._copy = src, copy

    def read(self, size: int) -> bytes:
        data = self._original.read(size)
        self._copy.write(data)
        return data


def _copy_and_verify_gzip(src: BinaryIO, copy: BinaryIO) -> None:
    """Copy a gzip file, decompressing it in the same pass so that corruption raises an error."""
    with gzip.open(_TeeReader(src, copy)) as decompressed:
        while decompressed.read(UNPACK_BYTES):
            pass


def _copy_first_available(
    source: Folder | WebFolder, source_names: Sequence[str], raw: Folder, target: str
) -> str:
    for name in source_names:
        # The source closes first, so a truncated download fails before the copy is committed.
        with suppress(FileNotFoundError), raw.create(target) as dst, source.open(
            name
        ) as src:
            _copy_and_verify_gzip(src, dst)
            return LANDED
    return MISSING


def land_file(
    source: Folder | WebFolder,
    source_names: Sequence[str],
    raw: Folder,
    target: str,
    wait_seconds: float,
) -> tuple[str, str | None]:
    """Copy the first of ``source_names`` found in the source, unless ``target`` already exists.

    A corrupt file is discarded, so a later run fetches it again. Returns the status and, after
    :data:`COPY_ATTEMPTS` failures, the last error.
    """
    last_error = None
    for attempt in range(COPY_ATTEMPTS):
        time.sleep(attempt * wait_seconds)
        try:
            if raw.size(target) is not None:
                return LANDED, None
            return _copy_first_available(source, source_names, raw, target), None
        except (OSError, HTTPException, EOFError, zlib.error) as error:
            last_error = f"{type(error).__name__}: {error}"
    return FAILED, last_error


def land_batches(
    manifest: Iterable[pa.RecordBatch], source: str, raw: str, wait_seconds: float
) -> Iterator[pa.RecordBatch]:
    """Land each manifest row's file and add ``status``, ``size_bytes`` and ``error`` to the row."""
    source_folder = open_source(source)
    destination = Folder(raw)
    for batch in manifest:
        rows = batch.to_pylist()
        for row in rows:
            name = row["file_name"]
            status, error = land_file(
                source_folder, row["source_names"], destination, name, wait_seconds
            )
            size = destination.size(name) if status == LANDED else None
            row.update(status=status, size_bytes=size, error=error)
        result_fields = [
            ("status", pa.string()),
            ("size_bytes", pa.int64()),
            ("error", pa.string()),
        ]
        yield pa.RecordBatch.from_pylist(
            rows, pa.schema([*batch.schema, *result_fields])
        )


def compress_runs(lines: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Within each batch, compress the ``text`` of consecutive rows from the same file into one gzip member."""
    for batch in lines:
        runs = pc.run_end_encode(batch["file_name"])
        offsets = [0, *runs.run_ends.to_pylist()]
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, batch["text"].cast(pa.string())), ""
        )
        members = [
            gzip.compress(text.as_buffer(), GZIP_LEVEL, mtime=0) for text in texts
        ]
        first_rows = batch.select(["file_name", "line_id"]).take(offsets[:-1])
        yield first_rows.append_column("member", pa.array(members, pa.binary()))


def write_members(
    members: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Concatenate pre-sorted gzip members into their files and yield the names of the files written."""
    destination, written_names = Folder(folder), []
    rows = (row for batch in members for row in batch.to_pylist())
    for name, parts in groupby(rows, itemgetter("file_name")):
        with destination.create(name) as file:
            for part in parts:
                file.write(part["member"])
        written_names.append(name)
    yield pa.record_batch({"file_name": pa.array(written_names, pa.string())})
