"""The ``warc`` data source: exposes web archives as a table with one row per record.

Files are packed into partitions by size. Predicates on header columns are evaluated as soon as a
record's headers are parsed, and payloads of non-matching records are skipped without decoding.

Spark 4.1 applies the most recently pushed predicates to every scan of the same loaded table, so a
table that is filtered in two different ways would lose rows. Pushdown is therefore opt-in through
the ``pushDown`` option, which ``warc.read_warc`` sets where it is safe.

Other read options are ``maxPartitionBytes``, ``payloads`` (false skips decoding and returns nulls)
and ``onMalformed`` (``fail``, or ``drop`` to keep a file's records up to the first malformed one).
Write options are ``maxFileBytes`` and ``compressionLevel`` (0 writes uncompressed files). Paths can
use any scheme that Arrow supports, such as ``file:``, ``hdfs:`` or ``s3:``.
"""

from __future__ import annotations

import gzip
import io
import logging
import operator
import os
import re
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lexmill.llm import warc_format

# Standard headers that map to dedicated columns. All others go in the ``headers`` map column.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
SCHEMA = ", ".join(
    [
        *(f"{column} string" for column in HEADER_COLUMNS),
        "content_length bigint, headers map<string, string>, payload binary, file string",
    ]
)

BATCH_BYTES = 8 * 2**20
BATCH_ROWS = 4096
_BUFFER_BYTES = 2**16

_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if local_match := re.fullmatch(r"file:(?://)?(/.*)|([^:]*)", path):
        return fs.LocalFileSystem(), os.path.abspath(local_match[1] or local_match[2])
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))


def _is_header_filter(predicate: api.Filter) -> bool:
    if isinstance(predicate, api.Not):
        return _is_header_filter(predicate.child)
    supported_types = (
        *_COMPARISONS,
        api.EqualNullSafe,
        api.In,
        api.IsNull,
        api.IsNotNull,
    )
    columns = [(column,) for column in (*HEADER_COLUMNS, "content_length", "file")]
    return (
        isinstance(predicate, supported_types) and tuple(predicate.attribute) in columns
    )


def _evaluate_filter(predicate: api.Filter, row: Mapping[str, object]) -> bool | None:
    """Evaluate a pushed-down predicate against a row using SQL three-valued logic."""
    if isinstance(predicate, api.Not):
        child_result = _evaluate_filter(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, api.IsNull | api.IsNotNull):
        return (value is None) == isinstance(predicate, api.IsNull)
    if isinstance(predicate, api.EqualNullSafe):
        return value == predicate.value
    if value is None or predicate.value is None:
        return None
    if isinstance(predicate, api.In):
        return value in predicate.value or (None if None in predicate.value else False)
    return _COMPARISONS[type(predicate)](value, predicate.value)


class WarcReader(api.DataSourceReader):
    """Reads a path recursively, skipping files and directories that start with ``_`` or ``.``."""

    def __init__(self, options: Mapping[str, str], schema: StructType) -> None:
        self._path = options["path"]
        self._partition_bytes = int(options.get("maxPartitionBytes", 128 * 2**20))
        self._drops_damage = options.get("onMalformed", "fail") == "drop"
        self._decodes = (
            "payload" in schema.names and options.get("payloads", "true") != "false"
        )
        self._takes_filters = options.get("pushDown", "false") == "true"
        self._schema = to_arrow_schema(schema)
        self._conditions: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        if not self._takes_filters:
            return filters
        self._conditions = [
            predicate for predicate in filters if _is_header_filter(predicate)
        ]
        return [predicate for predicate in filters if not _is_header_filter(predicate)]

    def partitions(self) -> list[api.InputPartition]:
        groups, group_bytes = [[]], 0
        for file in self._files():
            if group_bytes and group_bytes + file.size > self._partition_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append(file.path)
            group_bytes += file.size
        return [api.InputPartition(group) for group in groups]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for path in partition.value:
            for row in self._wanted_rows(path):
                rows.append(row)
                n_bytes += len(row.get("payload", b""))
                if n_bytes >= BATCH_BYTES or len(rows) >= BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, self._schema)
                    rows, n_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _files(self) -> list[fs.FileInfo]:
        filesystem, root = _resolve_filesystem(self._path)
        if (root_info := filesystem.get_file_info(root)).is_file:
            return [root_info]
        entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        visible = [
            file for file in entries if not re.search(r"/[_.]", file.path[len(root) :])
        ]
        return sorted(
            (file for file in visible if file.is_file), key=lambda file: file.path
        )

    def _wanted_rows(self, path: str) -> Iterator[dict]:
        with _resolve_filesystem(self._path)[0].open_input_file(path) as file:
            try:
                stream = io.BufferedReader(file, _BUFFER_BYTES)
                for headers, read_block in warc_format.read_records(stream):
                    row = _header_columns(headers) | {"file": path}
                    if all(
                        _evaluate_filter(predicate, row)
                        for predicate in self._conditions
                    ):
                        if self._decodes:
                            row["payload"] = warc_format.extract_payload(
                                headers, read_block()
                            )
                        yield row
            except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
                if not self._drops_damage:
                    raise ValueError(
                        f"{path} is not a valid archive: {error}"
                    ) from error
                logging.getLogger("lexmill").warning(
                    "dropped the rest of %s: %s", path, error
                )


def _header_columns(headers: Mapping[str, str]) -> dict:
    remaining = dict(headers)
    row = {
        column: remaining.pop(name.lower(), None)
        for column, name in HEADER_COLUMNS.items()
    }
    return row | {
        "content_length": int(remaining.pop("content-length")),
        "headers": remaining,
    }


@dataclass
class _WarcCommitMessage(api.WriterCommitMessage):
    names: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Appends WARC files to a directory.

    Files are staged under hidden names until the job commits, so failed tasks publish no output.

    Rows require ``record_type``, ``record_id``, ``date`` and ``block`` (the full record content).
    The other header columns and ``headers`` are optional.
    """

    def __init__(self, options: Mapping[str, str]) -> None:
        self._path = options["path"]
        self._file_bytes = int(options.get("maxFileBytes", 128 * 2**20))
        level = int(options.get("compressionLevel", 3))
        self._suffix = ".warc.gz" if level else ".warc"
        self._pack: Callable[[bytes], bytes] = (
            partial(warc_format.gzip_member, level=level) if level else bytes
        )

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, root = _resolve_filesystem(self._path)
        filesystem.create_dir(root)
        records = (
            self._pack(_encode_row(row))
            for batch in iterator
            for row in batch.to_pylist()
        )
        file_names = []
        for first_record in records:
            file_names.append(f"part-{uuid4().hex}{self._suffix}")
            staging_path = f"{root}/_{file_names[-1]}"
            with filesystem.open_output_stream(
                staging_path, None, _BUFFER_BYTES
            ) as stream:
                n_bytes = stream.write(first_record)
                while n_bytes < self._file_bytes and (record := next(records, None)):
                    n_bytes += stream.write(record)
        return _WarcCommitMessage(file_names)

    def commit(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, root = _resolve_filesystem(self._path)
        filesystem.create_dir(root)
        for name in _staged_file_names(messages):
            filesystem.move(f"{root}/_{name}", f"{root}/{name}")

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, root = _resolve_filesystem(self._path)
        for name in _staged_file_names(messages):
            filesystem.delete_file(f"{root}/_{name}")


def _staged_file_names(messages: list[_WarcCommitMessage | None]) -> list[str]:
    return [name for message in messages if message for name in message.names]


def _encode_row(row: Mapping[str, object]) -> bytes:
    if missing := [
        name for name in ("record_type", "record_id", "date") if not row.get(name)
    ]:
        raise ValueError(f"a record lacks {', '.join(missing)}")
    headers = {name: row.get(column) for column, name in HEADER_COLUMNS.items()}
    return warc_format.encode_record(
        headers | dict(row.get("headers") or ()), row["block"] or b""
    )


class WarcSource(api.DataSource):
    """WARC data source. Register with ``spark.dataSource.register``; use ``format("warc")``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "archives are only added to; write to a new folder instead"
            )
        return WarcWriter(self.options)
