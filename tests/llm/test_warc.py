"""Tests for WARC round trips, pushdown, third-party files and corruption, using synthetic pages."""

from __future__ import annotations

import gzip
import io

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import datasource as api
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from lexmill.llm import plans, plans_sql, warc, warc_format
from lexmill.llm.warc_source import SCHEMA, WarcReader, WarcWriter
from lexmill.sources.tables import table_path
from tests.llm.corpus import make_prose, write_corpus
from tests.rows import collect_sorted

PAGES = [
    (1, "http://a.test/1", "é" * 500),
    (1, "http://a.test/1", "é" * 500),
    (9, "http://a.test/9", "é" * 500),
    (9, "http://a.test/9", "é" * 500),
    (None, "http://a.test/", "é" * 500),
    (2, "http://b.test/2", "x" * 999),
    (3, "http://b.test/3", "x" * 999),
    (4, None, None),
    (5, "http://b.test/5", ""),
    (6, "http://b.test/6", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0"),
    (7, "http://b.test/ü", make_prose(1, 300_000)),
]


def _make_record(kind: str, block: bytes, **headers: str) -> bytes:
    return warc_format.encode_record({"WARC-Type": kind, **headers}, block)


def _read_records(path, *filters: api.Filter, **options: str) -> list[dict]:
    options |= {"path": str(path), "pushDown": "true"}
    reader = WarcReader(options, StructType.fromDDL(SCHEMA))
    assert not reader.pushFilters(list(filters))
    batches = (
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    return [row for batch in batches for row in batch.to_pylist()]


@pytest.mark.parametrize("pages", [PAGES, []], ids=["odd", "empty"])
def test_archived_pages_matches_sql(spark, tmp_path, pages):
    data_dir = write_corpus(tmp_path, pages=pages)
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(data_dir, "pages")).create_view("pages")
        expected = connection.sql(plans_sql.ARCHIVED_PAGES).fetchall()
    actual = collect_sorted(plans.archived_pages(spark, data_dir))
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_dataframe_is_reusable_across_filters_and_self_joins(spark, frame, tmp_path):
    pages = frame(
        "page_id long, url string, html string, payload int, digest int", PAGES[1:8]
    )
    warc.write_warc(warc.page_records(pages), str(tmp_path), maxFileBytes=1)
    records = warc.read_warc(
        spark, str(tmp_path), col("target_uri").startswith("http://a.")
    )
    revisits = records.filter("record_type = 'revisit'")
    responses = records.filter("record_type = 'response'")
    assert "Filter (" not in records._jdf.queryExecution().executedPlan().toString()
    assert (revisits.count(), records.count()) == (2, 4)
    targets = responses.select(
        col("record_id").alias("refers_to"), "target_uri", "payload"
    )
    resolved = (
        revisits.select("refers_to")
        .join(targets, "refers_to")
        .drop("refers_to")
        .distinct()
    )
    assert collect_sorted(resolved) == [("http://a.test/9", ("é" * 500).encode())]


def test_skipped_payloads_are_not_decompressed(spark, tmp_path):
    large = bytearray(
        warc_format.gzip_member(
            _make_record("response", make_prose(2, 9000).encode()), 6
        )
    )
    # Corrupt the payload so that any attempt to decompress it fails.
    large[-900:-8] = bytes(892)
    small = warc_format.gzip_member(_make_record("metadata", b"note"), 6)
    (tmp_path / "a.warc.gz").write_bytes(large + small)
    metadata_filter = api.EqualTo(("record_type",), "metadata")
    assert [row["payload"] for row in _read_records(tmp_path, metadata_filter)] == [
        b"note"
    ]
    assert [row["payload"] for row in _read_records(tmp_path, payloads="false")] == [
        None,
        None,
    ]
    with pytest.raises(ValueError, match="not a valid archive"):
        _read_records(tmp_path)


@pytest.mark.parametrize(
    ("condition", "expected"),
    [
        (api.Not(api.EqualTo(("target_uri",), "a")), [2]),
        (api.Not(api.In(("target_uri",), ("a", None))), []),
        (api.Not(api.EqualNullSafe(("target_uri",), "a")), [2, 3]),
        (api.IsNull(("target_uri",)), [3]),
        (api.StringStartsWith(("target_uri",), "b%0D%0A"), [2]),
        (api.LessThan(("content_length",), 3), [1, 2]),
    ],
)
def test_pushed_predicates_follow_sql_null_semantics(
    spark, tmp_path, condition, expected
):
    uris = enumerate(["a", "b\r\nWARC-Type: forged", None], 1)
    records = [
        _make_record("resource", b"x" * n, **{"WARC-Target-URI": uri})
        for n, uri in uris
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    assert [
        row["content_length"] for row in _read_records(tmp_path, condition)
    ] == expected


@pytest.mark.parametrize(
    "pack",
    [
        b"".join,
        lambda r: gzip.compress(b"".join(r)),
        lambda r: b"".join(map(gzip.compress, r)),
    ],
    ids=["plain", "one member", "a member each"],
)
def test_reads_third_party_files_and_detects_truncation(spark, tmp_path, pack):
    chunked = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nab\r\n1\r\nc\r\n0\r\n\r\n"
    content = pack(
        [
            b"WARC/1.0\r\nwarc-type: warcinfo\r\nX: one\r\n two\r\n"
            b"Content-Length: 0\r\n\r\n\r\n\r\n",
            _make_record("response", chunked, **{"Content-Type": "application/http"}),
            _make_record("resource", make_prose(3, 40_000).encode()),
        ]
    )
    (tmp_path / "whole").write_bytes(content)
    info, response, _ = _read_records(tmp_path / "whole")
    assert (info["headers"], response["payload"]) == ([("x", "one two")], b"abc")
    (tmp_path / "cut").write_bytes(content[:-100])
    assert len(_read_records(tmp_path / "cut", onMalformed="drop")) == 2
    with pytest.raises(ValueError, match="not a valid archive"):
        _read_records(tmp_path / "cut", payloads="false")


def test_only_committed_files_are_scanned_and_output_is_standard_gzip(spark, tmp_path):
    rows = [
        {"record_type": "resource", "record_id": "<a>", "date": "2024", "block": b"x"}
    ] * 6
    writer = WarcWriter({"path": f"file://{tmp_path}", "maxFileBytes": "1"})
    _first_attempt, retry_attempt = (
        writer.write(iter([pa.RecordBatch.from_pylist(rows)])) for _ in range(2)
    )
    assert _read_records(tmp_path) == []
    writer.commit([retry_attempt])
    assert len(_read_records(tmp_path)) == 6

    content = next(tmp_path.glob("part-*")).read_bytes()
    assert (
        next(
            warc_format.read_records(io.BytesIO(gzip.decompress(content)))
        ).read_block()
        == b"x"
    )
    options = {"path": str(tmp_path), "maxPartitionBytes": 2 * len(content)}
    partitions = WarcReader(options, StructType.fromDDL(SCHEMA)).partitions()
    assert [len(partition.value) for partition in partitions] == [2, 2, 2]
