"""Read and write crawled pages as WARC archives, deduplicating large payloads on write."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    inline,
    lit,
    map_from_arrays,
    md5,
    regexp_replace,
    sha1,
    struct,
    substring_index,
    when,
    xxhash64,
)

from lexmill.llm.columns import LookupTable
from lexmill.llm.texts import to_utf8_bytes
from lexmill.llm.warc_source import SCHEMA, WarcSource

MIN_DEDUP_BYTES = 1000
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Extension headers that allow listing an archive without decoding any payload.
PAGE_ID = "Page-ID"
ORIGINAL_PAGE_ID = "Refers-To-Page-ID"
PAYLOAD_LENGTH = "Payload-Length"

_HTTP_HEADER_TEMPLATE = "\r\n".join(
    [
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        "Content-Length: %d",
        "",
        "",
    ]
)


def _register_data_source(spark: SparkSession) -> None:
    # Spark reads this setting when it plans a scan, which may be long after this call.
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def read_warc(
    spark: SparkSession, path: str, predicate: Column | str = "true", **options: object
) -> DataFrame:
    """Read the records under ``path`` that match ``predicate``; see :mod:`lexmill.llm.warc_source`.

    Conditions on header columns in ``predicate`` are pushed down to the reader. Later filters are
    not, so the result can be reused and self-joined like any other DataFrame.
    """
    _register_data_source(spark)
    partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    options = {"maxPartitionBytes": partition_bytes, "pushDown": True, **options}
    records = spark.read.load(path, "warc", SCHEMA, **options).filter(predicate)
    return records.select(inline(array(struct("*"))))


def write_warc(records: DataFrame, path: str, **options: object) -> None:
    """Append records, such as the output of :func:`page_records`, to a directory of archives."""
    _register_data_source(records.sparkSession)
    records.write.format("warc").options(**options).mode("append").save(path)


def _record_id(page_id: Column, url_hash: Column) -> Column:
    """Build a name-based UUID, so revisits can derive their response's id and retries match."""
    name_hash = md5(concat_ws(" ", page_id, url_hash, "digest"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def page_records(
    pages: DataFrame, date: str = UNKNOWN_DATE, min_dedup_bytes: int = MIN_DEDUP_BYTES
) -> DataFrame:
    """Build a WARC record for each ``(page_id, url, html)`` row; other columns are ignored.

    Identical payloads of at least ``min_dedup_bytes`` are deduplicated: the page with the largest
    id becomes a response record and the others become revisit records. Null ids sort first, and
    duplicate rows produce identical records. Null html becomes an empty payload, and a null url
    omits its header.
    """
    payloads = pages.select(
        "page_id", "url", to_utf8_bytes("html").alias("payload")
    ).withColumns(
        {
            "digest": sha1("payload"),
            "length": F.length("payload"),
            "page": struct("page_id", xxhash64("url").alias("url_hash")),
        }
    )
    originals = (
        payloads.filter(col("length") >= min_dedup_bytes)
        .groupBy("digest")
        .agg(F.max("page").alias("original"), count("*").alias("n_pages"))
        .filter(col("n_pages") > 1)
    )
    is_revisit = coalesce(col("page") != col("original"), lit(False))
    original_id = _record_id(col("original.page_id"), col("original.url_hash"))
    http_header = format_string(_HTTP_HEADER_TEMPLATE, "length").cast("binary")
    extensions = {
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        PAGE_ID: col("page_id").cast("string"),
        ORIGINAL_PAGE_ID: when(is_revisit, col("original.page_id").cast("string")),
        PAYLOAD_LENGTH: col("length").cast("string"),
    }
    columns = {
        "record_type": when(is_revisit, "revisit").otherwise("response"),
        "record_id": _record_id(col("page_id"), col("page.url_hash")),
        "date": lit(date),
        "target_uri": col("url"),
        "payload_digest": concat(lit("sha1:"), "digest"),
        "refers_to": when(is_revisit, original_id),
        "content_type": lit("application/http; msgtype=response"),
        "headers": map_from_arrays(lit(list(extensions)), array(*extensions.values())),
        "block": when(is_revisit, http_header).otherwise(
            concat(http_header, "payload")
        ),
    }
    joined = LookupTable(originals).join(payloads, ["digest"], "left")
    return joined.select(*(value.alias(name) for name, value in columns.items()))


def list_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(page_id, payload_bytes, payload_digest, record_type, refers_to, url)`` per page.

    Size and digest are computed from the payload for responses and read from headers for revisits.
    """
    records = read_warc(spark, path, col("record_type").isin("response", "revisit"))
    is_response = col("record_type") == "response"

    def parse_int_header(header: str) -> Column:
        return col("headers")[header.lower()].try_cast("long")

    length = when(is_response, F.length("payload")).otherwise(
        parse_int_header(PAYLOAD_LENGTH)
    )
    header_digest = substring_index("payload_digest", ":", -1)
    return records.select(
        parse_int_header(PAGE_ID).alias("page_id"),
        length.alias("payload_bytes"),
        when(is_response, sha1("payload"))
        .otherwise(header_digest)
        .alias("payload_digest"),
        "record_type",
        parse_int_header(ORIGINAL_PAGE_ID).alias("refers_to"),
        col("target_uri").alias("url"),
    )
