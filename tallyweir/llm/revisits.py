"""Deduplication of web archives using WARC revisit records.

A *capture* is one fetch of a page: `capture_id`, `url`, `date`, `http_head` and `payload`.
Only the narrow header columns are shuffled by payload digest, and they are aggregated before the
join, so a payload that dominates a crawl does not skew a single task.
"""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    expr,
    format_string,
    lit,
    md5,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    struct,
    when,
    xxhash64,
)

from tallyweir.llm.corpus import sanitize_utf8
from tallyweir.llm.warc_files import (
    RECORD_COLUMNS,
    read_archives,
    sha1_digest,
    write_archives,
)
from tallyweir.scaling.frames import first_row_per_group, skew_aware_join
from tallyweir.scaling.workspace import materialise_as_table

_DEFAULT_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def pages_to_captures(pages: DataFrame, fetched_at: datetime) -> DataFrame:
    """Convert rows of `page_id`, `url` and `html` to captures dated `fetched_at`.

    Null `html` gives a null payload, which is treated as empty downstream.
    """
    return pages.select(
        col("page_id").cast("long").alias("capture_id"),
        "url",
        lit(f"{fetched_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        lit(None).cast("binary").alias("http_head"),
        col("html").cast("binary").alias("payload"),
    )


def deduplicate_captures(captures: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Convert captures to WARC records, storing each payload of at least `min_bytes` only once.

    Among captures with identical payloads, the one with the largest `capture_id` becomes the
    response and the others become revisits of it. Smaller payloads are always stored as responses.

    A null payload is treated as empty, a missing URL becomes `urn:capture:<id>`, and whitespace in
    URLs is percent-encoded. Rows with a null id are dropped; for rows with the same id and payload,
    the first by URL is kept. Other columns are ignored, and empty input returns no records.
    """
    records_df = _to_response_records(captures)
    key_columns = ["capture_id", "payload_digest"]
    headers_df = records_df.where(octet_length("payload") >= min_bytes).drop(
        "http_head", "payload"
    )
    headers_df = materialise_as_table(
        first_row_per_group(headers_df, key_columns, ["url", "date"])
    )
    latest_capture = F.max(struct("capture_id", "record_id", "url", "date")).alias(
        "original"
    )
    originals_df = headers_df.groupBy("payload_digest").agg(
        latest_capture, count("*").alias("n")
    )
    references_df = (
        skew_aware_join(
            headers_df, originals_df.where("n > 1"), ["payload_digest"], "inner"
        )
        .where("capture_id != original.capture_id")
        .selectExpr(
            *key_columns,
            "original.record_id AS refers_to_id",
            "original.url AS refers_to_url",
            "original.date AS refers_to_date",
        )
    )
    is_response = col("refers_to_id").isNull()
    return (
        first_row_per_group(
            records_df.join(references_df, key_columns, "left"),
            key_columns,
            ["url", "date"],
        )
        .withColumn("record_type", when(is_response, "response").otherwise("revisit"))
        .withColumn("payload", when(is_response, col("payload")))
        .select(*RECORD_COLUMNS)
    )


def resolve_revisits(records: DataFrame, *inherited_columns: str) -> DataFrame:
    """Join each revisit to the response with the same payload digest.

    Adds `refers_to`, the response's `capture_id`, and copies `inherited_columns`, such as
    `payload`, from the response. If several responses match, the one with the largest id is used.
    Unmatched revisits get nulls in these columns, and `refers_to` is null for responses.
    """
    responses_df = records.where("record_type = 'response'")
    originals_df = first_row_per_group(
        responses_df, ["payload_digest"], [desc("capture_id")]
    )
    originals_df = originals_df.selectExpr(
        "payload_digest", "capture_id AS refers_to", *inherited_columns
    )
    revisits_df = records.where("record_type = 'revisit'").drop(
        "refers_to", *inherited_columns
    )
    resolved_df = skew_aware_join(revisits_df, originals_df, ["payload_digest"])
    return responses_df.withColumn("refers_to", lit(None).cast("long")).unionByName(
        resolved_df
    )


def deduplicate_archives(
    spark: SparkSession, source: str, target: str, min_bytes: int = 0
) -> int:
    """Deduplicate the responses and revisits in `source` into `target` and return the record count.

    Existing revisits are resolved first, so none ends up referring to a record that has itself
    become a revisit. Revisits whose response is not in `source` are copied unchanged.
    """
    records_df = read_archives(spark, source)
    records_df = records_df.withColumn(
        "capture_id", coalesce("capture_id", xxhash64("record_id"))
    )
    records_df = resolve_revisits(materialise_as_table(records_df), "payload").select(
        *RECORD_COLUMNS
    )
    deduplicated_df = deduplicate_captures(
        records_df.where("payload IS NOT NULL"), min_bytes
    )
    return write_archives(
        deduplicated_df.unionByName(records_df.where("payload IS NULL")), target
    )


def _to_response_records(captures: DataFrame) -> DataFrame:
    payload = coalesce("payload", lit(b""))
    url = sanitize_utf8("url")
    for character in " \t\n\v\f\r":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    default_head = format_string(_DEFAULT_HTTP_HEAD, octet_length(payload)).cast(
        "binary"
    )
    records_df = captures.where("capture_id IS NOT NULL").select(
        "capture_id",
        coalesce(nullif(url, lit("")), expr("'urn:capture:' || capture_id")).alias(
            "url"
        ),
        coalesce("date", lit("1970-01-01T00:00:00Z")).alias("date"),
        sha1_digest(payload).alias("payload_digest"),
        coalesce(nullif("http_head", lit(b"")), default_head).alias("http_head"),
        payload.alias("payload"),
    )
    record_key = concat_ws(" ", "capture_id", "url", "date", "payload_digest")
    return records_df.withColumn("record_id", _name_based_uuid(record_key))


def _name_based_uuid(name: Column) -> Column:
    """Return a deterministic UUID URN, so retried tasks produce the same record id."""
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(md5(name), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
