"""Tests for deduplicated WARC archives: on-disk format and round trips of synthetic pages."""

import base64
import gzip
import hashlib
import zlib
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from tallyweir.llm import queries, sql
from tallyweir.llm.revisits import (
    pages_to_captures,
    deduplicate_captures,
    deduplicate_archives,
    resolve_revisits,
)
from tallyweir.llm.warc_files import read_archives, write_archives
from tests.llm.support import add_conflicting_columns, make_edge_case_texts, run_sql
from tests.support.data import Dataset, assert_same_rows, collect_as_map

FAKE_WARC_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
URLS = [None, "", "http://a.example/é", "http://b.example/ x\r\nWARC-Type: forged"]
HTML = [
    *make_edge_case_texts(),
    FAKE_WARC_RECORD,
    "once",
    *make_edge_case_texts(),
    *[FAKE_WARC_RECORD] * 9,
]
PAGES = [(n, URLS[n % 4], html) for n, html in enumerate(HTML)]
PAYLOADS = {n: (html or "").encode() for n, _, html in PAGES}


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def write_deduplicated_archives(spark, rows, folder, min_bytes=0) -> int:
    captured_at = datetime(2025, 8, 1, tzinfo=timezone.utc)
    captures_df = add_conflicting_columns(
        pages_to_captures(add_conflicting_columns(pages(spark, rows)), captured_at)
    )
    return write_archives(
        deduplicate_captures(captures_df, min_bytes).repartition(3), str(folder)
    )


def get_expected_references(min_bytes: int) -> dict:
    last_ids = {
        payload: n for n, payload in PAYLOADS.items() if len(payload) >= min_bytes
    }
    return {
        n: None if last_ids.get(payload, n) == n else last_ids[payload]
        for n, payload in PAYLOADS.items()
    }


def digest(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def iter_gzip_members(folder):
    for file in folder.iterdir():
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
            header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
            version, *lines = header.decode().split("\r\n")
            assert version == "WARC/1.1" and block.endswith(b"\r\n\r\n")
            yield dict(line.split(": ", 1) for line in lines), block[:-4]
            remaining = decompressor.unused_data


def test_writes_valid_warc_files_with_deduplicated_payloads(spark, tmp_path):
    assert write_deduplicated_archives(
        spark, [*PAGES, *PAGES[:12], (None, "u", "lost")], tmp_path
    ) == len(PAGES)
    records = {
        fields["WARC-Record-ID"]: (fields, block)
        for fields, block in iter_gzip_members(tmp_path)
    }
    references = {}
    for fields, block in records.values():
        page_id = int(fields["WARC-Capture-ID"])
        stored_payload = block.partition(b"\r\n\r\n")[2]
        assert int(fields["Content-Length"]) == len(block)
        assert fields["WARC-Block-Digest"] == digest(block)
        assert fields["WARC-Payload-Digest"] == digest(PAYLOADS[page_id])
        assert (
            fields["WARC-Date"] == "2025-08-01T00:00:00Z" and fields["WARC-Target-URI"]
        )
        if fields["WARC-Type"] == "response":
            references[page_id] = None
            assert stored_payload == PAYLOADS[page_id]
        else:
            original, _ = records[fields["WARC-Refers-To"]]
            references[page_id] = int(original["WARC-Capture-ID"])
            assert not stored_payload and fields["WARC-Profile"].endswith(
                "identical-payload-digest"
            )
            assert fields["WARC-Refers-To-Target-URI"] == original["WARC-Target-URI"]
    assert references == get_expected_references(0)
    with pytest.raises(FileExistsError):
        write_deduplicated_archives(spark, PAGES, tmp_path)


def test_archives_can_be_deduplicated_further_and_restored(spark, tmp_path):
    first_dir = f"{tmp_path}/first 100%"
    second_dir = f"{tmp_path}/second"
    write_deduplicated_archives(spark, PAGES, first_dir, min_bytes=100)
    assert deduplicate_archives(spark, first_dir, second_dir, min_bytes=1) == len(PAGES)
    for folder, min_bytes in [(first_dir, 100), (second_dir, 1)]:
        restored_df = resolve_revisits(read_archives(spark, folder), "payload")
        assert collect_as_map(restored_df, "capture_id", "payload") == PAYLOADS
        assert collect_as_map(
            restored_df, "capture_id", "refers_to"
        ) == get_expected_references(min_bytes)


def test_reads_third_party_archive_with_orphaned_revisit(spark, tmp_path):
    (tmp_path / "other.warc").write_bytes(
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
        b"WARC/1.0\r\nwarc-type: revisit\r\nWARC-Payload-Digest:\r\n sha1:GONE\r\n"
        b"Content-Length: 0\r\n\r\n\r\n\r\n"
    )
    (orphan,) = resolve_revisits(
        read_archives(spark, str(tmp_path)), "payload"
    ).collect()
    assert (orphan.payload_digest, orphan.payload, orphan.refers_to) == (
        "sha1:GONE",
        None,
        None,
    )


def test_truncated_archive_error_includes_file_name(spark, tmp_path):
    # Intentionally corrupt: the block is shorter than its declared Content-Length.
    record = b"WARC/1.1\r\nContent-Length: 9\r\n\r\nab"
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(record))
    with pytest.raises(PythonException, match="cut.warc.gz"):
        read_archives(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("rows", [None, PAGES, []], ids=["sample", "odd", "empty"])
def test_query_matches_reference_sql(spark, sample, tmp_path, rows):
    dataset = sample if rows is None else Dataset(tmp_path)
    if rows is not None:
        pq.write_table(pages(spark, rows).toArrow(), tmp_path / "pages.parquet")
    result = queries.archived_pages(spark, dataset.folder)
    assert_same_rows(result, run_sql(dataset, "pages", sql.ARCHIVED_PAGES_SQL))
