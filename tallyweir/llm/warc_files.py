"""Read and write WARC 1.1 archives (ISO 28500), one file per task and one record at a time.

A *record* is a row with `RECORD_COLUMNS`. Executors access the files through Arrow's file systems:
a shared mount, HDFS, S3 or GCS.
"""

import gzip
import io
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    lit,
    lpad,
    octet_length,
    regexp_extract_all,
    sha1,
    transform,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyweir.sources.folders import Folder
from tallyweir.sources.task_files import resolve_filesystem, writing

# Maps record columns to WARC header fields. The first is an extension specific to this library.
WARC_HEADER_FIELDS = {
    "capture_id": "WARC-Capture-ID",
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to_id": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
}
RECORD_COLUMNS = (*WARC_HEADER_FIELDS, "http_head", "payload")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HEADER_TERMINATOR = b"\r\n\r\n"
_READ_SCHEMA = pa.schema(
    {
        name: pa.string() if name in WARC_HEADER_FIELDS else pa.binary()
        for name in RECORD_COLUMNS
    }
)
_BATCH_BYTES = 4 << 20


def sha1_digest(data: Column | str) -> Column:
    """Return the SHA-1 digest in WARC header format: `sha1:` followed by 32 Base32 characters."""
    hex_chunks = regexp_extract_all(sha1(data), lit(".{10}"), 0)
    base32hex = array_join(
        transform(hex_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0")), ""
    )
    base32 = translate(
        base32hex,
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )
    return concat(lit("sha1:"), base32)


def write_archives(records: DataFrame, folder: str, compression_level: int = 3) -> int:
    """Write each partition as `part-<n>.warc.gz`, with one gzip member per record.

    Headers are regenerated with the current block's length and digest. A file gets its final name
    only when complete, so a retried task leaves exactly one file. The folder must not already
    contain archives. Returns the number of records written.
    """
    target = Folder(records.sparkSession, folder)
    if target.matching("*.warc.gz"):
        raise FileExistsError(f"{target.path} already holds archives")
    target.create()
    block = concat("http_head", coalesce("payload", lit(b"")))
    header_values = {
        field: col(name).cast("string") for name, field in WARC_HEADER_FIELDS.items()
    } | {
        "WARC-Profile": when(col("record_type") == "revisit", REVISIT_PROFILE),
        "WARC-Block-Digest": sha1_digest(block),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(block).cast("string"),
    }
    header_lines = [
        concat(lit(f"{field}: "), value) for field, value in header_values.items()
    ]
    header = concat_ws("\r\n", lit("WARC/1.1"), *header_lines).cast("binary")
    serialised = concat(header, lit(_HEADER_TERMINATOR), block, lit(_HEADER_TERMINATOR))
    write_partition = partial(_write_file, folder=target.path, level=compression_level)
    record_counts = records.select(serialised.alias("record")).mapInArrow(
        write_partition, "n long"
    )
    return record_counts.agg(F.sum("n")).first()[0] or 0


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records from all `.warc` and `.warc.gz` files in a folder.

    For responses, `payload_digest` is recomputed from the payload. For revisits, it comes from the
    header and `payload` is null. A corrupt or truncated file fails the job with an error naming it.
    """
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    records = (
        reader.load(folder)
        .select("path")
        .mapInArrow(_read_files, from_arrow_schema(_READ_SCHEMA))
    )
    return records.withColumns(
        {
            "capture_id": col("capture_id").try_cast("long"),
            "payload_digest": coalesce(sha1_digest("payload"), "payload_digest"),
        }
    )


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, level: int
) -> Iterator[pa.RecordBatch]:
    batch = next(batches, None)
    count = 0
    task_context = TaskContext.get()
    if batch is None:
        return
    filesystem, path = resolve_filesystem(
        f"{folder}/part-{task_context.partitionId():05d}.warc.gz"
    )
    with writing(filesystem, path) as stream:
        while batch is not None:
            for record in batch["record"]:
                stream.write(gzip.compress(record.as_py(), level, mtime=0))
            count, batch = count + len(batch), next(batches, None)
    yield pa.record_batch({"n": [count]})


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
        for row in _read_file(uri):
            rows.append(row)
            buffered_bytes += sum(len(value) for value in row.values() if value)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _READ_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _READ_SCHEMA)


def _read_file(uri: str) -> Iterator[dict]:
    filesystem, path = resolve_filesystem(uri)
    with filesystem.open_input_stream(path, compression="detect") as stream:
        try:
            for fields, block in _parse_records(io.BufferedReader(stream, 1 << 16)):
                row = {
                    column: fields.get(field.lower())
                    for column, field in WARC_HEADER_FIELDS.items()
                }
                head, separator, payload = block.partition(_HEADER_TERMINATOR)
                if row["record_type"] == "response":
                    yield {**row, "http_head": head + separator, "payload": payload}
                elif row["record_type"] == "revisit":
                    yield {**row, "http_head": block, "payload": None}
        except (OSError, KeyError, ValueError) as error:
            raise ValueError(f"Damaged archive {uri}: {error}") from error


def _parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError("a record does not start with its version")
        fields, name = {}, ""
        while (line := stream.readline()).strip():
            if line[:1] in b" \t":
                fields[name] = (
                    f"{fields[name]} {line.strip().decode(errors='replace')}".lstrip()
                )
            else:
                raw_name, _, value = line.partition(b":")
                name = raw_name.decode(errors="replace").lower()
                fields[name] = value.strip().decode(errors="replace")
        length = int(fields["content-length"])
        if len(block := stream.read(length)) != length:
            raise ValueError("a record is cut off")
        yield fields, block
