"""Read bank export files laid out as `<raw folder>/<owner id>/<source>/<name>.csv`.

Executors list the owner folders first, then open only the files that a load requests.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    try_validate_utf8,
    when,
    xxhash64,
)

from tallyweir.functions.times import EPOCH, timestamp_literal
from tallyweir.sources.folders import Folder
from tallyweir.sources.task_files import (
    iter_delivered_files,
    list_entries,
    resolve_filesystem,
)

_LISTING_SCHEMA = "path string, micros long, length long"
_NAMES_PER_BATCH = 10_000
_FILES_PER_BATCH = 32
_FILES_PER_TASK = 2_000


@dataclass(frozen=True)
class RawFolder:
    """Landing folder for exports. If `owner_id` is set, source folders are at the top level."""

    path: str
    owner_id: int | None = None

    def listing(self, spark: SparkSession) -> DataFrame:
        """List all files, regardless of name or size.

        The result matches `schema.EXPORT_FILES`, with `path` instead of `content`. `file_id` is a
        hash of path, modification time and length, so a replaced, corrected or completed file
        gets a new ID. `arrived_at` is in UTC. `owner_id` is null for files outside an owner
        folder. A file whose name is not valid UTF-8 is listed with escapes and cannot be opened;
        an inaccessible folder is listed as if it were a file.
        """
        files_df = _list_files(spark, Folder(spark, self.path).path)
        if self.owner_id is None:
            owner_id = expr("try_cast(regexp_extract(path, '^(-?[0-9]+)/') AS bigint)")
            relative_path = when(
                owner_id.isNotNull(), expr("substr(path, instr(path, '/') + 1)")
            )
        else:
            owner_id = lit(self.owner_id).cast("bigint")
            relative_path = col("path")
        return files_df.select(
            xxhash64("path", "micros", "length").alias("file_id"),
            owner_id.alias("owner_id"),
            coalesce(relative_path, "path").alias("file_path"),
            (timestamp_literal(EPOCH) + expr("micros * INTERVAL 1 MICROSECOND")).alias(
                "arrived_at"
            ),
            "path",
        )

    def read(self, files_df: DataFrame) -> DataFrame:
        """Add each listed file's `content`, or null if it is unreadable or not valid UTF-8."""
        spark = files_df.sparkSession
        folder = Folder(spark, self.path).path

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = resolve_filesystem(folder)

            def read_bytes(path: str) -> bytes | None:
                try:
                    with fs.open_input_stream(
                        f"{root}/{path}", compression=None
                    ) as stream:
                        return stream.read()
                except OSError:
                    return None

            for batch in batches:
                for start in range(0, len(batch), _FILES_PER_BATCH):
                    chunk = batch.slice(start, _FILES_PER_BATCH)
                    contents = [read_bytes(path) for path in chunk["path"].to_pylist()]
                    yield chunk.append_column(
                        "content", pa.array(contents, pa.binary())
                    )

        output_schema = f"{files_df.schema.toDDL()}, content binary"
        # Size partitions by file count, not bytes: the paths are tiny compared to the files.
        num_partitions = max(
            spark.sparkContext.defaultParallelism, files_df.count() // _FILES_PER_TASK
        )
        contents_df = files_df.repartition(num_partitions, "file_id").mapInArrow(
            read_files, output_schema
        )
        return contents_df.withColumn(
            "content", try_validate_utf8(col("content").cast("string"))
        )


def _list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the top level of `folder` in one task, then list each entry recursively in parallel."""

    def list_top_level(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_filesystem(folder)
        paths = [entry.path for entry in list_entries(fs, root)]
        yield pa.record_batch({"path": pa.array(paths, pa.string())})

    def list_recursively(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_filesystem(folder)
        file_infos = (
            entry
            for batch in batches
            for top_level_entry in fs.get_file_info(batch["path"].to_pylist())
            for entry in iter_delivered_files(fs, top_level_entry)
        )
        while entries := list(islice(file_infos, _NAMES_PER_BATCH)):
            yield pa.record_batch(
                {
                    "path": [entry.path.removeprefix(f"{root}/") for entry in entries],
                    "micros": [(entry.mtime_ns or 0) // 1000 for entry in entries],
                    "length": [entry.size or 0 for entry in entries],
                }
            )

    top_level_df = spark.range(1, numPartitions=1).mapInArrow(
        list_top_level, "path string"
    )
    top_level_df = top_level_df.repartition(
        spark.sparkContext.defaultParallelism, "path"
    )
    return top_level_df.mapInArrow(list_recursively, _LISTING_SCHEMA)
