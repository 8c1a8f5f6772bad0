"""Storage for a tokenised corpus as Parquet list columns that support selective reads.

    <folder>/tokens/   doc_id, shard, shard_start, n_tokens, ids; files and rows sorted by doc_id
    <folder>/shards/   shard, start, n_tokens: each file's range in the global token stream

Row groups and pages are kept small and have page indexes. Because `doc_id` and `shard_start` are
sorted, predicate pushdown on documents or token positions skips unrelated files, row groups and
pages. Metadata queries never read the `ids` column.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, least, lit, struct

from tallyweir.llm.corpus import filter_valid_doc_ids, sanitize_utf8
from tallyweir.llm.tokens import Vocabulary

_TOKENS_SCHEMA = (
    "doc_id long, shard int, shard_start long, n_tokens long, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, start long, n_tokens long"


@dataclass(frozen=True)
class StorageLayout:
    """Parquet encoding for token ids, and the row group and page sizes used for data skipping.

    Dictionary encoding suits natural text, where a few ids dominate. Delta encoding suits
    sequential ids, and is always used for the metadata columns.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256
    compression: str = "zstd"

    def writer_options(self) -> dict[str, object]:
        """Return the Spark Parquet writer options for this layout."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"Unknown encoding: {self.encoding}")
        return {
            "compression": self.compression,
            # The v2 writer uses bit-packed delta encoding for integers without a dictionary.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": min(16, self.page_rows),
        }


class TokenStore:
    """A write-once token store. It is complete once its `shards` table has been written."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def write(
        self,
        documents: DataFrame,
        vocabulary: Vocabulary,
        layout: StorageLayout = StorageLayout(),
    ) -> None:
        """Tokenise each full text, append the end-of-document id, and write sorted by `doc_id`.

        Null or empty text produces only the end-of-document id. Rows with a null `doc_id` are
        dropped; rows with a duplicate one are all stored, ordered by text. Other columns are
        ignored, and empty input produces an empty store.
        """
        encode = vocabulary.encoder(self._spark)

        def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shard = TaskContext.get().partitionId()
            tokens_written = 0
            for batch, ids in encode(batches):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "shard": np.full(len(batch), shard, np.int32),
                        "shard_start": tokens_written + ids.offsets[:-1],
                        "n_tokens": ids.lengths,
                        "ids": ids.to_lists(),
                    }
                )
                tokens_written += len(ids.values)

        # Texts are smaller than their token ids, so sort before encoding to shuffle less data.
        texts_df = filter_valid_doc_ids(documents).select(
            "doc_id", sanitize_utf8().alias("text")
        )
        sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions(
            "doc_id", "text"
        )
        writer = sorted_df.mapInArrow(encode_shard, _TOKENS_SCHEMA).write
        writer.options(**layout.writer_options()).parquet(f"{self._folder}/tokens")

        shard_sizes_df = (
            self._tokens().groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
        )
        start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
        shards_df = shard_sizes_df.select("shard", start.alias("start"), "n_tokens")
        shards_df.write.parquet(f"{self._folder}/shards")

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

        Filters on `doc_id` are pushed down to the page indexes.
        """
        return self._placed(self._tokens())

    def metadata(self) -> DataFrame:
        """Return the same rows as `documents`, without reading the `ids` column."""
        return self.documents().drop("ids")

    def token_range(self, start: int, end: int) -> DataFrame:
        """Return the token ids at global positions `[start, end)` as per-document slices."""
        overlapping_df = self._shards().where(
            f"start < {end} AND start + n_tokens > {start}"
        )
        shard_offset = struct("shard", "start")
        first, last = overlapping_df.agg(
            F.min(shard_offset), F.max(shard_offset)
        ).first()
        if first is None or end <= start:
            return self.documents().limit(0)
        tokens_df = self._tokens().where(
            f"shard BETWEEN {first.shard} AND {last.shard}"
            f" AND (shard < {last.shard} OR shard_start < {end - last.start})"
        )
        preceding_df = tokens_df.where(
            f"shard = {first.shard} AND shard_start <= {start - first.start}"
        )
        first_doc_start = preceding_df.agg(F.max("shard_start")).first()[0] or 0
        tokens_df = self._placed(
            tokens_df.where(
                f"shard > {first.shard} OR shard_start >= {first_doc_start}"
            )
        )
        slice_start = greatest("start", lit(start))
        length = least(col("start") + col("n_tokens"), lit(end)) - slice_start
        ids = F.slice(
            "ids", (slice_start - col("start") + 1).cast("int"), length.cast("int")
        )
        return tokens_df.select("doc_id", slice_start, length, ids).toDF(
            *tokens_df.columns
        )

    def _placed(self, tokens_df: DataFrame) -> DataFrame:
        # Small enough to broadcast: one row per shuffle partition of the job that wrote the store.
        shard_offsets_df = broadcast(self._shards().select("shard", "start"))
        return tokens_df.join(shard_offsets_df, "shard").selectExpr(
            "doc_id", "start + shard_start AS start", "n_tokens", "ids"
        )

    def _tokens(self) -> DataFrame:
        return self._read("tokens", _TOKENS_SCHEMA)

    def _shards(self) -> DataFrame:
        return self._read("shards", _SHARDS_SCHEMA)

    def _read(self, table: str, schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(f"{self._folder}/{table}")
