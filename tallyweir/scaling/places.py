"""Select stored rows by their position in a Parquet file to avoid shuffling full rows.

A job selects rows using only a few columns and records their positions in a bitmap, at one bit per
row. A second scan of the same files then fetches the full rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from tallyweir.scaling.workspace import materialise_as_table

ROW_POSITION_COLUMNS = ["_in_file", "_at_row"]

# A block is 64 words of 64 bits. This many blocks take about 50 MB and cover 400 million rows.
_BROADCAST_BLOCKS = 100_000
_BLOCK = "_at_row div 4096"
_WORD = "int(_at_row div 64 % 64)"
_BIT = "int(_at_row % 64)"


def with_row_positions(scan_df: DataFrame, *partition_cols: str) -> DataFrame:
    """Add `ROW_POSITION_COLUMNS` to a scan of Spark-written files partitioned by `partition_cols`."""
    file_hash = xxhash64(*partition_cols, "_metadata.file_name")
    return scan_df.withColumns(
        dict(zip(ROW_POSITION_COLUMNS, [file_hash, col("_metadata.row_index")]))
    )


def get_row_position_columns(df: DataFrame) -> list[str]:
    """Return the `ROW_POSITION_COLUMNS` present in `df`, if any."""
    return [name for name in ROW_POSITION_COLUMNS if name in df.columns]


@dataclass(frozen=True)
class RowSet:
    """Row positions stored as bitmaps. Uses a broadcast join if `small`, else a shuffle join."""

    blocks: DataFrame
    small: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        *label_cols: str,
        noting: Sequence[str] = (),
        small: bool = False,
    ) -> "RowSet":
        """Build a set from the row positions in `df`.

        With `label_cols`, builds one set per distinct value, which can be selected with `where`.
        Each block also stores the minimum of each column in `noting`, such as its partition.
        """
        block_keys = [*label_cols, "_in_file", "_block"]
        min_aggs = [F.min(name).alias(name) for name in noting]
        words_expr = "transform(sequence(0, 63), word -> coalesce(try_element_at(_words, word), 0L))"
        blocks_df = (
            df.selectExpr(
                *label_cols,
                *noting,
                *ROW_POSITION_COLUMNS,
                f"{_BLOCK} AS _block",
                f"{_WORD} AS _word",
            )
            .groupBy(*block_keys, "_word")
            .agg(expr(f"bit_or(shiftleft(1L, {_BIT})) AS _bits"), *min_aggs)
            .groupBy(*block_keys)
            .agg(
                expr("map_from_entries(collect_list(struct(_word, _bits))) AS _words"),
                *min_aggs,
            )
            .selectExpr(*block_keys, *noting, "explode(array(_words)) AS _words")
        )
        return cls(blocks_df.withColumn("_words", expr(words_expr)), small)

    @classmethod
    def stored(
        cls, df: DataFrame, *label_cols: str, noting: Sequence[str] = ()
    ) -> "RowSet":
        """Like `of`, but materialise the bitmaps and set `small` from the block count."""
        blocks_df = materialise_as_table(cls.of(df, *label_cols, noting=noting).blocks)
        return cls(blocks_df, blocks_df.count() <= _BROADCAST_BLOCKS)

    def where(self, condition: str) -> "RowSet":
        """Filter the set by a SQL condition on its label columns."""
        return replace(self, blocks=self.blocks.where(condition))

    def mark(self, df: DataFrame, name: str) -> DataFrame:
        """Add a boolean column `name` indicating whether each row's position is in the set."""
        blocks_df = self.blocks.select("_in_file", "_block", "_words")
        return (
            df.withColumn("_block", expr(_BLOCK))
            .join(
                broadcast(blocks_df) if self.small else blocks_df,
                ["_in_file", "_block"],
                "left",
            )
            .select(
                *df.columns, expr(f"bit_get(_words[{_WORD}], {_BIT}) <=> 1").alias(name)
            )
        )

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose positions are in the set."""
        return self.mark(df, "_in_set").where("_in_set").drop("_in_set")

    def omit(self, df: DataFrame) -> DataFrame:
        """Return the rows whose positions are not in the set."""
        return self.mark(df, "_in_set").where("NOT _in_set").drop("_in_set")


def fetch_selected_rows(df: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Return the rows of `selected_df`, which must be a subset of `df`.

    If `df` has row positions, only the columns used to make the selection are shuffled.
    """
    return (
        RowSet.stored(selected_df).keep(df)
        if get_row_position_columns(df)
        else selected_df
    )


def sieve(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join `df` to `other_df` on a 32-bit hash of `keys`. May return false positives."""
    key_hash = xxhash64(*(col(name).cast(df.schema[name].dataType) for name in keys))
    hashes_df = other_df.select(key_hash.alias("_digest")).distinct()
    # Force a sort-merge join: Spark would estimate the size from the compressed source files and
    # broadcast millions of hashes.
    hashes_df = hashes_df.select(F.hash("_digest").alias("_slot")).hint("merge")
    matched_df = df.withColumn("_slot", F.hash(key_hash)).join(
        hashes_df, "_slot", "left_semi"
    )
    return matched_df.drop("_slot")
