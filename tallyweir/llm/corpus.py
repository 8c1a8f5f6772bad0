"""Shared helpers for cleaning and filtering documents and applying Arrow UDFs to them."""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
)
from pyspark.sql.types import StructType

from tallyweir.llm.arrays import iter_chunk_slices

_PREFILTER_SLOTS = 1 << 22


def sanitize_utf8(text_col: Column | str = "text") -> Column:
    """Return the text as valid UTF-8: nulls become empty and invalid bytes become U+FFFD."""
    return make_valid_utf8(coalesce(text_col, lit("")))


def column_named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def filter_valid_doc_ids(documents: DataFrame) -> DataFrame:
    """Drop rows with a null `doc_id` and cast the column to long."""
    return documents.where("doc_id IS NOT NULL").withColumn(
        "doc_id", col("doc_id").cast("long")
    )


def semi_join_ids(documents: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is in the materialised `ids_df`."""
    return _join_with_prefilter(documents, ids_df, "left_semi").join(
        ids_df, "doc_id", "left_semi"
    )


def anti_join_ids(documents: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return documents whose `doc_id` is not in the materialised `ids_df`, keeping column order."""
    candidates_df = _join_with_prefilter(documents, ids_df, "left_semi").alias(
        "document"
    )
    false_positives_df = candidates_df.join(
        ids_df.alias("id"), expr("document.doc_id = id.doc_id"), "left_anti"
    )
    return _join_with_prefilter(documents, ids_df, "left_anti").union(
        false_positives_df
    )


def clean_labels(labels_df: DataFrame) -> DataFrame:
    """Return one 0/1 `label` per `doc_id`, dropping null, invalid and conflicting labels."""
    label = col("label").cast("int")
    return (
        filter_valid_doc_ids(labels_df)
        .where(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .where("label = highest")
        .drop("highest")
    )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text_col: Column | str
) -> Column:
    """Apply `func` as an Arrow UDF to cache-sized chunks of whole, non-null texts."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk_slice]) for chunk_slice in iter_chunk_slices(texts)]
        )

    return arrow_udf(apply_in_chunks, return_type)(sanitize_utf8(text_col))


def apply_per_group(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Group by `key` and apply `func` to each group. Groups must be of bounded size."""

    def apply(group: pa.Table) -> pa.Table:
        return func(group)

    return df.groupBy(key).applyInArrow(apply, schema)


def apply_per_cogroup(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Like `apply_per_group`, but for two DataFrames cogrouped by `key`."""

    def apply(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return func(left_group, right_group)

    return (
        left_df.groupBy(key).cogroup(right_df.groupBy(key)).applyInArrow(apply, schema)
    )


def compute_num_groups(
    spark: SparkSession, total_size: int, target_group_size: int
) -> int:
    """Return the number of hash groups needed for at most about `target_group_size` per group.

    The result is at least the number of shuffle partitions, to maintain parallelism.
    """
    return max(
        math.ceil(total_size / target_group_size),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def _join_with_prefilter(
    documents: DataFrame, ids_df: DataFrame, how: str
) -> DataFrame:
    """Prefilter documents by `doc_id` hash slot, so only possible matches need to be shuffled.

    Only the occupied hash slots are broadcast, and there are at most `_PREFILTER_SLOTS` of them.
    """
    slot_expr = f"pmod(hash(document.doc_id), {_PREFILTER_SLOTS})"
    occupied_slots_df = (
        ids_df.alias("document")
        .selectExpr(f"{slot_expr} AS slot")
        .distinct()
        .alias("sieve")
    )
    join_condition = expr(f"{slot_expr} = sieve.slot")
    return documents.alias("document").join(
        broadcast(occupied_slots_df), join_condition, how
    )
