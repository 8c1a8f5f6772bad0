"""DataFrame helpers for handling data skew and avoiding re-evaluation of expensive expressions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import array, inline, row_number, struct, xxhash64

from tallyweir.scaling.workspace import materialise_as_table

GROUP_LIMIT_SETTING = "spark.tallyweir.maxGroupRows"
DEFAULT_GROUP_LIMIT = 100_000


def get_group_limit(spark: SparkSession) -> int:
    """Return the maximum rows per group that a single task may process. Never affects results."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def split_by_group_size(
    df: DataFrame, group_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in one task and oversized groups (`None` if there are none).

    Groups are identified by a hash, so a collision may classify a small group as oversized, but
    never the reverse.
    """
    hashed_df = df.withColumn("_group", xxhash64(*group_cols))
    group_sizes = hashed_df.groupBy("_group").count()
    large_groups = materialise_as_table(
        group_sizes.where(f"count > {get_group_limit(df.sparkSession)}")
    )
    if large_groups.isEmpty():
        return df, None
    small_df, large_df = (
        hashed_df.join(large_groups, "_group", how)
        for how in ("left_anti", "left_semi")
    )
    return small_df.drop("_group"), large_df.drop("_group")


def semi_join_on_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` whose `keys` appear in `other_df`.

    The distinct keys are materialised first so that Spark knows their size. It can then filter the
    scan of `df` with a broadcast join if they are small enough, and shuffle only if they are not.
    """
    return df.join(
        materialise_as_table(other_df.select(*keys).distinct()), list(keys), "left_semi"
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based row number in `position`.

    Spark pushes the window limit below the shuffle, so no task receives all of a skewed group.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).where(f"position <= {limit}")


def first_row_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, group_cols, order_by, 1).drop("position")


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to `lookup_df` on `keys` in a way that lets Spark split skewed partitions.

    Adaptive query execution (AQE) splits a skewed join only if both sides read directly from a
    shuffle, and a lookup already aggregated by the join keys would skip its shuffle. Adding a hash
    of the keys to the join key forces that shuffle and gives the sort a well-distributed prefix.
    """
    key_hash = xxhash64(*keys)
    joined_df = df.withColumn("_digest", key_hash).join(
        lookup_df.withColumn("_digest", key_hash), ["_digest", *keys], how
    )
    return joined_df.drop("_digest")


def add_optimiser_barrier(df: DataFrame, *col_names: str) -> DataFrame:
    """Prevent downstream filters and lambdas from re-evaluating expensive columns.

    The optimiser inlines projected expressions into filters, but not a generator's output.
    """
    other_cols = [name for name in df.columns if name not in col_names]
    return df.select(*other_cols, inline(array(struct(*col_names))))


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan that would leave most cores idle, before CPU-heavy text processing."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )
