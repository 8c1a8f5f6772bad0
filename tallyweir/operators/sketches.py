"""Single-pass approximate aggregates over all owners. Fixed-size sketches keep shuffles small."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    kll_sketch_agg_bigint,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyweir.functions.money import cents
from tallyweir.functions.predicates import (
    category_label,
    has_merchant,
    is_expense,
    is_real,
)
from tallyweir.operators.periods import with_month
from tallyweir.scaling.workspace import materialise
from tallyweir.schema import MONEY_TYPE

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2^14 registers give distinct counts a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# This many samples per level keeps the quantile rank error below 0.1% of the rows.
_QUANTILE_SKETCH_SIZE = 4000
# Merchants are sketched in buckets, so that no task merges a sketch from every input split.
_NUM_PARTITIONS = 512


def estimate_distinct_activity(ledger: DataFrame) -> DataFrame:
    """Estimate distinct owners and merchants per category and month, plus an `all` month rollup.

    The rollup merges the monthly sketches instead of rescanning the ledger.
    """
    monthly_sketches = (
        with_month(ledger.where(is_real()))
        .groupBy(category_label(), "month")
        .agg(
            count("*").alias("n"),
            _build_hll_sketch("owner_id").alias("owners"),
            _build_hll_sketch("merchant").alias("merchants"),
        )
    )
    return (
        monthly_sketches.withColumn("month", expr("explode(array(month, 'all'))"))
        .groupBy("category", "month")
        .agg(
            F.sum("n").alias("n"),
            hll_sketch_estimate(hll_union_agg("owners")).alias("approx_owners"),
            hll_sketch_estimate(hll_union_agg("merchants")).alias("approx_merchants"),
        )
    )


def estimate_spend_quantiles(ledger: DataFrame) -> DataFrame:
    """Estimate the `QUANTILES` of absolute expense amounts per category and month.

    The sketch stores integer cents, so every estimate is an amount that occurs in the group.
    """
    sketch = kll_sketch_agg_bigint(-cents(), _QUANTILE_SKETCH_SIZE).alias("sketch")
    expenses = with_month(ledger.where(is_expense()))
    monthly_sketches = expenses.groupBy(category_label(), "month").agg(
        count("*").alias("n"), sketch
    )
    quantile_exprs = [
        f"cast(kll_sketch_get_quantile_bigint(sketch, {quantile}D) * 0.01 AS {MONEY_TYPE}) AS {name}"
        for name, quantile in QUANTILES.items()
    ]
    return monthly_sketches.selectExpr("category", "month", "n", *quantile_exprs)


def estimate_frequent_merchants(
    ledger: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Estimate row counts for merchants with at least `min_share` of non-transfer merchant rows.

    Computes the top k merchants per bucket of input partitions and sums their counts. The
    threshold is set 10% below `min_share`, which covers the sketch and top-k truncation error.
    """
    k = math.ceil(25 / min_share)
    top_k_agg = expr(f"approx_top_k(merchant, {k}, {2 * k}) AS top")
    partial_counts = materialise(
        ledger.where(is_real() & has_merchant())
        .withColumn("part", spark_partition_id() % _NUM_PARTITIONS)
        .groupBy("part")
        .agg(top_k_agg, count("*").alias("n"))
    )
    total_rows = partial_counts.agg(F.sum("n")).first()[0] or 0
    return (
        partial_counts.selectExpr("inline(top) AS (merchant, n)")
        .groupBy("merchant")
        .agg(
            F.sum("n").alias("approx_rows"),
            lit(total_rows).cast("bigint").alias("total_rows"),
        )
        .where(col("approx_rows") >= 0.9 * min_share * total_rows)
    )


def _build_hll_sketch(col_name: str) -> Column:
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    return hll_sketch_agg(
        when(isnotnull(col_name), xxhash64(col_name)), _HLL_LG_CONFIG_K
    )
