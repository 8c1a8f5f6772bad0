"""Data profiling for the unfiltered ledger, including transfers and refunds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    size,
    when,
    year,
)

from tallyweir.functions.money import sum_where
from tallyweir.operators.periods import is_posted_in_month, with_month
from tallyweir.schema import OWNER_MONTH


def gross_by_year_month(ledger: DataFrame) -> DataFrame:
    """Compute the row count, inflow and outflow per owner, year and month."""
    return (
        with_month(ledger)
        .groupBy(*OWNER_MONTH)
        .agg(
            count("*").alias("n"),
            sum_where(expr("amount > 0")).alias("inflow"),
            sum_where(expr("amount < 0")).alias("outflow"),
        )
        .withColumns({"year": expr("left(month, 4)"), "month": expr("right(month, 2)")})
        .select("owner_id", "year", "month", "n", "inflow", "outflow")
    )


def profile(ledger: DataFrame, month: str) -> DataFrame:
    """Profile each owner's time span, and one month selected both by label and by timestamp range.

    In a stored ledger the label is the partition value, so a mismatch between the two reveals rows
    written to the wrong partition.
    """
    in_range = is_posted_in_month(month)
    posted_at_in_range = when(in_range, col("posted_at"))
    return (
        with_month(ledger)
        .groupBy("owner_id")
        .agg(
            F.min("posted_at").alias("first_at"),
            F.max("posted_at").alias("last_at"),
            count("*").alias("total_rows"),
            *_flow_aggs("label", col("month") == month),
            *_flow_aggs("range", in_range),
            F.min(posted_at_in_range).alias("month_first_at"),
            F.max(posted_at_in_range).alias("month_last_at"),
            size(collect_set(year(posted_at_in_range)))
            .cast("bigint")
            .alias("distinct_years"),
            size(collect_set(F.month(posted_at_in_range)))
            .cast("bigint")
            .alias("distinct_months"),
        )
    )


def _flow_aggs(prefix: str, condition: Column) -> list[Column]:
    return [
        count_if(condition).alias(f"{prefix}_rows"),
        F.sum(when(condition, expr("greatest(amount, 0)"))).alias(f"{prefix}_inflow"),
        F.sum(when(condition, expr("least(amount, 0)"))).alias(f"{prefix}_outflow"),
    ]
