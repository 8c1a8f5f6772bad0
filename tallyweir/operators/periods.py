"""Time-based ledger filters that support partition pruning and predicate pushdown."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, sequence

from tallyweir.functions.times import (
    month_number_to_label,
    get_month_bounds,
    month_label,
    month_number,
    format_month,
    timestamp_literal,
)


def with_month(ledger: DataFrame) -> DataFrame:
    """Add `month` if it is missing. A stored ledger already has it as its partition column."""
    return (
        ledger
        if "month" in ledger.columns
        else ledger.withColumn("month", month_label())
    )


def list_months(df: DataFrame) -> list[str]:
    """Return the distinct month labels in ascending order."""
    return sorted(
        row.month for row in with_month(df).select("month").distinct().collect()
    )


def list_months_within_days(df: DataFrame, days: int) -> list[str]:
    """Return the labels of all months within `days` days of any row."""
    first_month, last_month = (
        month_number(f"date(posted_at) + {offset}") for offset in (-days, days)
    )
    month_numbers = df.select(
        explode(sequence(first_month, last_month)).alias("number")
    ).distinct()
    return list_months(
        month_numbers.select(month_number_to_label(col("number")).alias("month"))
    )


def is_posted_in_month(month: str) -> Column:
    """Return a predicate for `posted_at` within `month` (start inclusive, end exclusive)."""
    start, end = get_month_bounds(month)
    return (col("posted_at") >= timestamp_literal(start)) & (
        col("posted_at") < timestamp_literal(end)
    )


def filter_by_month(ledger: DataFrame, month: str) -> DataFrame:
    """Return one month's rows. The label prunes partitions, and the time range prunes row groups."""
    return with_month(ledger).where(is_posted_in_month(month) & (col("month") == month))


def filter_since(ledger: DataFrame, start: datetime) -> DataFrame:
    """Return rows posted at or after `start`, including the `month` column."""
    return with_month(ledger).where(
        (col("posted_at") >= timestamp_literal(start))
        & (col("month") >= format_month(start))
    )


def filter_before(ledger: DataFrame, end: datetime) -> DataFrame:
    """Return rows posted before `end`."""
    return ledger.where(col("posted_at") < timestamp_literal(end))
