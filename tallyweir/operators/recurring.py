"""Detect recurring merchants, their billing cadences and their price changes."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    expr,
    lag,
    max_by,
)

from tallyweir.functions.money import safe_divide
from tallyweir.functions.predicates import has_merchant
from tallyweir.functions.times import shift_months
from tallyweir.operators.periods import filter_since
from tallyweir.scaling.frames import skew_aware_join
from tallyweir.scaling.ordered import OrderedGroups
from tallyweir.schema import TXN_KEY

LOOKBACK_MONTHS = 3
MIN_RECURRING_MONTHS = 2
OWNER_MERCHANT_KEY = ["owner_id", "merchant"]

# Inclusive (min, max) number of days between charges for each cadence.
CADENCE_DAY_RANGES = {
    "weekly": (6, 8),
    "fortnightly": (13, 15),
    "monthly": (27, 33),
    "quarterly": (85, 95),
}
MIN_CHARGE_DAYS = 4
MIN_STABLE_CHARGES = 3


def get_recurrence_cutoff(now: datetime) -> datetime:
    """Return the start of the lookback window for recurrence detection."""
    return shift_months(now, -LOOKBACK_MONTHS)


def filter_recent_rows(ledger: DataFrame, now: datetime) -> DataFrame:
    """Return rows posted since the recurrence cutoff, including those dated after `now`."""
    return filter_since(ledger, get_recurrence_cutoff(now))


def compute_merchant_month_stats(ledger: DataFrame, now: datetime) -> DataFrame:
    """Compute the row count and mean absolute amount per owner, merchant and recent month.

    `month_hits` is the number of recent months in which the owner has a row for that merchant.
    """
    return (
        filter_recent_rows(ledger, now)
        .groupBy(*OWNER_MERCHANT_KEY, "month")
        .agg(
            count("*").alias("n"),
            safe_divide(F.sum(F.abs("amount")), count("*")).alias("avg_amt"),
        )
        .withColumn(
            "month_hits", count("*").over(Window.partitionBy(*OWNER_MERCHANT_KEY))
        )
    )


def count_merchant_active_months(ledger: DataFrame, now: datetime) -> DataFrame:
    """Count distinct recent calendar months with activity per owner and non-null merchant."""
    return (
        filter_recent_rows(ledger, now)
        .where("merchant IS NOT NULL")
        .groupBy(*OWNER_MERCHANT_KEY)
        .agg(count_distinct("month").alias("month_hits"))
    )


def flag_recurring(df: DataFrame, active_month_counts: DataFrame) -> DataFrame:
    """Set `recurring` on all rows, of any age, for merchants active in enough recent months.

    `active_month_counts` is the output of `count_merchant_active_months`. Existing flags are never
    cleared. Adds `month_hits`, and `newly_recurring` to mark the rows that changed.
    """
    with_counts = skew_aware_join(df, active_month_counts, OWNER_MERCHANT_KEY).fillna(
        {"month_hits": 0}
    )
    is_recurring = f"month_hits >= {MIN_RECURRING_MONTHS}"
    return with_counts.withColumns(
        {
            "newly_recurring": expr(f"{is_recurring} AND recurring IS NOT TRUE"),
            "recurring": expr(f"{is_recurring} OR recurring"),
        }
    )


def detect_cadences(ledger: DataFrame) -> DataFrame:
    """Find merchants that an owner pays at regular intervals and estimate the next due date.

    At least two thirds of the gaps between charge dates must fall in one of `CADENCE_DAY_RANGES`.
    Rows flagged as transfers are included because bills are often flagged that way. Charges are
    first aggregated by date, which bounds each group to one row per calendar day.
    """
    daily_charges = (
        ledger.where(expr("amount < 0") & has_merchant())
        .groupBy(*OWNER_MERCHANT_KEY, expr("date(posted_at) AS day"))
        .agg(F.sum("amount").alias("amount"))
    )
    previous_day = lag("day").over(
        Window.partitionBy(*OWNER_MERCHANT_KEY).orderBy("day")
    )
    cadence_cases = " ".join(
        f"WHEN 3 * count_if(gap BETWEEN {min_days} AND {max_days}) >= 2 * count(gap) THEN '{cadence}'"
        for cadence, (min_days, max_days) in CADENCE_DAY_RANGES.items()
    )
    median_gap = expr("get(sort_array(collect_list(gap)), int((count(gap) - 1) div 2))")
    return (
        daily_charges.withColumn("gap", datediff("day", previous_day))
        .groupBy(*OWNER_MERCHANT_KEY)
        .agg(
            expr(f"CASE {cadence_cases} END AS cadence"),
            count("*").alias("charge_days"),
            median_gap.alias("median_gap"),
            F.max("day").alias("last_date"),
            date_add(F.max("day"), median_gap).alias("next_due"),
            max_by("amount", "day").alias("last_amount"),
        )
        .where(f"charge_days >= {MIN_CHARGE_DAYS} AND cadence IS NOT NULL")
    )


def detect_price_changes(ledger: DataFrame) -> DataFrame:
    """Find fixed expenses whose price changes after `MIN_STABLE_CHARGES` consecutive equal charges."""
    charges = ledger.where(expr("fixed AND amount < 0") & has_merchant()).selectExpr(
        *TXN_KEY, "merchant", "posted_at", "-amount AS new_price"
    )
    old_price = col("old_price")
    new_price = col("new_price")
    return (
        OrderedGroups.of(charges, OWNER_MERCHANT_KEY, ["posted_at", "txn_id"])
        .trailing("earlier", new_price, MIN_STABLE_CHARGES)
        .rows.withColumn("old_price", array_min("earlier"))
        .where(
            f"size(earlier) = {MIN_STABLE_CHARGES} AND array_max(earlier) = old_price"
        )
        .where(new_price != old_price)
        .select(*TXN_KEY, "merchant", "posted_at", old_price, new_price)
        .withColumn("change_ratio", safe_divide(new_price - old_price, old_price))
    )
