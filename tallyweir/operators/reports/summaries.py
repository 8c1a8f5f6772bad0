"""Summary metrics: income, expenses, refunds, net and transfers.

The monthly report and the dashboard use different definitions. Both are kept so that published
figures stay comparable. The report excludes inflows whose refund status is unknown because of a
missing category. The dashboard includes them, but double-counts a negative refund as both a refund
and an expense. `find_report_dashboard_gaps` quantifies both discrepancies.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, lit, row_number

from tallyweir.functions.money import money_sum, sum_where
from tallyweir.functions.predicates import (
    in_refund_category,
    is_expense,
    is_real,
    is_transfer,
)
from tallyweir.functions.times import month_number
from tallyweir.operators.periods import filter_by_month, with_month
from tallyweir.scaling.frames import top_n_per_group
from tallyweir.schema import MONEY_SUM_TYPE, OWNER_MONTH

TREND_MONTHS = 6
FLOW_COLUMNS = ("income", "expenses", "refunds", "net")


def compute_dashboard_summary(ledger: DataFrame) -> DataFrame:
    """Compute the eight dashboard metrics per owner and month. Supports streaming input."""
    is_refund = in_refund_category()
    return _summarise_by_month(
        ledger, is_income=expr("amount > 0") & ~is_refund, is_refund=is_refund
    )


def compute_report_summary(ledger: DataFrame) -> DataFrame:
    """Compute the eight monthly report metrics per owner and month."""
    is_inflow = expr("amount > 0")
    return _summarise_by_month(
        ledger,
        is_income=is_inflow & _is_known_non_refund(),
        is_refund=is_inflow & in_refund_category(),
    )


def compute_report_summary_for_month(ledger: DataFrame, month: str) -> DataFrame:
    """Run `compute_report_summary` for one month, zero-filling owners with no rows in it."""
    summary = compute_report_summary(filter_by_month(ledger, month))
    owners = ledger.select("owner_id").distinct().withColumn("month", lit(month))
    return owners.join(summary, OWNER_MONTH, "left").fillna(0)


def trend(summary: DataFrame, months: int = TREND_MONTHS) -> DataFrame:
    """Return each owner's latest summary months, numbered oldest first. Gaps are not filled."""
    latest_months = top_n_per_group(summary, ["owner_id"], [desc("month")], months)
    position = row_number().over(Window.partitionBy("owner_id").orderBy("month"))
    return latest_months.select(*OWNER_MONTH, position.alias("position"), *FLOW_COLUMNS)


def list_available_months(summary: DataFrame) -> DataFrame:
    """List each owner's months in a summary, numbered in ascending order."""
    position = row_number().over(Window.partitionBy("owner_id").orderBy("month"))
    return summary.select(*OWNER_MONTH, position.alias("position"))


def opening_view(summary: DataFrame, current_month: str) -> DataFrame:
    """Return each owner's summary for the current month, falling back to their latest month."""
    owner_window = Window.partitionBy("owner_id")
    priority_window = owner_window.orderBy(col("month") != current_month, desc("month"))
    return (
        summary.withColumn("months_available", count("*").over(owner_window))
        .withColumn("place", row_number().over(priority_window))
        .where("place = 1")
        .select("owner_id", "months_available", *summary.drop("owner_id").columns)
    )


def compute_annual_summary(summary: DataFrame) -> DataFrame:
    """Roll up a monthly summary by calendar year and find the month with the highest expenses."""
    return summary.groupBy("owner_id", expr("int(left(month, 4)) AS year")).agg(
        count("*").alias("active_months"),
        *(money_sum(name).alias(name) for name in (*FLOW_COLUMNS, "transfer_amount")),
        expr("min(struct(expenses, month)).month AS costliest_month"),
    )


def find_report_dashboard_gaps(ledger: DataFrame) -> DataFrame:
    """Find months where the report or dashboard net differs from the sum of non-transfer rows."""
    is_unclassified_inflow = expr("amount > 0") & _is_known_non_refund().isNull()
    return (
        with_month(ledger.where(is_real()))
        .groupBy(*OWNER_MONTH)
        .agg(
            money_sum().alias("real_total"),
            sum_where(is_unclassified_inflow).alias("dropped_inflow"),
            sum_where(expr("amount < 0") & in_refund_category()).alias(
                "negative_refunds"
            ),
        )
        .where("dropped_inflow != 0 OR negative_refunds != 0")
        .selectExpr(
            "*",
            f"cast(real_total - dropped_inflow AS {MONEY_SUM_TYPE}) AS report_net",
            f"cast(real_total + negative_refunds AS {MONEY_SUM_TYPE}) AS dashboard_net",
        )
    )


def find_restatements(ledger: DataFrame) -> DataFrame:
    """Find months with late-arriving rows, given that reports run on the 1st of the next month."""
    is_late = month_number("imported_at") > month_number("posted_at")
    return (
        with_month(ledger)
        .groupBy(*OWNER_MONTH)
        .agg(
            count_if(is_late).alias("late_rows"),
            count_if(~is_late).alias("on_time_rows"),
            sum_where(is_expense() & ~is_late).alias("reported_expenses"),
            sum_where(is_expense()).alias("final_expenses"),
            F.max("imported_at").alias("last_imported_at"),
        )
        .where("late_rows > 0")
    )


def _is_known_non_refund() -> Column:
    """Return true for non-refunds, or null if a null category or subcategory makes it ambiguous."""
    return expr("category != 'Income' OR subcategory != 'Refunds'")


def _summarise_by_month(
    ledger: DataFrame, is_income: Column, is_refund: Column
) -> DataFrame:
    is_real_row = is_real()
    is_transfer_row = is_transfer()
    income = sum_where(is_real_row & is_income)
    refunds = sum_where(is_real_row & is_refund)
    expenses = sum_where(is_expense())
    return (
        with_month(ledger)
        .groupBy(*OWNER_MONTH)
        .agg(
            income.alias("income"),
            expenses.alias("expenses"),
            refunds.alias("refunds"),
            (income + expenses + refunds).cast(MONEY_SUM_TYPE).alias("net"),
            count_if(is_transfer_row).alias("transfer_count"),
            sum_where(is_transfer_row, F.abs("amount")).alias("transfer_amount"),
            count("*").alias("total_rows"),
            count_if(is_real_row).alias("real_rows"),
        )
    )
