"""Spending reports: budget vs. actual, month-over-month change, and fixed vs. variable costs."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from tallyweir.functions.money import safe_divide, sum_where
from tallyweir.functions.predicates import category_label, is_expense
from tallyweir.functions.times import month_number_to_label, month_number
from tallyweir.operators.periods import with_month
from tallyweir.operators.recurring import flag_recurring, count_merchant_active_months
from tallyweir.schema import MONEY_SUM_TYPE, OWNER_MONTH

OWNER_CATEGORY = ["owner_id", "category"]


def compute_monthly_spend(ledger: DataFrame) -> DataFrame:
    """Sum absolute expense amounts per owner, category and `month_number`."""
    return (
        ledger.where(is_expense())
        .groupBy("owner_id", category_label(), month_number().alias("month_number"))
        .agg(F.sum(F.abs("amount")).alias("spend"))
    )


def compute_budget_vs_actual(ledger: DataFrame, budgets: DataFrame) -> DataFrame:
    """Compare each budget with actual spend for every month in which its owner has transactions."""
    category_spend = (
        with_month(ledger)
        .groupBy(*OWNER_MONTH, "category")
        .agg(sum_where(is_expense(), F.abs("amount")).alias("spent"))
    )
    map_entry = when(col("category").isNotNull(), struct("category", "spent"))
    monthly_spend = category_spend.groupBy(*OWNER_MONTH).agg(
        map_from_entries(collect_list(map_entry)).alias("all")
    )
    return (
        monthly_spend.join(
            budgets.withColumnRenamed("monthly_amount", "budget"), "owner_id"
        )
        .withColumn("spent", coalesce(try_element_at("all", "category"), lit(0)))
        .selectExpr(
            *OWNER_MONTH,
            "category",
            "budget",
            "spent",
            f"cast(budget - spent AS {MONEY_SUM_TYPE}) AS remaining",
            "spent > budget AS over_budget",
        )
    )


def compute_fixed_vs_variable(ledger: DataFrame, now: datetime) -> DataFrame:
    """Split each owner's monthly expenses into fixed, other recurring and variable spend."""
    expenses = flag_recurring(
        ledger.where(is_expense()), count_merchant_active_months(ledger, now)
    )
    is_fixed = expr("fixed IS TRUE")
    is_recurring = expr("recurring IS TRUE")
    abs_amount = F.abs("amount")
    fixed_spend = sum_where(is_fixed, abs_amount)
    return (
        with_month(expenses)
        .groupBy(*OWNER_MONTH)
        .agg(
            fixed_spend.alias("fixed_spend"),
            sum_where(~is_fixed & is_recurring, abs_amount).alias("recurring_spend"),
            sum_where(~is_fixed & ~is_recurring, abs_amount).alias("variable_spend"),
            safe_divide(fixed_spend, F.sum(abs_amount)).alias("fixed_share"),
        )
    )


def compute_month_over_month(ledger: DataFrame) -> DataFrame:
    """Compare category spend with the prior month, the prior three-month mean and year to date."""
    month_window = Window.partitionBy(*OWNER_CATEGORY).orderBy("month_number")
    year_window = Window.partitionBy(*OWNER_CATEGORY, expr("month_number div 12"))

    def sum_trailing_spend(months: int) -> Column:
        trailing_sum = F.sum("spend").over(month_window.rangeBetween(-months, -1))
        return coalesce(trailing_sum, lit(0)).cast(MONEY_SUM_TYPE)

    previous_spend = sum_trailing_spend(1)
    return compute_monthly_spend(ledger).select(
        *OWNER_CATEGORY,
        month_number_to_label(col("month_number")).alias("month"),
        "spend",
        previous_spend.alias("previous_spend"),
        safe_divide(col("spend") - previous_spend, previous_spend).alias(
            "change_ratio"
        ),
        safe_divide(sum_trailing_spend(3), lit(3)).alias("trailing_mean"),
        F.sum("spend")
        .over(year_window.orderBy("month_number"))
        .cast(MONEY_SUM_TYPE)
        .alias("year_to_date"),
    )
