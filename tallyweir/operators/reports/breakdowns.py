"""Monthly breakdowns of non-transfer transactions by category and merchant."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_distinct,
    expr,
    row_number,
    when,
)

from tallyweir.functions.money import money_sum, safe_divide
from tallyweir.functions.predicates import category_label, in_refund_category, is_real
from tallyweir.operators.periods import with_month
from tallyweir.scaling.frames import top_n_per_group
from tallyweir.schema import OWNER_MONTH

TOP_MERCHANTS_LIMIT = 20
TOP_REFUND_MERCHANTS = 10


def aggregate_by_category(ledger: DataFrame) -> DataFrame:
    """Compute the signed `total` and row count per owner, month and category. Supports streaming."""
    return _aggregate_totals_by(ledger, category_label())


def compute_category_totals(ledger: DataFrame) -> DataFrame:
    """Build the report's category table, ranked per owner and month with the highest spend first."""
    position = row_number().over(
        Window.partitionBy(*OWNER_MONTH).orderBy("total", "category")
    )
    return aggregate_by_category(ledger).drop("n").withColumn("position", position)


def get_top_merchants(ledger: DataFrame, limit: int = TOP_MERCHANTS_LIMIT) -> DataFrame:
    """Build the report's merchant table from the lowest signed totals per owner and month."""
    order_by = ["total", asc_nulls_last("merchant")]
    ranked = top_n_per_group(
        _aggregate_totals_by(ledger, col("merchant")), OWNER_MONTH, order_by, limit
    )
    return ranked.select(*OWNER_MONTH, "position", "merchant", "total", "n")


def compute_category_breakdown(ledger: DataFrame) -> DataFrame:
    """Compute dashboard category totals. `refund_group` is true if any row in the group is a refund."""
    return _aggregate_totals_by(ledger, col("category"), _refund_group_agg())


def compute_merchant_breakdown(ledger: DataFrame) -> DataFrame:
    """Compute the same aggregates as `compute_category_breakdown`, grouped by non-null merchant."""
    return _aggregate_totals_by(
        ledger.where("merchant IS NOT NULL"), col("merchant"), _refund_group_agg()
    )


def compute_expense_distribution(ledger: DataFrame) -> DataFrame:
    """Compute the spend and monthly share of each net-negative category, excluding refund groups."""
    month_spend = F.sum("spend").over(Window.partitionBy(*OWNER_MONTH))
    return (
        compute_category_breakdown(ledger)
        .where("total < 0 AND NOT refund_group")
        .selectExpr(*OWNER_MONTH, "category", "-total AS spend")
        .withColumn("share", safe_divide(col("spend"), month_spend))
    )


def get_dashboard_top_merchants(
    ledger: DataFrame,
    limit: int = TOP_MERCHANTS_LIMIT,
    refund_limit: int = TOP_REFUND_MERCHANTS,
) -> DataFrame:
    """Return the top merchants by spend and by refund total, ranked separately per owner and month."""
    merchant_totals = compute_merchant_breakdown(ledger).withColumn(
        "side", label_refund_or_expense(col("refund_group"))
    )
    order_by = [expr("if(refund_group, -total, total)"), "merchant"]
    return (
        top_n_per_group(
            merchant_totals, [*OWNER_MONTH, "side"], order_by, max(limit, refund_limit)
        )
        .where(f"position <= if(refund_group, {refund_limit}, {limit})")
        .select(*OWNER_MONTH, "side", "position", "merchant", "total", "n")
    )


def compute_category_rollup(ledger: DataFrame) -> DataFrame:
    """Roll up totals across owners by month, category and subcategory, with subtotals at each level."""
    subcategory = expr("coalesce(subcategory, 'Unspecified') AS subcategory")
    owner_totals = (
        with_month(ledger.where(is_real()))
        .groupBy(*OWNER_MONTH, category_label(), subcategory)
        .agg(F.sum("amount").alias("amount"), count("*").alias("n"))
    )
    level = "elt(bit_count(grouping_id()) + 1, 'subcategory', 'category', 'month', 'all') AS level"
    return (
        owner_totals.rollup("month", "category", "subcategory")
        .agg(
            expr(level),
            money_sum().alias("total"),
            F.sum("n").alias("n"),
            count_distinct("owner_id").alias("owners"),
        )
        .select("level", "month", "category", "subcategory", "total", "n", "owners")
    )


def label_refund_or_expense(is_refund: Column) -> Column:
    """Return the dashboard section label: `refund` or `other`."""
    return when(is_refund, "refund").otherwise("other")


def _refund_group_agg() -> Column:
    return bool_or(in_refund_category()).alias("refund_group")


def _aggregate_totals_by(
    ledger: DataFrame, group_key: Column, *extra_aggs: Column
) -> DataFrame:
    return (
        with_month(ledger.where(is_real()))
        .groupBy(*OWNER_MONTH, group_key)
        .agg(F.sum("amount").alias("total"), count("*").alias("n"), *extra_aggs)
    )
