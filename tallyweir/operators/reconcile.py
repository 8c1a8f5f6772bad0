"""Reconciliation checks for duplicate charges, balance mismatches and coverage gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, lower, struct, when

from tallyweir.functions.predicates import has_merchant, is_expense
from tallyweir.functions.times import (
    MICROS_PER_HOUR,
    epoch_micros,
    month_number_to_label,
    get_month_bounds,
    month_number,
    month_label_to_number,
)
from tallyweir.operators.periods import filter_before
from tallyweir.scaling.frames import skew_aware_join
from tallyweir.scaling.ordered import OrderedGroups
from tallyweir.schema import MONEY_SUM_TYPE, TXN_KEY

_ACCOUNT_KEY = ["owner_id", "account"]
_CHRONOLOGICAL_ORDER = ["posted_at", "txn_id"]


def near_duplicate_charges(ledger: DataFrame, within_hours: int = 72) -> DataFrame:
    """Find expenses that repeat the same account, amount and merchant within `within_hours`.

    Merchants are compared case-insensitively.
    """
    charges = ledger.where(is_expense() & has_merchant()).select(
        *TXN_KEY,
        "account",
        "merchant",
        "amount",
        lower("merchant").alias("name"),
        epoch_micros().alias("micros"),
    )
    return (
        OrderedGroups.of(
            charges, ["name", "amount", *_ACCOUNT_KEY], ["micros", "txn_id"]
        )
        .previous("earlier", struct("txn_id", "micros"))
        .rows.where(f"micros - earlier.micros <= {within_hours * MICROS_PER_HOUR}")
        .selectExpr(
            *TXN_KEY,
            "earlier.txn_id AS earlier_txn_id",
            "account",
            "merchant",
            "amount",
            f"(micros - earlier.micros) / {MICROS_PER_HOUR} AS hours_apart",
        )
    )


def balance_breaks(ledger: DataFrame) -> DataFrame:
    """Find rows whose reported balance differs from the previous one plus the amounts since.

    Each check restarts from a reported balance, so one missing transaction causes only one break.
    """
    transactions = ledger.select(*TXN_KEY, "account", "posted_at", "amount", "balance")
    balance_snapshot = when(
        col("balance").isNotNull(), struct("txn_id", "balance", "flow")
    )
    expected_balance = "anchor.balance + flow - anchor.flow"
    return (
        OrderedGroups.of(transactions, _ACCOUNT_KEY, _CHRONOLOGICAL_ORDER)
        .running_total("flow", col("amount"))
        .previous("anchor", balance_snapshot)
        .rows.where(f"balance != {expected_balance}")
        .selectExpr(
            *TXN_KEY,
            "account",
            "posted_at",
            "anchor.txn_id AS anchor_txn_id",
            "balance",
            f"cast({expected_balance} AS {MONEY_SUM_TYPE}) AS expected_balance",
            f"cast(balance - ({expected_balance}) AS {MONEY_SUM_TYPE}) AS difference",
        )
    )


def compute_month_end_balances(ledger: DataFrame, through_month: str) -> DataFrame:
    """Return each account's last reported balance per month, forward-filling months without one."""
    _, end = get_month_bounds(through_month)
    monthly_balances = (
        filter_before(ledger, end)
        .where("balance IS NOT NULL")
        .groupBy(*_ACCOUNT_KEY, month_number().alias("stated_in"))
        .agg(F.max(struct(*_CHRONOLOGICAL_ORDER, "balance")).alias("last"))
        .selectExpr(
            *_ACCOUNT_KEY, "stated_in", "last.balance", "last.posted_at AS stated_at"
        )
    )
    account_window = Window.partitionBy(*_ACCOUNT_KEY).orderBy("stated_in")
    next_balance_month = lead(
        "stated_in", 1, month_label_to_number(through_month) + 1
    ).over(account_window)
    return (
        monthly_balances.withColumn("next_stated", next_balance_month)
        .withColumn("number", expr("explode(sequence(stated_in, next_stated - 1))"))
        .withColumn("month", month_number_to_label(col("number")))
        .selectExpr(
            *_ACCOUNT_KEY,
            "month",
            "balance",
            "stated_at",
            "number > stated_in AS carried",
        )
    )


def find_coverage_gaps(ledger: DataFrame) -> DataFrame:
    """Find each account's runs of missing months, with the owner's row count in other accounts."""
    monthly_counts = ledger.groupBy(
        *_ACCOUNT_KEY, month_number().alias("number")
    ).count()
    previous_month = lag("number").over(
        Window.partitionBy(*_ACCOUNT_KEY).orderBy("number")
    )
    missing_months = (
        monthly_counts.withColumn("start", previous_month + 1)
        .where("start < number")
        .selectExpr(
            *_ACCOUNT_KEY, "start", "explode(sequence(start, number - 1)) AS number"
        )
    )
    owner_activity = monthly_counts.groupBy("owner_id", "number").agg(
        F.sum("count").alias("n")
    )
    return (
        skew_aware_join(missing_months, owner_activity, ["owner_id", "number"])
        .groupBy(
            *_ACCOUNT_KEY, month_number_to_label(col("start")).alias("first_missing")
        )
        .agg(
            month_number_to_label(F.max("number")).alias("last_missing"),
            expr("int(count(*)) AS months_missing"),
            expr("coalesce(sum(n), 0) AS other_account_rows"),
        )
    )
