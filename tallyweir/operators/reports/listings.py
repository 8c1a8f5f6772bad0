"""Transaction listings and search results, ordered newest first."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    col,
    desc,
    explode,
    lower,
    when,
)

from tallyweir.functions.predicates import in_refund_category, is_real
from tallyweir.operators.periods import with_month
from tallyweir.operators.reports.breakdowns import label_refund_or_expense
from tallyweir.scaling.frames import top_n_per_group
from tallyweir.scaling.ordered import OrderedGroups
from tallyweir.scaling.workspace import materialise
from tallyweir.schema import OWNER_MONTH, TXN_KEY

MIN_AMOUNT = Decimal(0)
MAX_AMOUNT = Decimal(10_000)


def transaction_listing(
    ledger: DataFrame,
    min_amount: Decimal = MIN_AMOUNT,
    max_amount: Decimal = MAX_AMOUNT,
) -> DataFrame:
    """List non-transfer rows within a signed amount range, numbered per owner, month and `side`.

    The default range excludes outflows; pass a negative `min_amount` to include expenses.
    """
    output_cols = ("posted_at", "merchant", "amount", "category", "source")
    transactions = with_month(
        ledger.where(is_real() & col("amount").between(min_amount, max_amount))
    )
    transactions = transactions.select(
        *TXN_KEY,
        "month",
        label_refund_or_expense(in_refund_category()).alias("side"),
        *output_cols,
    )
    ranked = OrderedGroups.of(
        transactions, [*OWNER_MONTH, "side"], _newest_first_order()
    ).numbered("position")
    return ranked.rows.select(*TXN_KEY, "month", "side", "position", *output_cols)


def month_sample(ledger: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest `limit` rows per owner and month, including transfers."""
    output_cols = ("txn_id", "posted_at", "merchant", "amount", "account")
    latest_rows = top_n_per_group(
        with_month(ledger), OWNER_MONTH, _newest_first_order(), limit
    )
    return latest_rows.select(*OWNER_MONTH, "position", *output_cols)


def search(ledger: DataFrame, queries: Sequence[str]) -> DataFrame:
    """Return rows whose description contains every term of a query.

    Matching is case-insensitive but accent-sensitive. All queries share a single scan of the
    ledger, and results are numbered per query and owner.
    """
    output_cols = ("posted_at", "description_raw", "amount")
    description = lower("description_raw")
    match_exprs = []
    for query in dict.fromkeys(queries):
        is_match = description.isNotNull()
        for term in query.lower().split():
            is_match &= description.contains(term)
        match_exprs.append(when(is_match, query))
    matched_query = explode(
        array_compact(array(*match_exprs).cast("array<string>"))
    ).alias("search")
    matches = materialise(ledger.select(matched_query, *TXN_KEY, *output_cols))
    ranked = OrderedGroups.of(
        matches, ["owner_id", "search"], _newest_first_order()
    ).numbered("position")
    return ranked.rows.select("search", *TXN_KEY, "position", *output_cols)


def _newest_first_order() -> list[Column]:
    return [desc("posted_at"), asc("txn_id")]
