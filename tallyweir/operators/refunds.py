"""Match refunds to purchases, and compare the keyword and category definitions of a refund."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    lower,
    regexp_replace,
    struct,
    when,
)

from tallyweir.functions.money import cents, sum_where
from tallyweir.functions.predicates import in_refund_category, is_real, is_transfer
from tallyweir.functions.times import MICROS_PER_DAY, epoch_micros
from tallyweir.operators.periods import with_month
from tallyweir.scaling.frames import first_row_per_group, skew_aware_join
from tallyweir.scaling.ordered import OrderedGroups
from tallyweir.scaling.workspace import materialise
from tallyweir.schema import OWNER_MONTH, TXN_KEY

_OWNER_SHOP_KEY = ["owner_id", "shop"]


def match_refunds(ledger: DataFrame, within_days: int = 90) -> DataFrame:
    """Match each inflow to the earlier purchase from the same merchant that it most likely refunds.

    Prefers the latest purchase of exactly the same absolute amount, then the latest larger one.
    Ties are broken by lowest ID, and one purchase may match several refunds.
    """
    keyed_candidates = _explode_range_join_keys(
        materialise(_filter_refund_candidates(ledger))
    )
    is_refund = expr("amount > 0")
    purchase = when(~is_refund, struct("txn_id", "amount", "micros"))
    candidate_matches = (
        OrderedGroups.of(
            keyed_candidates,
            [*_OWNER_SHOP_KEY, "point"],
            ["micros", is_refund, desc("txn_id")],
        )
        .previous("purchase", purchase)
        .rows.where(
            f"amount > 0 AND micros - purchase.micros <= {within_days * MICROS_PER_DAY}"
        )
        .withColumn("full_refund", expr("amount = -purchase.amount"))
    )
    match_order = [desc("full_refund"), desc("purchase.micros"), "purchase.txn_id"]
    return first_row_per_group(candidate_matches, TXN_KEY, match_order).selectExpr(
        *TXN_KEY,
        "amount",
        "purchase.txn_id AS purchase_txn_id",
        "purchase.amount AS purchase_amount",
        "full_refund",
    )


def compare_refund_definitions(ledger: DataFrame) -> DataFrame:
    """Aggregate refunds per owner and month by how they were identified: keyword, category or both."""
    by_keyword = col("is_refund")
    by_category = in_refund_category()
    kind = (
        when(by_keyword & by_category, "both")
        .when(by_keyword, "keyword_only")
        .otherwise("category_only")
    )
    return (
        with_month(ledger.where(by_keyword | by_category))
        .groupBy(*OWNER_MONTH, kind.alias("kind"))
        .agg(
            count("*").alias("n"),
            count_if(is_transfer()).alias("transfer_rows"),
            sum_where(expr("amount > 0")).alias("inflow"),
            sum_where(expr("amount < 0")).alias("outflow"),
        )
    )


def _filter_refund_candidates(ledger: DataFrame) -> DataFrame:
    """Keep inflows and purchases whose amount allows a match for the same owner and merchant."""
    normalised_merchant = regexp_replace(lower("merchant"), r"\A(?:refund|return) ", "")
    transactions = ledger.where(is_real() & expr("amount != 0")).select(
        *TXN_KEY,
        "amount",
        normalised_merchant.alias("shop"),
        F.abs(cents()).alias("size"),
        epoch_micros().alias("micros"),
    )
    amount_bounds = (
        transactions.groupBy(*_OWNER_SHOP_KEY)
        .agg(
            expr("min(size) FILTER (WHERE amount > 0) AS least"),
            expr("max(size) FILTER (WHERE amount < 0) AS most"),
        )
        .where("shop != '' AND least <= most")
    )
    return skew_aware_join(transactions, amount_bounds, _OWNER_SHOP_KEY, "inner").where(
        "size BETWEEN least AND most"
    )


def _explode_range_join_keys(candidates: DataFrame) -> DataFrame:
    """Rewrite the range condition `purchase size >= inflow size` as equality on a `point` key.

    Purchases are rounded down and inflows up to multiples of each power of two. The two share a
    key (the value between them with the most trailing zero bits) if and only if the purchase is at
    least as large. Each row is therefore replicated once per bit instead of once per row of its
    merchant. The negated size is an extra key that matches equal sizes only.
    """
    return candidates.selectExpr(
        *TXN_KEY,
        "shop",
        "amount",
        "micros",
        """explode(array_append(
            filter(
                array_distinct(transform(
                    sequence(0, length(bin(most)) - 1),
                    digit -> if(amount < 0, size >> digit, ((size - 1) >> digit) + 1) << digit)),
                point -> point BETWEEN least AND most),
            -size)) AS point""",
    )
