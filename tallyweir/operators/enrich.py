"""Enrich typed statement rows into complete ledger rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from tallyweir.functions.text import (
    TransferKeywords,
    clean_merchant,
    transaction_hash,
    mentions_refund,
    null_to_empty,
    transfer_tier,
)
from tallyweir.operators.rules import RuleSet
from tallyweir.scaling.frames import add_optimiser_barrier


def is_valid() -> Column:
    """Return a predicate for rows with a non-null timestamp and amount. A zero amount is valid."""
    return expr("posted_at IS NOT NULL AND amount IS NOT NULL")


def with_txn_id(df: DataFrame) -> DataFrame:
    """Keep valid rows, add `txn_id`, and replace null descriptions with the empty string."""
    hash_cols = map(col, ("account", "posted_at", "amount", "description_raw"))
    return df.where(is_valid()).withColumns(
        {
            "txn_id": transaction_hash(*hash_cols),
            "description_raw": null_to_empty("description_raw"),
        }
    )


def with_merchant(df: DataFrame) -> DataFrame:
    """Add a `merchant` column extracted from the raw description."""
    return add_optimiser_barrier(
        df.withColumn("merchant", clean_merchant("description_raw")), "merchant"
    )


def derive_keyword_flags(
    keywords: TransferKeywords = TransferKeywords(),
) -> dict[str, Column]:
    """Derive `internal_transfer` and `is_refund` from each row's own text and amount."""
    tier = transfer_tier("description_raw", "merchant", "amount", keywords)
    return {
        "internal_transfer": tier.isNotNull(),
        "is_refund": mentions_refund("description_raw"),
    }


def to_ledger_rows(
    transactions: DataFrame,
    rules: RuleSet,
    imported_at: Column,
    keywords: TransferKeywords = TransferKeywords(),
) -> DataFrame:
    """Add the remaining ledger columns to the output of `with_txn_id`."""
    return rules.categorise(with_merchant(transactions)).withColumns(
        {
            **derive_keyword_flags(keywords),
            "method": lit(""),
            "reference": lit(""),
            "recurring": lit(None).cast("boolean"),
            "imported_at": imported_at,
        }
    )


def fill_missing_flags(
    ledger: DataFrame, keywords: TransferKeywords = TransferKeywords()
) -> DataFrame:
    """Backfill null transfer and refund flags, returning only the affected ledger rows."""
    filled_flags = {
        name: coalesce(name, flag)
        for name, flag in derive_keyword_flags(keywords).items()
    }
    return ledger.where("internal_transfer IS NULL OR is_refund IS NULL").withColumns(
        filled_flags
    )
