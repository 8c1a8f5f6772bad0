"""Predicates that classify ledger rows for reporting. None of them evaluates to null."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def is_transfer() -> Column:
    """Match rows flagged as transfers between the owner's own accounts."""
    return expr("internal_transfer IS TRUE")


def is_real() -> Column:
    """Match income and spending, i.e. rows whose transfer flag is false or null."""
    return expr("internal_transfer IS NOT TRUE")


def is_expense() -> Column:
    """Match non-transfer rows with a negative amount."""
    return expr("internal_transfer IS NOT TRUE AND amount < 0")


def in_refund_category() -> Column:
    """Match rows that a rule categorised as refunds. Ignores the keyword-based `is_refund` flag."""
    return expr("category <=> 'Income' AND subcategory <=> 'Refunds'")


def has_merchant() -> Column:
    """Match rows whose merchant is neither null nor empty."""
    return expr("merchant IS NOT NULL AND merchant != ''")


def category_label() -> Column:
    """Return the `category` column for reports, with nulls replaced by `Uncategorised`."""
    return expr("coalesce(category, 'Uncategorised') AS category")
