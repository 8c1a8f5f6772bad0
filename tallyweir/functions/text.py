"""Text expressions for merchant cleaning, transaction hashing and transfer and refund detection."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rpad,
    sha1,
    trim,
    when,
)

# Keywords that suggest a refund, matched as substrings of the description.
REFUND_KEYWORDS = (
    "refund",
    "return",
    "credit",
    "adjustment",
    "reversal",
    "chargeback",
    "dispute",
    "correction",
    "overcharge",
)


@dataclass(frozen=True)
class TransferKeywords:
    """Lower-case keywords that identify transfers between an owner's own accounts."""

    # Tier 1: a whole-word match in the description or the merchant is sufficient.
    whole_words: Sequence[str] = (
        "general credit card deposit",
        "card payment",
        "payment received",
        "bpay",
        "direct debit",
        "transfer",
        "pay anyone",
        "qantas money",
        "visa",
        "mastercard",
        "amex",
    )
    # Tier 2: a substring match in the description is sufficient, even inside a longer word.
    phrases: Sequence[str] = ("card payment", "internal transfer", "account sweep")
    # Tier 3: also requires a large round amount and a merchant that matches none of `bill_words`.
    hints: Sequence[str] = ("transfer", "withdrawal", "deposit", "internal", "sweep")
    bill_words: Sequence[str] = ("rent", "bpay", "bill", "insurance", "utilities")
    amount_step: int = 50
    least_amount: int = 100


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def clean_merchant(description: Column | str) -> Column:
    """Extract the merchant by normalising whitespace and removing the country code and card suffix.

    Whitespace is not collapsed again after removing the country code. The merchant is a grouping
    key in existing ledgers, so `CORNER AU SHOP` must continue to produce a double space.
    """
    normalised = trim(
        regexp_replace(null_to_empty(description), r"(?U)[\s\x1c-\x1f]+", " ")
    )
    without_country = regexp_replace(normalised, _add_word_boundaries("[Aa][Uu]"), "")
    return trim(regexp_replace(without_country, r"(?<!\*)\*++\p{Nd}{2,}+\z", ""))


def transaction_hash(
    account: Column, posted_at: Column, amount: Column, description: Column
) -> Column:
    """Return the SHA-1 of `account|posted_at|amount|description`, used as the deduplication key.

    Fractional seconds, if present, are padded to six digits. The amount drops one trailing zero.
    """
    time_str = posted_at.cast("string")
    time_str = when(time_str.contains("."), rpad(time_str, 26, "0")).otherwise(time_str)
    amount_str = regexp_replace(amount.cast("string"), "0$", "")
    return sha1(
        concat_ws(
            "|",
            null_to_empty(account),
            time_str,
            amount_str,
            null_to_empty(description),
        )
    )


def mentions_refund(
    description: Column | str, words: Sequence[str] = REFUND_KEYWORDS
) -> Column:
    """Check whether a description contains a refund keyword, ignoring case. Never returns null."""
    return lower(null_to_empty(description)).rlike(_build_alternation_regex(words))


def transfer_tier(
    description: Column | str,
    merchant: Column | str,
    amount: Column | str,
    keywords: TransferKeywords = TransferKeywords(),
) -> Column:
    """Return the highest-priority tier of `keywords` that a row matches, or null if none does."""
    description_lower = lower(null_to_empty(description))
    merchant_lower = lower(null_to_empty(merchant))
    # No keyword contains a newline, so one regex search can cover both columns.
    combined_text = concat_ws("\n", description_lower, merchant_lower)
    abs_amount = F.abs(amount)
    matches_tier_3 = (
        (abs_amount >= keywords.least_amount)
        & (abs_amount % keywords.amount_step == 0)
        & combined_text.rlike(_build_alternation_regex(keywords.hints))
        & ~merchant_lower.rlike(_build_alternation_regex(keywords.bill_words))
    )
    return (
        when(
            combined_text.rlike(
                _add_word_boundaries(_build_alternation_regex(keywords.whole_words))
            ),
            1,
        )
        .when(description_lower.rlike(_build_alternation_regex(keywords.phrases)), 2)
        .when(matches_tier_3, 3)
    )


def extract_words(text: Column | str) -> Column:
    """Tokenise text into an ordered array of lower-case, letters-only words."""
    return regexp_extract_all(lower(null_to_empty(text)), lit(r"\p{L}+"), 0)


def _build_alternation_regex(words: Sequence[str]) -> str:
    return "|".join(map(re.escape, words)) or "(?!)"


def _add_word_boundaries(pattern: str) -> str:
    return rf"(?<![\p{{L}}\p{{N}}_])(?:{pattern})(?![\p{{L}}\p{{N}}_])"
