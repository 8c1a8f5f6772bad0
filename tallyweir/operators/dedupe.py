"""Deduplicate incoming transactions.

Duplicates are reduced map-side before any shuffle, so many copies of one row cost no more than
the same number of distinct rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, min_by

from tallyweir.functions.text import null_to_empty
from tallyweir.operators.enrich import with_txn_id, is_valid
from tallyweir.scaling.frames import first_row_per_group, semi_join_on_keys
from tallyweir.scaling.places import fetch_selected_rows, sieve
from tallyweir.schema import TXN_KEY


def new_transactions(
    identified: DataFrame, ledger: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Return the first row, by `order`, of each transaction that is not already in the ledger."""
    return first_row_per_group(identified, TXN_KEY, order).join(
        ledger, TXN_KEY, "left_anti"
    )


def find_duplicate_candidates(ledger: DataFrame, identified: DataFrame) -> DataFrame:
    """Return the ledger rows that incoming rows may duplicate, without shuffling other rows' ids."""
    owner_rows = semi_join_on_keys(ledger, identified, ["owner_id"])
    return fetch_selected_rows(ledger, sieve(owner_rows, identified, TXN_KEY))


def deduplicate_staged(staged: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each staged transaction's first row, its copy count, and whether it is in the ledger."""
    deduplicated_df = (
        with_txn_id(staged)
        .groupBy(*TXN_KEY)
        .agg(
            F.min("row_id").alias("row_id"),
            min_by("batch_id", "row_id").alias("batch_id"),
            min_by("balance", "row_id").alias("balance"),
            count("*").alias("copies"),
        )
    )
    existing_keys = ledger.selectExpr(*TXN_KEY, "true AS already_stored")
    return deduplicated_df.join(existing_keys, TXN_KEY, "left").fillna(
        {"already_stored": False}
    )


def count_duplicates_per_batch(
    staged: DataFrame, batch_cols: Sequence[str] = ("batch_id",)
) -> DataFrame:
    """Count each batch's valid rows, rows duplicated within the batch, and distinct transactions."""
    dedupe_keys = dict.fromkeys(
        [*batch_cols, "owner_id", "account", "posted_at", "amount"]
    )
    return (
        staged.groupBy(*dedupe_keys, null_to_empty("description_raw"))
        .agg(count_if(is_valid()).alias("copies"))
        .groupBy(*batch_cols)
        .agg(
            expr("sum(copies) AS valid_rows"),
            expr("sum(if(copies > 1, copies, 0)) AS duplicate_rows"),
            expr("count_if(copies > 0) AS distinct_rows"),
        )
    )
