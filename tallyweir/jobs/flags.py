"""Incremental flagging of existing and new ledger rows, at a cost that scales with the new rows.

Flag updates are computed on a narrow projection. Full rows are fetched only where a flag changes.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyweir.functions.predicates import is_real
from tallyweir.operators.periods import list_months, list_months_within_days, with_month
from tallyweir.operators.recurring import (
    OWNER_MERCHANT_KEY,
    MIN_RECURRING_MONTHS,
    count_merchant_active_months,
)
from tallyweir.operators.transfers.pairing import flag_pairs
from tallyweir.operators.transfers.partners import PairingRule, filter_pairable_rows
from tallyweir.scaling.frames import semi_join_on_keys
from tallyweir.scaling.places import (
    ROW_POSITION_COLUMNS,
    RowSet,
    get_row_position_columns,
)
from tallyweir.scaling.workspace import materialise_as_table
from tallyweir.schema import LEDGER, TXN_KEY
from tallyweir.sources.keyed_table import FOLDERS_PER_PARTITION
from tallyweir.sources.ledger import Ledger

ROW_KEY_COLUMNS = [*TXN_KEY, "month"]
PAIRING_COLUMNS = [
    *ROW_KEY_COLUMNS,
    "posted_at",
    "amount",
    "account",
    "internal_transfer",
]

_RECURRENCE_COLUMNS = [*ROW_KEY_COLUMNS, "posted_at", "merchant", "recurring"]


def compute_flag_updates(
    stored_df: DataFrame,
    new_df: DataFrame,
    pairing: PairingRule,
    now: datetime,
    settled: bool,
) -> DataFrame:
    """Return `ROW_KEY_COLUMNS` and the `flag` name for each transfer or recurring flag to set.

    `settled` means that reflagging `stored_df` alone would change nothing. Any new pair must then
    include a new row, and a merchant can only become recurring by gaining one, so unrelated rows
    are skipped. `ROW_POSITION_COLUMNS` are preserved if present.
    """
    pairing_scope_df = recurrence_scope_df = stored_df
    if settled:
        stored_df = semi_join_on_keys(stored_df, new_df, ["owner_id"])
        pairing_scope_df = stored_df.where(
            col("month").isin(list_months_within_days(new_df, pairing.window_days))
        )
        recurrence_scope_df = semi_join_on_keys(stored_df, new_df, OWNER_MERCHANT_KEY)
    candidates_df = _union_stored_and_new(
        pairing_scope_df, new_df, PAIRING_COLUMNS
    ).where(is_real())
    paired_df = flag_pairs(filter_pairable_rows(candidates_df, pairing), pairing).where(
        "newly_flagged"
    )

    month_counts_df = count_merchant_active_months(
        _union_stored_and_new(recurrence_scope_df, new_df, _RECURRENCE_COLUMNS), now
    )
    recurring_merchants_df = materialise_as_table(
        month_counts_df.where(f"month_hits >= {MIN_RECURRING_MONTHS}")
    )
    unflagged_df = _union_stored_and_new(stored_df, new_df, _RECURRENCE_COLUMNS).where(
        "recurring IS NOT TRUE"
    )
    newly_recurring_df = unflagged_df.join(
        recurring_merchants_df, OWNER_MERCHANT_KEY, "left_semi"
    )
    key_columns = [*ROW_KEY_COLUMNS, *get_row_position_columns(stored_df)]
    return paired_df.selectExpr(*key_columns, "'internal_transfer' AS flag").union(
        newly_recurring_df.selectExpr(*key_columns, "'recurring'")
    )


def write_rows_and_flags(
    ledger: Ledger, new_df: DataFrame, flag_updates_df: DataFrame, label: str
) -> None:
    """Upsert the new rows and flag updates in a single write, then compact if needed.

    Both DataFrames must include `ROW_POSITION_COLUMNS`, which are used to match flags to rows.
    """
    updates = RowSet.stored(flag_updates_df, "flag", noting=["month"])
    stored_df = ledger.read_placed(list_months(updates.blocks))
    df = stored_df.selectExpr(*LEDGER, *ROW_POSITION_COLUMNS, "false AS is_new")
    df = df.union(new_df.selectExpr(*LEDGER, *ROW_POSITION_COLUMNS, "true"))
    df = updates.where("flag = 'internal_transfer'").mark(df, "pairs")
    df = updates.where("flag = 'recurring'").mark(df, "recurs")
    flag_columns = {
        "internal_transfer": expr("pairs OR internal_transfer"),
        "recurring": expr("recurs OR recurring"),
    }
    changed_df = df.where("is_new OR pairs OR recurs").withColumns(flag_columns)
    ledger.upsert(changed_df, label, col("is_new"), regroup=False)
    ledger.compact(FOLDERS_PER_PARTITION)


def _union_stored_and_new(
    stored_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    columns = [*columns, *get_row_position_columns(stored_df)]
    return stored_df.select(*columns).union(with_month(new_df).select(*columns))
