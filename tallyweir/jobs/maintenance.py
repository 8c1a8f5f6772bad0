"""Maintenance jobs that update a stored ledger. Each job writes only the rows it changes."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyweir.functions.predicates import is_real, is_transfer
from tallyweir.functions.text import TransferKeywords
from tallyweir.operators.enrich import fill_missing_flags
from tallyweir.operators.migration import find_legacy_only_rows
from tallyweir.operators.recurring import flag_recurring, count_merchant_active_months
from tallyweir.operators.rules import RuleSet, find_recategorised_rows
from tallyweir.operators.transfers.pairing import flag_pairs
from tallyweir.operators.transfers.partners import PairingRule, filter_pairable_rows
from tallyweir.scaling.places import fetch_selected_rows
from tallyweir.scaling.workspace import materialise
from tallyweir.schema import TXN_KEY
from tallyweir.sources.ledger import Ledger
from tallyweir.sources.outputs import Output

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class MigrationResult:
    """The migrated legacy rows, and the unmodified rows rejected for an invalid amount."""

    added: DataFrame
    left_out: DataFrame


def pair_transfers(ledger: Ledger, rule: PairingRule = PairingRule()) -> DataFrame:
    """Flag transfer pairs across the whole ledger and return the newly flagged rows."""
    candidates_df = ledger.read_placed().where(is_real())
    paired_df = fetch_selected_rows(
        candidates_df,
        flag_pairs(filter_pairable_rows(candidates_df, rule), rule).where(
            "newly_flagged"
        ),
    )
    flagged_df = ledger.upsert(paired_df.withColumn("internal_transfer", lit(True)))
    count_transfers(ledger)
    return flagged_df


def count_transfers(ledger: Ledger) -> int:
    """Log and return the number of ledger rows flagged as transfers."""
    transfer_count = ledger.read().where(is_transfer()).count()
    logger.info("The ledger holds %d transfers", transfer_count)
    return transfer_count


def mark_recurring(ledger: Ledger, now: datetime) -> DataFrame:
    """Flag and upsert the rows of recurring merchants. Returns all rows, with `month_hits`."""
    ledger_df = ledger.read()
    flagged_df = flag_recurring(
        ledger_df, materialise(count_merchant_active_months(ledger_df, now))
    )
    ledger.upsert(flagged_df.where("newly_recurring"))
    return flagged_df


def recategorise(ledger: Ledger, rules: RuleSet) -> DataFrame:
    """Apply the rules to every stored row and return the changed rows with their old values."""
    changed_df = materialise(find_recategorised_rows(ledger.read(), rules))
    ledger.upsert(changed_df)
    return changed_df


def backfill_flags(
    ledger: Ledger, keywords: TransferKeywords = TransferKeywords()
) -> DataFrame:
    """Backfill null transfer and refund flags by keyword matching and return the updated rows."""
    return ledger.upsert(fill_missing_flags(ledger.read(), keywords))


def migrate(legacy_df: DataFrame, ledger: Ledger) -> MigrationResult:
    """Insert the legacy rows missing from the ledger. Existing rows are never modified.

    Rows with an invalid amount are quarantined in the ledger's `left_out` folder instead.
    """
    missing_df = materialise(find_legacy_only_rows(legacy_df, ledger.read()))
    invalid_df = legacy_df.join(missing_df.where("NOT usable"), TXN_KEY, "left_semi")
    rejected_df = Output(ledger.spark, f"{ledger.folder}/left_out").publish(invalid_df)
    if rejected_count := rejected_df.count():
        logger.warning(
            "Left out %d legacy rows without a usable amount", rejected_count
        )
    return MigrationResult(ledger.append(missing_df.where("usable")), rejected_df)
