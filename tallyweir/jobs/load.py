"""Jobs that ingest bank exports and staged statement rows into the ledger."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallyweir.functions.text import TransferKeywords
from tallyweir.functions.times import timestamp_literal
from tallyweir.jobs.flags import compute_flag_updates, write_rows_and_flags
from tallyweir.jobs.maintenance import count_transfers
from tallyweir.operators.dedupe import new_transactions, find_duplicate_candidates
from tallyweir.operators.enrich import to_ledger_rows, with_txn_id
from tallyweir.operators.exports.files import is_export
from tallyweir.operators.exports.outcomes import compute_file_outcomes, read_records
from tallyweir.operators.recurring import get_recurrence_cutoff
from tallyweir.operators.rules import RuleSet
from tallyweir.operators.transfers.partners import PairingRule
from tallyweir.scaling.places import (
    ROW_POSITION_COLUMNS,
    fetch_selected_rows,
    with_row_positions,
)
from tallyweir.scaling.workspace import materialise_as_table, run_concurrently
from tallyweir.settings import Settings
from tallyweir.sources.export_folder import RawFolder
from tallyweir.sources.keyed_table import FOLDERS_PER_PARTITION
from tallyweir.sources.ledger import Ledger
from tallyweir.sources.manifest import Manifest

logger = logging.getLogger(__name__)

_INGESTION_ORDER = ["arrived_at", "file_id", "row_no"]


@dataclass(frozen=True)
class LoadResult:
    """Summary of a load. `outcomes` has one row per file; `transfers` is the ledger-wide count."""

    outcomes: DataFrame
    new_rows: int
    rejected_by_reason: dict[str, int]
    transfers: int


def load_folder(
    spark: SparkSession,
    raw_folder: str,
    ledger_folder: str,
    settings: Settings,
    now: datetime,
    owner_id: int | None = None,
) -> LoadResult:
    """Load the pending files in `<raw_folder>/<owner id>/<source>/` and return a summary.

    If `owner_id` is given, `raw_folder` belongs to that owner and directly contains the source
    folders. Files archived by an earlier load are not opened; rejected and empty ones are retried.
    """
    ledger = Ledger(spark, ledger_folder)
    raw = RawFolder(raw_folder, owner_id)
    outcomes_df = load_pending_files(
        list_pending_files(raw, ledger), raw, ledger, settings, now
    )
    return LoadResult(
        outcomes_df, *log_load_outcomes(outcomes_df), count_transfers(ledger)
    )


def list_pending_files(raw: RawFolder, ledger: Ledger) -> DataFrame:
    """Return a snapshot listing of the folder's files that have not been archived."""
    return materialise_as_table(
        Manifest(ledger).without_archived(raw.listing(ledger.spark))
    )


def load_pending_files(
    pending_df: DataFrame,
    raw: RawFolder,
    ledger: Ledger,
    settings: Settings,
    now: datetime,
) -> DataFrame:
    """Load the files listed by `list_pending_files` and return their manifest entries."""
    is_loadable = is_export() & col("owner_id").isNotNull()
    return _ingest_exports(
        raw.read(pending_df.where(is_loadable)),
        pending_df.where(~is_loadable),
        ledger,
        settings,
        now,
    )


def load_exports(
    files_df: DataFrame, ledger: Ledger, settings: Settings, now: datetime
) -> DataFrame:
    """Load unarchived files from a `schema.EXPORT_FILES` table and return the manifest entries."""
    pending_df = Manifest(ledger).without_archived(files_df)
    return _ingest_exports(
        pending_df, pending_df.where(~is_export()), ledger, settings, now
    )


def log_load_outcomes(outcomes_df: DataFrame) -> tuple[int, dict[str, int]]:
    """Log a load summary and return the new row count and the rejected file counts by reason."""
    totals = outcomes_df.groupBy("reason").agg(
        expr("count(*) AS files"),
        expr("sum(new_rows) AS new_rows"),
        expr("sum(duplicate_rows) AS duplicates"),
        expr("count_if(owner_id IS NULL) AS strays"),
    )
    totals = totals.collect()
    new_row_count = sum(row.new_rows for row in totals)
    rejected_by_reason = {row.reason: row.files for row in totals if row.reason}
    logger.info("Loaded %d new rows", new_row_count)
    warnings = {
        "Rejected files": rejected_by_reason,
        "Rows with a duplicate in their own file": sum(
            row.duplicates for row in totals
        ),
        "Files outside every owner's folder": sum(row.strays for row in totals),
    }
    for message, value in warnings.items():
        if value:
            logger.warning("%s, listed in the manifest: %s", message, value)
    return new_row_count, rejected_by_reason


def append_staged(
    staged: DataFrame,
    ledger: Ledger,
    rules: RuleSet,
    now: datetime,
    wording: TransferKeywords = TransferKeywords(),
) -> DataFrame:
    """Append and return the staged rows not yet in the ledger, without pairing transfers."""
    keyed_df = with_txn_id(staged)
    existing_df = find_duplicate_candidates(ledger.read_placed(), keyed_df)
    deduplicated_df = materialise_as_table(
        new_transactions(keyed_df, existing_df, ["row_id"])
    )
    appended_df = ledger.append(
        to_ledger_rows(deduplicated_df, rules, timestamp_literal(now), wording),
        regroup=False,
    )
    ledger.compact(FOLDERS_PER_PARTITION)
    logger.info("Appended %d new rows", appended_df.count())
    return appended_df


def _ingest_exports(
    exports_df: DataFrame,
    ignored_df: DataFrame,
    ledger: Ledger,
    settings: Settings,
    now: datetime,
) -> DataFrame:
    """Insert the exports' new transactions and flag transfer pairs and recurring merchants.

    New rows and flag updates are committed in one write before the manifest is updated, so a retry
    after a failure either performs the whole load or finds only duplicates.
    """
    stored_df = ledger.read_placed()
    records_df = materialise_as_table(read_records(exports_df, settings.profiles))
    keyed_df = with_txn_id(with_row_positions(records_df)).drop("file")
    existing_df = find_duplicate_candidates(stored_df, keyed_df)
    deduplicated_df = fetch_selected_rows(
        keyed_df, new_transactions(keyed_df, existing_df, _INGESTION_ORDER)
    ).drop(*ROW_POSITION_COLUMNS)
    new_df = materialise_as_table(
        to_ledger_rows(
            deduplicated_df, settings.rules, timestamp_literal(now), settings.wording
        )
    )
    new_df = with_row_positions(new_df)
    label, flags_up_to_date = _build_load_label(ledger, settings.pairing, now)
    flag_updates_df = compute_flag_updates(
        stored_df, new_df, settings.pairing, now, flags_up_to_date
    )
    _, outcomes_df = run_concurrently(
        ledger.spark,
        lambda: write_rows_and_flags(ledger, new_df, flag_updates_df, label),
        lambda: materialise_as_table(
            compute_file_outcomes(records_df, new_df, ignored_df)
        ),
    )
    return Manifest(ledger).record(outcomes_df, now)


def _build_load_label(
    ledger: Ledger, pairing: PairingRule, now: datetime
) -> tuple[str, bool]:
    """Return this load's commit label and whether the stored rows' flags are up to date.

    They are up to date if the last commit was a load with the same pairing rule and the same or an
    earlier recurrence cutoff. At the end of a long month, the cutoff can move backwards even as
    `now` advances.
    """
    commit_labels = ledger.labels()
    prefix = f"load_{pairing.window_days}_{pairing.tolerance_cents}_since_"
    label = (
        f"{prefix}{get_recurrence_cutoff(now):%Y%m%d%H%M%S%f}_{len(commit_labels):09d}"
    )
    return (
        label,
        bool(commit_labels)
        and commit_labels[-1].startswith(prefix)
        and commit_labels[-1] < label,
    )
