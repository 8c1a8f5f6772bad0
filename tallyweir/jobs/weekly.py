"""Backfill the weekly load schedule, producing the same result as running each week in order."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, expr, lit, pmod

from tallyweir.functions.predicates import is_real
from tallyweir.functions.text import TransferKeywords
from tallyweir.functions.times import (
    MICROS_PER_DAY,
    EPOCH,
    epoch_micros,
    timestamp_literal,
)
from tallyweir.jobs.flags import PAIRING_COLUMNS, write_rows_and_flags
from tallyweir.operators.dedupe import new_transactions, find_duplicate_candidates
from tallyweir.operators.enrich import to_ledger_rows, with_txn_id
from tallyweir.operators.periods import list_months_within_days, with_month
from tallyweir.operators.rules import RuleSet
from tallyweir.operators.transfers.pairing import flag_pairs_in_steps
from tallyweir.operators.transfers.partners import PairingRule, filter_pairable_rows
from tallyweir.scaling.frames import semi_join_on_keys
from tallyweir.scaling.places import ROW_POSITION_COLUMNS, with_row_positions
from tallyweir.scaling.workspace import materialise_as_table
from tallyweir.schema import TIMESTAMP_TYPE, TXN_KEY, Schema
from tallyweir.sources.keyed_table import KeyedTable
from tallyweir.sources.ledger import Ledger

logger = logging.getLogger(__name__)

RUN_LOG_SCHEMA: Schema = {
    "run_at": TIMESTAMP_TYPE,
    "owner_id": "bigint",
    "delivered_rows": "bigint",
    "new_rows": "bigint",
    "paired_rows": "bigint",
}

# Runs are scheduled on Sundays at 08:00. `step` is the run index, in weeks since this epoch.
_SCHEDULE_EPOCH = datetime(1970, 1, 4, 8)
_LABEL_PREFIX = "weekly_"


def run_log(ledger: Ledger) -> KeyedTable:
    """Return the table of delivered, new and newly paired row counts per run and owner."""
    return KeyedTable(
        ledger.spark, f"{ledger.folder}/run_log", RUN_LOG_SCHEMA, ["run_at", "owner_id"]
    )


def catch_up(
    staged: DataFrame,
    ledger: Ledger,
    rules: RuleSet,
    until: datetime,
    pairing: PairingRule = PairingRule(),
    wording: TransferKeywords = TransferKeywords(),
    runs_per_write: int = 13,
) -> DataFrame:
    """Execute all pending runs due by `until`, in order, and return the `run_log`.

    Each row is assigned to the first run at or after its arrival. If that run already completed
    without it, the row goes to the first pending run. Empty runs are skipped. Each run appends its
    new rows and then pairs the whole ledger, excluding rows flagged by earlier runs. Up to
    `runs_per_write` runs are batched into one ledger scan and one write; an interrupted job
    resumes from the first run that was not written.
    """
    due_df = materialise_as_table(_get_due_rows(with_txn_id(staged), ledger, until))
    due_df = to_ledger_rows(due_df, rules, _run_timestamp(), wording)
    pending_steps = sorted(
        row.step for row in due_df.select("step").distinct().collect()
    )
    for start in range(0, len(pending_steps), runs_per_write):
        _execute_runs(
            pending_steps[start : start + runs_per_write], due_df, ledger, pairing
        )
    return run_log(ledger).read()


def _get_due_rows(df: DataFrame, ledger: Ledger, until: datetime) -> DataFrame:
    """Return the rows of pending runs due by `until`, with the run index in `step`."""
    df = df.withColumn("step", _next_run_index("arrived_at"))
    if labels := [
        label for label in ledger.labels() if label.startswith(_LABEL_PREFIX)
    ]:
        last_completed_step = int(labels[-1].rpartition("_")[2])
        late_df = df.where(f"step <= {last_completed_step}")
        missed_df = late_df.join(
            semi_join_on_keys(ledger.read(), late_df, ["owner_id"]),
            TXN_KEY,
            "left_anti",
        )
        rescheduled_df = missed_df.withColumn("step", lit(last_completed_step + 1))
        df = df.where(f"step > {last_completed_step}").unionByName(rescheduled_df)
    return df.where(f"step <= {(until - _SCHEDULE_EPOCH) // timedelta(weeks=1)}")


def _execute_runs(
    steps: list[int], due_df: DataFrame, ledger: Ledger, pairing: PairingRule
) -> None:
    existing_df = ledger.read_placed()
    delivered_df = due_df.where(col("step").isin(steps))
    candidates_df = find_duplicate_candidates(existing_df, delivered_df)
    new_df = materialise_as_table(
        with_month(new_transactions(delivered_df, candidates_df, ["step", "row_id"]))
    )
    new_df = with_row_positions(new_df)

    # If the previous run used the same rule, every new pair includes a new row, so prune the scan.
    rule_prefix = f"{_LABEL_PREFIX}{pairing.window_days}_{pairing.tolerance_cents}_"
    if any(label.startswith(rule_prefix) for label in ledger.labels()[-1:]):
        existing_df = semi_join_on_keys(existing_df, delivered_df, ["owner_id"])
        existing_df = existing_df.where(
            col("month").isin(list_months_within_days(new_df, pairing.window_days))
        )
    legs_df = existing_df.selectExpr(
        *PAIRING_COLUMNS, *ROW_POSITION_COLUMNS, f"bigint({steps[0]}) AS step"
    )
    legs_df = filter_pairable_rows(
        legs_df.union(new_df.select(*legs_df.columns)).where(is_real()), pairing
    )
    paired_df = flag_pairs_in_steps(legs_df, pairing).where("flagged_in IS NOT NULL")
    paired_df = materialise_as_table(
        paired_df.select("owner_id", "month", *ROW_POSITION_COLUMNS, "flagged_in")
    )
    paired_df = paired_df.withColumn("flag", lit("internal_transfer"))

    # Write the log first: if the job fails between the writes, the retry upserts identical rows.
    run_log(ledger).upsert(_build_run_log_entries(delivered_df, new_df, paired_df))
    write_rows_and_flags(ledger, new_df, paired_df, f"{rule_prefix}through_{steps[-1]}")
    logger.info(
        "Finished the runs through %s", _SCHEDULE_EPOCH + timedelta(weeks=steps[-1])
    )


def _build_run_log_entries(
    delivered_df: DataFrame, new_df: DataFrame, paired_df: DataFrame
) -> DataFrame:
    events_df = (
        delivered_df.selectExpr("step", "owner_id", "'delivered' AS event")
        .union(new_df.selectExpr("step", "owner_id", "'new'"))
        .union(paired_df.selectExpr("flagged_in", "owner_id", "'paired'"))
    )
    event_types = ("delivered", "new", "paired")
    count_exprs = [
        expr(f"count_if(event = '{event_type}') AS {event_type}_rows")
        for event_type in event_types
    ]
    return events_df.groupBy(_run_timestamp().alias("run_at"), "owner_id").agg(
        *count_exprs
    )


def _next_run_index(timestamp_col: str) -> Column:
    micros_per_week = 7 * MICROS_PER_DAY
    elapsed_micros = epoch_micros(timestamp_col) - (
        _SCHEDULE_EPOCH - EPOCH
    ) // timedelta(microseconds=1)
    return call_function(
        "div",
        elapsed_micros + pmod(-elapsed_micros, micros_per_week),
        lit(micros_per_week),
    )


def _run_timestamp() -> Column:
    return timestamp_literal(_SCHEDULE_EPOCH) + expr("step * INTERVAL 7 DAYS")
