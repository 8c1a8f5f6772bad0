"""Queries that run a load or maintenance job on a working copy of the ledger."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyweir.jobs import load, maintenance, weekly
from tallyweir.operators.periods import filter_by_month
from tallyweir.operators.reports.breakdowns import aggregate_by_category
from tallyweir.operators.rules import CATEGORY_COLUMNS, RuleSet
from tallyweir.plans.defaults import LOAD_TIME, REPORT_MONTH, create_working_ledger
from tallyweir.scaling.workspace import materialise, new_scratch_path
from tallyweir.schema import LEDGER, TXN_KEY
from tallyweir.settings import Settings
from tallyweir.sources.ledger import Ledger
from tallyweir.sources.outputs import MonthlyOutput
from tallyweir.sources.tables import InputTables


def first_run_report(
    spark: SparkSession, data_dir: str, now: datetime = LOAD_TIME
) -> DataFrame:
    """Load raw exports into an empty ledger, then publish (as CSV) and return monthly category totals."""
    tables = InputTables(spark, data_dir)
    ledger = Ledger(spark, new_scratch_path(spark, "ledger"))
    outcomes = load.load_exports(
        tables.export_files(), ledger, Settings.from_tables(tables), now
    )
    load.log_load_outcomes(outcomes)
    totals = materialise(aggregate_by_category(ledger.read()))
    MonthlyOutput(spark, new_scratch_path(spark, "totals")).publish(
        totals, ["owner_id", "total"]
    )
    return totals


def ingest_file_outcomes(
    spark: SparkSession, data_dir: str, now: datetime = LOAD_TIME
) -> DataFrame:
    """Run one load and return its manifest, with each file's status and row counts."""
    tables = InputTables(spark, data_dir)
    settings = Settings(tables.profiles(), RuleSet(spark))
    ledger = create_working_ledger(spark, data_dir)
    outcomes = load.load_exports(tables.export_files(), ledger, settings, now)
    return outcomes.select(
        "file_id", "owner_id", "status", "valid_rows", "new_rows", "archived_as"
    )


def weekly_ingest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all staged rows in weekly batches, in arrival order, and return the run log."""
    staged_rows = InputTables(spark, data_dir).staged_rows()
    return weekly.catch_up(
        staged_rows,
        create_working_ledger(spark, data_dir),
        RuleSet(spark),
        datetime.max,
    )


def ledger_append(
    spark: SparkSession, data_dir: str, now: datetime = LOAD_TIME
) -> DataFrame:
    """Append the staged rows that are not already in the ledger and return them as stored."""
    tables = InputTables(spark, data_dir)
    ledger = create_working_ledger(spark, data_dir)
    rules = RuleSet.from_table(tables.rules())
    return load.append_staged(tables.staged_rows(), ledger, rules, now).select(*LEDGER)


def ledger_schema_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a legacy ledger into the current one and label each row with its `origin`."""
    ledger = create_working_ledger(spark, data_dir)
    current_rows = ledger.read().select(*LEDGER, lit("current").alias("origin"))
    migration_result = maintenance.migrate(
        InputTables(spark, data_dir).as_stored("legacy_txns"), ledger
    )
    return current_rows.union(migration_result.added.select(*LEDGER, lit("legacy")))


def ledger_month_extract(
    spark: SparkSession, data_dir: str, month: str = REPORT_MONTH
) -> DataFrame:
    """Read all columns for one month of the stored ledger, without scanning other months."""
    return filter_by_month(create_working_ledger(spark, data_dir).read(), month)


def ledger_recategorise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the current rules to the stored ledger and return the changed rows."""
    rules = RuleSet.from_table(InputTables(spark, data_dir).rules())
    changed_rows = maintenance.recategorise(
        create_working_ledger(spark, data_dir), rules
    )
    old_category_cols = [f"old_{name}" for name in CATEGORY_COLUMNS]
    return changed_rows.select(
        *TXN_KEY, "rule_no", *old_category_cols, *CATEGORY_COLUMNS
    )


def flag_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the flags for rows loaded before the flag columns existed."""
    backfilled_rows = maintenance.backfill_flags(create_working_ledger(spark, data_dir))
    return backfilled_rows.select(*TXN_KEY, "internal_transfer", "is_refund")
