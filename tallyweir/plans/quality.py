"""Data quality queries that check the ledger for completeness, consistency and duplicates."""

from pyspark.sql import DataFrame, SparkSession

from tallyweir.jobs.reporting import diagnose
from tallyweir.operators import reconcile
from tallyweir.operators.reports import diagnostics, listings
from tallyweir.plans.defaults import REPORT_MONTH
from tallyweir.scaling.workspace import new_scratch_path
from tallyweir.sources.tables import InputTables


def ledger_diagnostics(
    spark: SparkSession, data_dir: str, month: str = REPORT_MONTH
) -> DataFrame:
    """Profile each owner's ledger, selecting one month both by label and by date range."""
    ledger = InputTables(spark, data_dir).as_stored("ledger_txns")
    return diagnose(ledger, month, new_scratch_path(spark, "diagnostics"))


def gross_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and gross flows per owner and month, including transfers and refunds."""
    return diagnostics.gross_by_year_month(InputTables(spark, data_dir).ledger())


def month_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 latest transactions per owner and month, for spot checks."""
    return listings.month_sample(InputTables(spark, data_dir).ledger())


def near_duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate charges and re-exports missed by exact fingerprint deduplication."""
    return reconcile.near_duplicate_charges(InputTables(spark, data_dir).ledger())


def balance_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stated balances that do not reconcile with the preceding transactions."""
    return reconcile.balance_breaks(InputTables(spark, data_dir).ledger())


def month_end_balances(
    spark: SparkSession, data_dir: str, through_month: str = REPORT_MONTH
) -> DataFrame:
    """Return each account's last stated balance as of every month end."""
    return reconcile.compute_month_end_balances(
        InputTables(spark, data_dir).ledger(), through_month
    )


def account_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive months without transactions, which suggest missing statements."""
    return reconcile.find_coverage_gaps(InputTables(spark, data_dir).ledger())
