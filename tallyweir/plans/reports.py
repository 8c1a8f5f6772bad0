"""Queries for the monthly and annual reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyweir.jobs import load, maintenance, reporting
from tallyweir.operators.reports import breakdowns, spending, summaries
from tallyweir.operators.rules import RuleSet
from tallyweir.plans.defaults import (
    LEDGER_TIME,
    LOAD_TIME,
    REPORT_MONTH,
    create_working_ledger,
)
from tallyweir.scaling.workspace import new_scratch_path
from tallyweir.schema import OWNER_MONTH
from tallyweir.sources.tables import InputTables


def monthly_report(
    spark: SparkSession, data_dir: str, month: str = REPORT_MONTH
) -> DataFrame:
    """Publish one month's report documents and both CSV tables, and return each owner's metrics."""
    ledger = InputTables(spark, data_dir).ledger()
    return reporting.publish_monthly_report(
        ledger, month, new_scratch_path(spark, "reports")
    )


def monthly_report_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the Markdown report for every owner and month in a single backfill."""
    ledger = InputTables(spark, data_dir).ledger()
    return reporting.publish_all_monthly_reports(
        ledger, new_scratch_path(spark, "reports")
    )


def report_reissue(
    spark: SparkSession, data_dir: str, now: datetime = LOAD_TIME
) -> DataFrame:
    """Return which reports the staged rows make stale, with the published totals after the refresh."""
    tables = InputTables(spark, data_dir)
    output_dir = new_scratch_path(spark, "reports")
    ledger = create_working_ledger(spark, data_dir)
    maintenance.pair_transfers(ledger)
    reporting.refresh_stale_reports(ledger.read(), output_dir)
    load.append_staged(
        tables.staged_rows(), ledger, RuleSet.from_table(tables.rules()), now
    )
    maintenance.pair_transfers(ledger)
    reports = reporting.refresh_stale_reports(ledger.read(), output_dir)
    published_totals = reporting.read_published_totals(spark, output_dir)
    return reports.join(published_totals, OWNER_MONTH, "left").fillna(
        0, published_totals.columns
    )


def report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly report metrics as numeric values for every owner and month."""
    return summaries.compute_report_summary(InputTables(spark, data_dir).ledger())


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish (as CSV) and return totals per owner, month and category, excluding transfers."""
    ledger = InputTables(spark, data_dir).ledger()
    return reporting.export_category_totals(ledger, new_scratch_path(spark, "reports"))


def top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish (as CSV) and return the top 20 merchants by spend per owner and month."""
    ledger = InputTables(spark, data_dir).ledger()
    return reporting.export_top_merchants(ledger, new_scratch_path(spark, "reports"))


def annual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner's income, expenses, refunds and transfers per calendar year."""
    return summaries.compute_annual_summary(
        summaries.compute_dashboard_summary(InputTables(spark, data_dir).ledger())
    )


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up totals across all owners by month, category and subcategory, with subtotals."""
    return breakdowns.compute_category_rollup(InputTables(spark, data_dir).ledger())


def budget_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each owner's monthly spending with their budget for each category."""
    tables = InputTables(spark, data_dir)
    return spending.compute_budget_vs_actual(tables.ledger(), tables.budgets())


def fixed_vs_variable_spend(
    spark: SparkSession, data_dir: str, now: datetime = LEDGER_TIME
) -> DataFrame:
    """Split monthly spending into fixed costs, other recurring merchants and variable spend."""
    return spending.compute_fixed_vs_variable(
        InputTables(spark, data_dir).ledger(), now
    )


def category_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's spending per category with the preceding months."""
    return spending.compute_month_over_month(InputTables(spark, data_dir).ledger())


def report_dashboard_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where the report and dashboard net amounts differ from the actual sum."""
    return summaries.find_report_dashboard_gaps(InputTables(spark, data_dir).ledger())


def late_row_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the monthly reports that must be reissued because of late-arriving rows."""
    return summaries.find_restatements(InputTables(spark, data_dir).ledger())
