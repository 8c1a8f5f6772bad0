"""Queries for the dashboard panels."""

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyweir.jobs.reporting import refresh_dashboard
from tallyweir.operators.reports import breakdowns, listings, summaries
from tallyweir.plans.defaults import LEDGER_TIME
from tallyweir.scaling.workspace import new_scratch_path
from tallyweir.sources.tables import InputTables

SAVED_SEARCHES = ("café", "zippway eats", "refund parcelwyn")


def dashboard_refresh(
    spark: SparkSession, data_dir: str, now: datetime = LEDGER_TIME
) -> DataFrame:
    """Publish all dashboard tables and return each owner's default view."""
    ledger = InputTables(spark, data_dir).ledger()
    return refresh_dashboard(ledger, now, new_scratch_path(spark, "dashboard"))


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight summary metrics per owner and month."""
    return summaries.compute_dashboard_summary(InputTables(spark, data_dir).ledger())


def available_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the months available to each owner, in ascending order."""
    return summaries.list_available_months(dashboard_summary(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return income, expenses, refunds and net for each owner's last six months with data."""
    return summaries.trend(dashboard_summary(spark, data_dir))


def category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by owner, month and category, flagging the groups displayed as refunds."""
    return breakdowns.compute_category_breakdown(InputTables(spark, data_dir).ledger())


def category_expense_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each expense category's amount and share of spending per owner and month."""
    return breakdowns.compute_expense_distribution(
        InputTables(spark, data_dir).ledger()
    )


def merchant_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by owner, month and merchant, flagging the groups displayed as refunds."""
    return breakdowns.compute_merchant_breakdown(InputTables(spark, data_dir).ledger())


def dashboard_top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top 20 merchants by spend and top 10 by refunds."""
    return breakdowns.get_dashboard_top_merchants(InputTables(spark, data_dir).ledger())


def transaction_listing(
    spark: SparkSession,
    data_dir: str,
    min_amount: Decimal = listings.MIN_AMOUNT,
    max_amount: Decimal = listings.MAX_AMOUNT,
) -> DataFrame:
    """List each month's transactions in an amount range, newest first, with refunds separated."""
    return listings.transaction_listing(
        InputTables(spark, data_dir).ledger(), min_amount, max_amount
    )


def transaction_search(
    spark: SparkSession, data_dir: str, searches: Sequence[str] = SAVED_SEARCHES
) -> DataFrame:
    """Return each owner's transactions whose description contains every word of a search query."""
    return listings.search(InputTables(spark, data_dir).ledger(), searches)
