"""Merchant queries: recurring charges, aliases, refunds and rule coverage."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyweir.jobs.maintenance import mark_recurring
from tallyweir.operators import recurring, refunds, rules
from tallyweir.operators.aliases import cluster_merchant_aliases
from tallyweir.plans.defaults import LEDGER_TIME, create_working_ledger
from tallyweir.schema import TXN_KEY
from tallyweir.sources.tables import InputTables


def merchant_month_stats(
    spark: SparkSession, data_dir: str, now: datetime = LEDGER_TIME
) -> DataFrame:
    """Return each merchant's recent transaction count, active month count and amounts."""
    return recurring.compute_merchant_month_stats(
        InputTables(spark, data_dir).ledger(), now
    )


def recurring_flag(
    spark: SparkSession, data_dir: str, now: datetime = LEDGER_TIME
) -> DataFrame:
    """Mark recurring merchants in the stored ledger and return every row's recurring flag."""
    flagged_rows = mark_recurring(create_working_ledger(spark, data_dir), now)
    return flagged_rows.select(*TXN_KEY, "month_hits", "recurring")


def recurring_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bills and subscriptions charged at regular intervals, with their next due dates."""
    return recurring.detect_cadences(InputTables(spark, data_dir).ledger())


def recurring_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the charges where a previously stable fixed expense changed price."""
    return recurring.detect_price_changes(InputTables(spark, data_dir).ledger())


def merchant_alias_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each merchant's spelling variants to a canonical name."""
    return cluster_merchant_aliases(InputTables(spark, data_dir).ledger())


def refund_purchase_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each inflow from a merchant to the purchase that it most likely refunds."""
    return refunds.match_refunds(InputTables(spark, data_dir).ledger())


def refund_definition_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amounts on which the keyword-based and category-based refund definitions differ."""
    return refunds.compare_refund_definitions(InputTables(spark, data_dir).ledger())


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ledger rows that each merchant rule matches, and those where it takes precedence."""
    tables = InputTables(spark, data_dir)
    return rules.compute_rule_coverage(
        tables.ledger(), rules.RuleSet.from_table(tables.rules())
    )


def uncategorised_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 merchants by the spending that a new rule would cover."""
    tables = InputTables(spark, data_dir)
    return rules.find_uncategorised_merchants(
        tables.ledger(), rules.RuleSet.from_table(tables.rules())
    )


def taxonomy_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category names in the ledger, rules and budgets that are missing from the taxonomy."""
    tables = InputTables(spark, data_dir)
    return rules.find_taxonomy_violations(
        tables.ledger(), tables.rules(), tables.budgets(), tables.taxonomy()
    )
