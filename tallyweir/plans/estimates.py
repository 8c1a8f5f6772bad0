"""Approximate (sketch-based) and machine learning queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyweir.models.categories import train_and_predict_categories
from tallyweir.models.forecast import forecast_spend, log_forecast_errors
from tallyweir.models.rule_mining import suggest_rules
from tallyweir.models.segments import segment_owners
from tallyweir.models.transfers import train_and_score_transfers
from tallyweir.operators import sketches
from tallyweir.operators.enrich import with_txn_id
from tallyweir.operators.id_filter import build_id_filter, probe_id_filter
from tallyweir.operators.rules import RuleSet
from tallyweir.plans.defaults import REPORT_MONTH, TRAINING_CUTOFF
from tallyweir.scaling.workspace import materialise, new_scratch_path
from tallyweir.schema import TXN_KEY
from tallyweir.sources.outputs import Output
from tallyweir.sources.tables import InputTables


def approx_distinct_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active owners and merchants per category."""
    return sketches.estimate_distinct_activity(InputTables(spark, data_dir).ledger())


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate expense amount quantiles per category and month."""
    return sketches.estimate_spend_quantiles(InputTables(spark, data_dir).ledger())


def approx_frequent_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which merchants account for at least 0.5% of all transactions."""
    return sketches.estimate_frequent_merchants(InputTables(spark, data_dir).ledger())


def approx_known_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which staged rows may already be in the ledger, using a persisted Bloom filter of its ids."""
    tables = InputTables(spark, data_dir)
    output = Output(spark, new_scratch_path(spark, "id_filter"))
    staged_keys = with_txn_id(tables.staged_rows()).select("row_id", *TXN_KEY)
    return probe_id_filter(
        staged_keys, output.publish(build_id_filter(tables.ledger()))
    )


def learned_categories(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on reviewed transactions before `cutoff` and predict a category for each later one."""
    tables = InputTables(spark, data_dir)
    model_dir = new_scratch_path(spark, "category_model")
    return train_and_predict_categories(
        tables.ledger(), tables.reviews(), cutoff, model_dir
    )


def learned_transfers(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on reviewed transactions before `cutoff` and predict a transfer score for each later one."""
    tables = InputTables(spark, data_dir)
    model_dir = new_scratch_path(spark, "transfer_model")
    return train_and_score_transfers(
        tables.ledger(), tables.reviews(), cutoff, model_dir
    )


def spend_forecast(
    spark: SparkSession, data_dir: str, month: str = REPORT_MONTH
) -> DataFrame:
    """Return forecast and actual spending per owner and category for one month."""
    forecasts = materialise(
        forecast_spend(InputTables(spark, data_dir).ledger(), month)
    )
    log_forecast_errors(forecasts)
    return forecasts


def spending_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster owners into five segments by their purchases, and publish the centroids and sizes."""
    assignments, centroids = segment_owners(InputTables(spark, data_dir).ledger())
    Output(spark, new_scratch_path(spark, "segments")).publish(centroids)
    return assignments


def rule_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest merchant rules for reviewed transactions that the current rules misclassify."""
    tables = InputTables(spark, data_dir)
    return suggest_rules(
        tables.ledger(), tables.reviews(), RuleSet.from_table(tables.rules())
    )
