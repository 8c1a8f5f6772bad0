"""Queries for internal transfers between an owner's accounts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyweir.jobs.maintenance import pair_transfers
from tallyweir.operators.transfers import review
from tallyweir.operators.transfers.matching import match_one_to_one
from tallyweir.operators.transfers.pairing import sweep_pairing_parameters
from tallyweir.operators.transfers.partners import PairingRule
from tallyweir.plans.defaults import LEDGER_TIME, create_working_ledger
from tallyweir.schema import TXN_KEY
from tallyweir.sources.tables import InputTables


def transfer_pair_flag(
    spark: SparkSession, data_dir: str, rule: PairingRule = PairingRule()
) -> DataFrame:
    """Pair opposite amounts in the stored ledger and return every row's transfer flag."""
    ledger = create_working_ledger(spark, data_dir)
    newly_flagged = pair_transfers(ledger, rule).selectExpr(
        *TXN_KEY, "true AS newly_flagged"
    )
    flags = ledger.read().select(*TXN_KEY, "internal_transfer")
    return flags.join(newly_flagged, TXN_KEY, "left").fillna({"newly_flagged": False})


def transfer_pair_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all unflagged pairs with exactly opposite amounts, for review."""
    return review.find_candidate_pairs(InputTables(spark, data_dir).ledger())


def transfer_audit(
    spark: SparkSession, data_dir: str, now: datetime = LEDGER_TIME
) -> DataFrame:
    """Return each owner's latest transfers, closest unflagged pairs and latest keyword refunds."""
    return review.audit(InputTables(spark, data_dir).as_stored("ledger_txns"), now)


def transfer_setting_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much pairing would flag with different time windows and amount tolerances."""
    return sweep_pairing_parameters(InputTables(spark, data_dir).ledger())


def missed_transfer_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find legs still counted as income or spending because their partner was flagged by keyword."""
    return review.find_missed_legs(InputTables(spark, data_dir).ledger())


def transfer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pairable rows into connected components to distinguish clear and ambiguous transfers."""
    return review.find_transfer_clusters(InputTables(spark, data_dir).ledger())


def transfer_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match outgoing and incoming legs so that each transaction belongs to at most one transfer."""
    return match_one_to_one(InputTables(spark, data_dir).ledger())
