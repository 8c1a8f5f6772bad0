"""Review queries for assessing the quality of transfer detection."""

import logging
from datetime import datetime, time, timedelta
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat_ws, count, desc, explode, expr, struct

from tallyweir.functions.money import money_sum
from tallyweir.functions.predicates import is_real, is_transfer
from tallyweir.functions.times import MICROS_PER_DAY
from tallyweir.operators.periods import filter_since
from tallyweir.operators.transfers.partners import (
    CELL_KEY,
    LEG_COLUMNS,
    AMOUNT_DAY_KEY,
    PairingRule,
    add_leg_columns,
    count_partners,
    join_opposite_legs,
    mark_partnered,
    find_nearest_partners,
    find_partner_pairs,
    filter_partnered_legs,
)
from tallyweir.scaling.components import connected_components
from tallyweir.scaling.frames import (
    first_row_per_group,
    skew_aware_join,
    top_n_per_group,
)
from tallyweir.scaling.workspace import materialise
from tallyweir.schema import TXN_KEY

logger = logging.getLogger(__name__)

RECENT_DAYS = 30

# Candidate pairs are stricter than partners: exact amounts, and 72 hours rather than 3 calendar days.
_EXACT_MATCH_RULE = PairingRule(window_days=3, tolerance=Decimal(0))
_WITHIN_TIME_WINDOW = f"elapsed <= {_EXACT_MATCH_RULE.window_days * MICROS_PER_DAY}"
_DAYS_DIFF_EXPR = f"elapsed / {MICROS_PER_DAY} AS days_diff"
_DISPLAY_COLUMNS = (
    "txn_id",
    "posted_at",
    "merchant",
    "amount",
    "account",
    "source",
    "description_raw",
)


def find_candidate_pairs(ledger: DataFrame) -> DataFrame:
    """Return all unflagged pairs with exactly opposite amounts in different accounts within 72 hours."""
    legs = add_leg_columns(ledger.where(is_real())).select(
        *LEG_COLUMNS, "posted_at", "amount"
    )
    return (
        find_partner_pairs(
            legs.where("amount > 0"), legs.where("amount < 0"), _EXACT_MATCH_RULE
        )
        .withColumn("elapsed", expr("abs(leg.micros - partner.micros)"))
        .where(_WITHIN_TIME_WINDOW)
        .selectExpr(
            "owner_id",
            "leg.txn_id AS in_txn_id",
            "partner.txn_id AS out_txn_id",
            "leg.account AS in_account",
            "partner.account AS out_account",
            "leg.posted_at AS in_posted_at",
            "partner.posted_at AS out_posted_at",
            "leg.amount",
            _DAYS_DIFF_EXPR,
        )
    )


def find_closest_pairs(ledger: DataFrame, limit: int = 10) -> DataFrame:
    """Return each owner's `limit` candidate pairs closest in time, with the inflow's details.

    Pairs are defined as in `find_candidate_pairs`. The top pairs can only involve the inflows that
    rank highest by time to their nearest partner, so those inflows are selected first and only
    they are joined to the outflows.
    """
    legs = add_leg_columns(ledger.where(is_real())).where("amount != 0")
    legs = filter_partnered_legs(
        legs.select(*dict.fromkeys([*LEG_COLUMNS, *_DISPLAY_COLUMNS])),
        _EXACT_MATCH_RULE,
    )
    inflows = legs.where("cents > 0")
    outflows = legs.where("cents < 0")
    min_elapsed_per_inflow = (
        find_nearest_partners(inflows, outflows, _EXACT_MATCH_RULE)
        .groupBy("owner_id", "leg.txn_id", "leg.account", "leg.cents", "leg.micros")
        .agg(F.min("elapsed").alias("elapsed"))
    )
    top_inflows = top_n_per_group(
        min_elapsed_per_inflow, ["owner_id"], ["elapsed", "txn_id"], limit
    )
    alias_exprs = [
        f"{name} AS other_{name}" for name in ("txn_id", "account", "micros")
    ]
    aliased_outflows = outflows.selectExpr("owner_id", "-cents AS cents", *alias_exprs)
    pairs = (
        skew_aware_join(aliased_outflows, top_inflows, ["owner_id", "cents"], "inner")
        .withColumn("elapsed", expr("abs(micros - other_micros)"))
        .where(f"account != other_account AND {_WITHIN_TIME_WINDOW}")
        .select(*TXN_KEY, "other_txn_id", "other_account", "elapsed")
    )
    return (
        top_n_per_group(
            pairs, ["owner_id"], ["elapsed", "txn_id", "other_txn_id"], limit
        )
        .join(inflows, TXN_KEY)
        .selectExpr(
            "owner_id",
            "position",
            *_DISPLAY_COLUMNS,
            "other_txn_id",
            "other_account",
            _DAYS_DIFF_EXPR,
        )
    )


def get_latest_flagged_rows(
    ledger: DataFrame, flag_col: str, now: datetime, limit: int
) -> DataFrame:
    """Return each owner's latest rows with `flag_col` set, since midnight `RECENT_DAYS` days before `now`."""
    start = datetime.combine(now.date() - timedelta(days=RECENT_DAYS), time.min)
    recent_flagged = filter_since(ledger, start).where(flag_col)
    latest_rows = top_n_per_group(
        recent_flagged, ["owner_id"], [desc("posted_at"), "txn_id"], limit
    )
    return latest_rows.select("owner_id", "position", *_DISPLAY_COLUMNS)


def audit(ledger: DataFrame, now: datetime) -> DataFrame:
    """Return each owner's 20 latest transfers, 10 closest unflagged pairs and 10 latest refunds."""
    if "internal_transfer" not in ledger.columns:
        raise ValueError(
            "The ledger has no internal_transfer column; load or migrate it first"
        )
    sections = {
        "transfer": get_latest_flagged_rows(ledger, "internal_transfer", now, limit=20),
        "pair": find_closest_pairs(ledger, limit=10),
    }
    if "is_refund" in ledger.columns:
        sections["refund"] = get_latest_flagged_rows(ledger, "is_refund", now, limit=10)
    else:
        logger.warning("The ledger has no is_refund column, so the audit skips refunds")
    labelled_sections = [
        section_df.selectExpr("owner_id", f"'{name}' AS section", "* EXCEPT (owner_id)")
        for name, section_df in sections.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_sections
    )


def find_missed_legs(ledger: DataFrame, rule: PairingRule = PairingRule()) -> DataFrame:
    """Return rows that pairing will never flag because all their partners were flagged by keyword."""
    legs = filter_partnered_legs(
        add_leg_columns(ledger).select(
            *LEG_COLUMNS, "posted_at", "amount", "internal_transfer"
        ),
        rule,
    )
    unflagged_legs = legs.where(is_real())
    flagged_legs = legs.where(is_transfer())
    missed_legs = materialise(
        mark_partnered(unflagged_legs, unflagged_legs, rule).where("NOT has_partner")
    )
    nearest_partners = find_nearest_partners(
        missed_legs, flagged_legs, rule
    ).selectExpr(
        "owner_id",
        "leg.txn_id",
        "elapsed",
        "partner.txn_id AS partner_txn_id",
        "partner.account AS partner_account",
    )
    return (
        skew_aware_join(
            missed_legs,
            count_partners(missed_legs, flagged_legs, rule),
            CELL_KEY,
            "inner",
        )
        .join(
            first_row_per_group(
                nearest_partners, TXN_KEY, ["elapsed", "partner_txn_id"]
            ),
            TXN_KEY,
        )
        .selectExpr(
            *TXN_KEY,
            "posted_at",
            "account",
            "amount",
            "partners AS flagged_partners",
            "partner_txn_id",
            "partner_account",
        )
    )


def find_transfer_clusters(
    ledger: DataFrame, rule: PairingRule = PairingRule()
) -> DataFrame:
    """Cluster the unflagged rows that have a partner into connected components.

    An unambiguous transfer is a cluster of two rows that nets to zero. The graph has one node per
    distinct `CELL_KEY`. Each node has edges only to the min and max account of each matching
    `AMOUNT_DAY_KEY` group, which yields the same components as edges to every other account.
    """
    legs = filter_partnered_legs(
        add_leg_columns(ledger.where(is_real())).select(*CELL_KEY, "txn_id", "amount"),
        rule,
    )
    legs = legs.withColumn("node", concat_ws("|", *CELL_KEY))
    nodes = legs.select(*CELL_KEY, "node").distinct()
    account_node = struct("account", "node")
    account_ranges = nodes.groupBy(*AMOUNT_DAY_KEY).agg(
        array(F.min(account_node), F.max(account_node)).alias("ends")
    )
    edges = (
        join_opposite_legs(nodes, account_ranges, rule)
        .select("account", "node", explode("other.ends").alias("end"))
        .where("account != end.account")
        .selectExpr("node AS a", "end.node AS b")
    )
    clustered_legs = materialise(
        skew_aware_join(legs, connected_components(edges), ["node"], "inner")
    )
    cluster_stats = clustered_legs.groupBy("component").agg(
        F.min("txn_id").alias("cluster_id"),
        count("*").alias("cluster_size"),
        money_sum().alias("cluster_net"),
    )
    return skew_aware_join(
        clustered_legs.select(*TXN_KEY, "component"), cluster_stats, ["component"]
    ).drop("component")
