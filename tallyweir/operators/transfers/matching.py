"""Greedy one-to-one matching of outgoing and incoming legs, closest first.

Accepting candidates in rank order is equivalent to repeatedly accepting mutual best matches in any
order, so the work can run in parallel. Simple cases, from two isolated legs to the largest tie
groups, are resolved with joins (see `stacks`). Only the remaining legs are matched iteratively on
executors, where most owners fit in one task. Larger owners are split into blocks of bounded size,
and each leg is annotated with its best candidate outside its block, so that no block accepts a pair
that another could invalidate. Legs that are still unmatched are retried in the next pass.
"""

from functools import reduce

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyweir.functions.times import MICROS_PER_DAY
from tallyweir.operators.transfers import block_matcher
from tallyweir.operators.transfers.partners import (
    LEG_COLUMNS,
    PairingRule,
    add_leg_columns,
    find_nearest_partners,
    filter_partnered_legs,
)
from tallyweir.operators.transfers.stacks import match_tie_groups
from tallyweir.scaling.frames import get_group_limit, split_by_group_size
from tallyweir.scaling.ordered import OrderedGroups
from tallyweir.scaling.workspace import materialise_as_table, materialise
from tallyweir.schema import TXN_KEY

# Pickle the matcher by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(block_matcher)

_PAIR = ["owner_id", "out_txn_id", "in_txn_id"]


def match_one_to_one(ledger: DataFrame, rule: PairingRule = PairingRule()) -> DataFrame:
    """Match outflows to inflows, using each row at most once and ignoring stored flags.

    Candidates are ranked by elapsed time, then by the absolute sum of their amounts, then by id.
    """
    legs = filter_partnered_legs(
        add_leg_columns(ledger).where("amount != 0").select(*LEG_COLUMNS, "amount"),
        rule,
    )
    pairs = _find_accepted_pairs(legs, rule)
    for side in ("out", "in"):
        side_columns = [
            f"{name} AS {side}_{name}"
            for name in ("txn_id", "account", "amount", "micros")
        ]
        pairs = pairs.join(
            legs.selectExpr("owner_id", *side_columns), ["owner_id", f"{side}_txn_id"]
        )
    return pairs.selectExpr(
        *_PAIR,
        "out_account",
        "in_account",
        "out_amount",
        "in_amount",
        f"abs(out_micros - in_micros) / {MICROS_PER_DAY} AS days_diff",
    )


def _find_accepted_pairs(legs: DataFrame, rule: PairingRule) -> DataFrame:
    accepted_pairs = []
    while True:
        accepted_pairs.append(match_tie_groups(legs, rule))
        small_groups, large_groups = split_by_group_size(
            _get_unmatched_legs(legs, accepted_pairs[-1], rule), ["owner_id"]
        )
        accepted_pairs.append(_match_per_owner(small_groups, rule))
        if large_groups is None:
            break
        blocks = materialise(_cut_into_blocks(large_groups))
        pairs = _match_per_block(blocks, rule, apart="block")
        if pairs.isEmpty():
            # The cross-block search ignores accounts and can stall. Fall back to the true best
            # candidates, which cannot.
            pairs = _match_per_block(blocks, rule, apart="account")
        if pairs.isEmpty():
            break
        accepted_pairs.append(pairs)
        legs = _get_unmatched_legs(large_groups, pairs, rule)
    return reduce(DataFrame.unionByName, accepted_pairs)


def _get_unmatched_legs(
    legs: DataFrame, pairs: DataFrame, rule: PairingRule
) -> DataFrame:
    matched_keys = pairs.selectExpr(
        "owner_id", "explode(array(out_txn_id, in_txn_id)) AS txn_id"
    )
    return filter_partnered_legs(
        materialise_as_table(legs.join(matched_keys, TXN_KEY, "left_anti")), rule
    )


def _match_per_owner(legs: DataFrame, rule: PairingRule) -> DataFrame:
    blocks = legs.selectExpr("*", "0 AS block", "boolean(NULL) AS outside")
    return _compute_votes(blocks, rule).select(*_PAIR)


def _cut_into_blocks(legs: DataFrame) -> DataFrame:
    """Assign a `block` number that groups legs close in absolute amount and time.

    Legs with the same amount and timestamp are matched in id order, so large tie groups are split
    into chunks, and the leading chunks of adjacent tie groups share a block.
    """
    group_limit = get_group_limit(legs.sparkSession)
    tie_groups = OrderedGroups.of(
        legs, ["owner_id", "cents", "micros"], ["txn_id"]
    ).numbered("depth")
    chunk_index = expr(f"(depth - 1) div {max(group_limit // 4, 1)}")
    order_by = [chunk_index, F.abs("cents"), "micros", "txn_id"]
    numbered_legs = (
        OrderedGroups.of(tie_groups.rows, ["owner_id"], order_by).numbered("place").rows
    )
    return numbered_legs.selectExpr(
        *LEG_COLUMNS, f"(place - 1) div {group_limit} AS block"
    )


def _match_per_block(blocks: DataFrame, rule: PairingRule, apart: str) -> DataFrame:
    """Return the pairs that get a vote from both legs, within one block or across two."""
    rank_expr = """struct(
        elapsed,
        abs(leg.cents + partner.cents) AS gap,
        if(leg.cents < 0, leg.txn_id, partner.txn_id) AS out_txn_id,
        if(leg.cents < 0, partner.txn_id, leg.txn_id) AS in_txn_id)"""
    candidate_expr = (
        f"struct({rank_expr} AS rank, leg.account != partner.account AS fits)"
    )
    outside_candidates = (
        find_nearest_partners(blocks, blocks, rule, apart)
        .where("(leg.cents < 0) != (partner.cents < 0)")
        .groupBy("owner_id", "leg.txn_id")
        .agg(expr(f"min({candidate_expr}) AS outside"))
    )
    votes = _compute_votes(blocks.join(outside_candidates, TXN_KEY, "left"), rule)
    mutual_pairs = (
        votes.groupBy(*_PAIR).agg(F.sum("votes").alias("votes")).where("votes = 2")
    )
    return materialise(mutual_pairs.select(*_PAIR))


def _compute_votes(blocks: DataFrame, rule: PairingRule) -> DataFrame:
    window_days = rule.window_days
    tolerance_cents = rule.tolerance_cents
    return blocks.groupBy("owner_id", "block").applyInArrow(
        lambda block: block_matcher.match_block(block, window_days, tolerance_cents),
        "owner_id bigint, out_txn_id string, in_txn_id string, votes bigint",
    )
