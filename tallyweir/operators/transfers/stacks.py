"""Bulk matching of tied transfer legs by rank.

A *tie group* (the `stack` column) is an owner's legs with the same amount and timestamp. Most hold
a single leg, but date-only sources produce large ones. A *match group* (the `meeting` column) is a
set of outgoing and incoming tie groups that are exactly each other's nearest neighbours. If no
account appears on both sides, all its pairs tie on time and amount, and no outside leg can rank
higher. Ties are broken by transaction id, so the n-th outgoing leg matches the n-th incoming leg.

If exactly two accounts pay each other, each leg belongs to only one direction, so the same
reasoning applies to each direction separately.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, expr, struct

from tallyweir.operators.transfers.partners import (
    PairingRule,
    account_range_aggs,
    find_nearest_partners,
)
from tallyweir.scaling.frames import skew_aware_join
from tallyweir.scaling.ordered import OrderedGroups
from tallyweir.scaling.workspace import materialise_as_table

_TIE_GROUP_KEY = ["owner_id", "cents", "micros"]
_MATCH_GROUP_KEY = ["owner_id", "meeting"]


def match_tie_groups(legs: DataFrame, rule: PairingRule) -> DataFrame:
    """Return `owner_id`, `out_txn_id` and `in_txn_id` for all pairs that can be matched by rank."""
    grouped_legs = materialise_as_table(
        skew_aware_join(legs, _build_match_groups(legs, rule), _TIE_GROUP_KEY, "inner")
    )
    directed_legs = skew_aware_join(
        grouped_legs,
        _filter_conflict_free_groups(grouped_legs),
        _MATCH_GROUP_KEY,
        "inner",
    ).selectExpr(
        *_MATCH_GROUP_KEY,
        "txn_id",
        "cents < 0 AS is_out",
        "two_way AND (account = first_account) = (cents < 0) AS direction",
    )
    ordered_groups = OrderedGroups.of(
        directed_legs, [*_MATCH_GROUP_KEY, "direction", "is_out"], ["txn_id"]
    )
    return materialise_as_table(
        ordered_groups.numbered("rank")
        .rows.groupBy(*_MATCH_GROUP_KEY, "direction", "rank")
        .agg(
            expr("max(if(is_out, txn_id, NULL)) AS out_txn_id"),
            expr("max(if(is_out, NULL, txn_id)) AS in_txn_id"),
        )
        .dropna()
        .select("owner_id", "out_txn_id", "in_txn_id")
    )


def _filter_conflict_free_groups(grouped_legs: DataFrame) -> DataFrame:
    """Return match groups with no account on both sides, plus `two_way` groups of two accounts."""
    return (
        grouped_legs.groupBy(*_MATCH_GROUP_KEY, "account")
        .agg(expr("min(cents) < 0 AND max(cents) > 0 AS on_both_sides"))
        .groupBy(*_MATCH_GROUP_KEY)
        .agg(
            bool_or("on_both_sides").alias("two_way"),
            F.min("account").alias("first_account"),
            count("*").alias("accounts"),
        )
        .where("NOT two_way OR accounts = 2")
    )


def _build_match_groups(legs: DataFrame, rule: PairingRule) -> DataFrame:
    """Assign a match group id (`meeting`) to tie groups that are exactly each other's nearest."""
    closest_groups = materialise_as_table(_find_closest_tie_groups(legs, rule))
    outgoing_candidates = closest_groups.where("stack.cents < 0").selectExpr(
        "owner_id", "stack AS chooser", "closest AS ins", "explode(closest) AS stack"
    )
    return (
        outgoing_candidates.join(
            closest_groups.withColumnRenamed("closest", "outs"), ["owner_id", "stack"]
        )
        .where("array_contains(outs, chooser)")
        .groupBy("owner_id", "outs", "ins")
        .count()
        .where("count = size(outs) * size(ins)")
        .selectExpr("owner_id", "outs[0] AS meeting", "inline(concat(outs, ins))")
    )


def _find_closest_tie_groups(legs: DataFrame, rule: PairingRule) -> DataFrame:
    """Return each tie group's `closest` opposite-sign groups (by time, then amount) as a sorted array."""
    tie_groups = legs.groupBy(*_TIE_GROUP_KEY, "day").agg(
        F.min("txn_id").alias("txn_id"), *account_range_aggs()
    )
    # A tie group spanning several accounts can pair with any account, so give it a unique synthetic one.
    account_key = expr(
        "array(first_account, if(first_account = last_account, '', '#' || txn_id))"
    )
    tie_groups = materialise_as_table(tie_groups.withColumn("account", account_key))
    candidate_expr = """struct(struct(elapsed, abs(leg.cents + partner.cents) AS gap) AS distance,
                       struct(partner.cents, partner.micros) AS stack)"""
    return (
        find_nearest_partners(tie_groups, tie_groups, rule)
        .where("(leg.cents < 0) != (partner.cents < 0)")
        .groupBy("owner_id", struct("leg.cents", "leg.micros").alias("stack"))
        .agg(expr(f"sort_array(collect_set({candidate_expr})) AS choices"))
        .selectExpr(
            "owner_id",
            "stack",
            "filter(choices, choice -> choice.distance = choices[0].distance).stack AS closest",
        )
    )
