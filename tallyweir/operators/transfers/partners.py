"""Transfer partner lookups that avoid pairwise row comparisons.

Two rows are partners if they have the same owner, different accounts, opposite amounts within a
tolerance and posting dates within a window. For a high-volume owner, the number of such pairs grows
quadratically. Rows are therefore first aggregated into *amount-day groups* (owner, amount, day).
Each group joins to a bounded number of opposite groups, regardless of how many rows they contain.
A *cell* is the subset of an amount-day group that belongs to one account.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lit, pmod, struct

from tallyweir.functions.money import cents
from tallyweir.functions.times import epoch_days, epoch_micros
from tallyweir.scaling.frames import skew_aware_join
from tallyweir.scaling.ordered import OrderedGroups
from tallyweir.scaling.places import fetch_selected_rows, sieve
from tallyweir.scaling.workspace import materialise
from tallyweir.schema import TXN_KEY

AMOUNT_DAY_KEY = ["owner_id", "cents", "day"]
CELL_KEY = [*AMOUNT_DAY_KEY, "account"]
LEG_COLUMNS = [*CELL_KEY, "txn_id", "micros"]

_BAND_JOIN_KEY = ["_amounts", "_days", "owner_id"]
# When enumerating pairs, each cell is salted into shards of about this many rows.
_ROWS_PER_SHARD = 64


@dataclass(frozen=True)
class PairingRule:
    """Limits for pairing two legs: calendar days apart and absolute sum of their amounts."""

    window_days: int = 3
    tolerance: Decimal = Decimal("0.01")

    def __post_init__(self) -> None:
        if self.window_days < 0 or self.tolerance < 0:
            raise ValueError("The pairing window and tolerance cannot be negative")

    @property
    def tolerance_cents(self) -> int:
        """The tolerance truncated to whole cents, since amounts have no sub-cent precision."""
        return int(Decimal(str(self.tolerance)) * 100)


def add_leg_columns(ledger: DataFrame) -> DataFrame:
    """Add the integer columns used for pairing: `cents`, `day` and `micros`."""
    return ledger.withColumns(
        {"cents": cents(), "day": epoch_days(), "micros": epoch_micros()}
    )


def join_opposite_legs(
    left: DataFrame, right: DataFrame, rule: PairingRule, also_on: Sequence[str] = ()
) -> DataFrame:
    """Join rows with opposite amounts within `rule`, returning the right row as struct `other`.

    This is an equi-join on amount and day bands; each left row probes at most four of them.
    Accounts are not compared. The right side must be aggregated to amount-day groups or cells,
    not individual transactions.
    """
    tolerance_cents = rule.tolerance_cents
    window_days = rule.window_days
    banded_right = right.selectExpr(
        "owner_id", *also_on, *_band_key_exprs(rule), "struct(*) AS other"
    )
    return (
        _explode_probe_bands(left, rule)
        .join(banded_right, [*_BAND_JOIN_KEY, *also_on])
        .where(
            f"abs(cents + other.cents) <= {tolerance_cents} AND abs(day - other.day) <= {window_days}"
        )
        .drop("_amounts", "_days")
    )


def filter_pairable_rows(ledger: DataFrame, rule: PairingRule) -> DataFrame:
    """Keep rows that may have a partner. Most outflows have no matching inflow and are dropped."""
    legs = add_leg_columns(ledger)
    is_outflow = col("cents") < -rule.tolerance_cents
    inflows = legs.where(~is_outflow)
    outflows = legs.where(is_outflow)
    candidate_outflows = sieve(
        outflows.selectExpr("*", *_band_key_exprs(rule)),
        _explode_probe_bands(inflows, rule),
        _BAND_JOIN_KEY,
    )
    return fetch_selected_rows(
        ledger,
        inflows.select(*ledger.columns).union(
            candidate_outflows.select(*ledger.columns)
        ),
    )


def account_range_aggs() -> list[Column]:
    """Return aggregate expressions for the minimum and maximum account name.

    These are sufficient to test whether a group contains any account other than a given one.
    """
    return [
        F.min("account").alias("first_account"),
        F.max("account").alias("last_account"),
    ]


def mark_partnered(
    legs: DataFrame, candidates: DataFrame, rule: PairingRule
) -> DataFrame:
    """Add `has_partner`: whether a leg that is itself in `candidates` has a partner there."""
    with_account_range = skew_aware_join(
        legs, _get_opposite_account_range(candidates, rule), AMOUNT_DAY_KEY
    )
    return with_account_range.selectExpr(
        "* EXCEPT (first_account, last_account)",
        "(first_account != account OR last_account != account) IS TRUE AS has_partner",
    )


def filter_partnered_legs(legs: DataFrame, rule: PairingRule) -> DataFrame:
    """Keep legs that have a partner in `legs`, rebalanced and materialised for later stages."""
    partnered_legs = (
        mark_partnered(legs, legs, rule).where("has_partner").drop("has_partner")
    )
    return materialise(partnered_legs.hint("rebalance"))


def count_partners(
    legs: DataFrame, candidates: DataFrame, rule: PairingRule
) -> DataFrame:
    """Count the `partners` in `candidates` for each cell of `legs`, omitting cells with none."""
    # The partner count is all opposite rows minus those in the same account.
    scopes_expr = "stack(2, 1, '', -1, account) AS (sign, scope)"
    counts = (
        candidates.selectExpr(*AMOUNT_DAY_KEY, scopes_expr)
        .groupBy(*AMOUNT_DAY_KEY, "sign", "scope")
        .count()
    )
    cells = legs.select(*CELL_KEY).distinct().selectExpr("*", scopes_expr)
    return (
        join_opposite_legs(cells, counts, rule, also_on=["sign", "scope"])
        .groupBy(*CELL_KEY)
        .agg(expr("sum(sign * other.count) AS partners"))
        .where("partners > 0")
    )


def find_nearest_partners(
    legs: DataFrame, candidates: DataFrame, rule: PairingRule, apart: str = "account"
) -> DataFrame:
    """Find each leg's nearest earlier and later partner in `candidates` per amount in tolerance.

    Timestamp ties are broken by lowest id. Returns `owner_id`, the structs `leg` and `partner`,
    and `elapsed` in microseconds. `apart` names the column in which partners must differ.

    This is a forward and backward as-of join. If the preceding candidate is in the leg's own
    account, the result is the last candidate before that account's consecutive run of rows.
    """
    leg_struct = struct(
        *dict.fromkeys(["txn_id", "account", "cents", "day", "micros", apart])
    )
    tolerance_cents = rule.tolerance_cents
    target_cents = expr(
        f"explode(sequence(-cents - {tolerance_cents}, -cents + {tolerance_cents})) AS lane"
    )
    probes = legs.select(
        "owner_id", target_cents, leg_struct.alias("leg"), lit(True).alias("asks")
    )
    candidate_rows = candidates.select("owner_id", "cents", leg_struct, lit(False))
    timeline = probes.union(candidate_rows).withColumn(
        "direction", explode(lit([1, -1]))
    )
    order_by = [expr("direction * leg.micros"), "asks", desc("leg.txn_id")]
    return (
        OrderedGroups.of(timeline, ["lane", "owner_id", "direction"], order_by)
        .previous("passed", expr("if(asks, NULL, leg)"))
        .previous(
            "spare",
            expr(f"if(NOT asks AND leg.{apart} != passed.{apart}, passed, NULL)"),
        )
        .rows.where("asks")
        .withColumn(
            "partner", expr(f"if(leg.{apart} != passed.{apart}, passed, spare)")
        )
        .where(f"abs(leg.day - partner.day) <= {rule.window_days}")
        .selectExpr(
            "owner_id", "leg", "partner", "abs(leg.micros - partner.micros) AS elapsed"
        )
    )


def find_partner_pairs(
    legs: DataFrame, candidates: DataFrame, rule: PairingRule
) -> DataFrame:
    """Pair every leg with each of its partners in `candidates`, as structs `leg` and `partner`.

    Use only when the pairs themselves are needed. Legs are joined to cells first, so the row-level
    join produces only true partners. Large cells are salted to spread their pairs across tasks.
    """
    shard_counts = candidates.groupBy(*CELL_KEY).agg(
        expr(f"int(ceil(count(*) / {_ROWS_PER_SHARD})) AS shards")
    )
    opposite_cells = join_opposite_legs(
        legs.selectExpr(*CELL_KEY, "struct(*) AS leg"), shard_counts, rule
    )
    leg_cell_pairs = materialise(
        opposite_cells.where("account != other.account").select("leg", "other")
    )
    shard_ids = expr("explode(sequence(0, shards - 1))")
    probes = leg_cell_pairs.select("other.*", "leg").withColumn("shard", shard_ids)
    salted_candidates = skew_aware_join(
        candidates.selectExpr(*CELL_KEY, "txn_id", "struct(*) AS partner"),
        leg_cell_pairs.select("other.*").distinct(),
        CELL_KEY,
        "inner",
    ).withColumn("shard", pmod(F.hash(*TXN_KEY), "shards"))
    return probes.join(salted_candidates.hint("merge"), [*CELL_KEY, "shard"]).select(
        "owner_id", "leg", "partner"
    )


def _get_band_widths(rule: PairingRule) -> tuple[int, int]:
    return 4 * rule.tolerance_cents + 1, 4 * rule.window_days + 1


def _band_key_exprs(rule: PairingRule) -> list[str]:
    amount_width, day_width = _get_band_widths(rule)
    return [f"cents div {amount_width} AS _amounts", f"day div {day_width} AS _days"]


def _explode_probe_bands(legs: DataFrame, rule: PairingRule) -> DataFrame:
    """Explode each leg into one row per (amount band, day band) that could contain a partner."""
    tolerance_cents, window_days, (amount_width, day_width) = (
        rule.tolerance_cents,
        rule.window_days,
        _get_band_widths(rule),
    )
    amount_bands = f"sequence((-cents - {tolerance_cents}) div {amount_width}, (-cents + {tolerance_cents}) div {amount_width})"
    day_bands = f"sequence((day - {window_days}) div {day_width}, (day + {window_days}) div {day_width})"
    probes = legs.selectExpr("*", f"explode({amount_bands}) AS _amounts")
    return probes.selectExpr("*", f"explode({day_bands}) AS _days")


def _get_opposite_account_range(legs: DataFrame, rule: PairingRule) -> DataFrame:
    """For each amount-day group, compute `account_range_aggs` over all its opposite groups."""
    account_ranges = legs.groupBy(*AMOUNT_DAY_KEY).agg(*account_range_aggs())
    # The join condition is symmetric, so only the inflows, which are far fewer, need to probe.
    tolerance_cents = rule.tolerance_cents
    group_pairs = join_opposite_legs(
        account_ranges.where(f"cents >= {-tolerance_cents}"),
        account_ranges.where(f"cents <= {tolerance_cents}"),
        rule,
    )
    both_directions_expr = """stack(2, cents, day, other.first_account, other.last_account,
                            other.cents, other.day, first_account, last_account)"""
    return (
        group_pairs.selectExpr(
            "owner_id",
            f"{both_directions_expr} AS (cents, day, first_account, last_account)",
        )
        .groupBy(*AMOUNT_DAY_KEY)
        .agg(
            F.min("first_account").alias("first_account"),
            F.max("last_account").alias("last_account"),
        )
    )
