"""Flag transfers that cannot be identified from their text by finding their opposite legs."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    lit,
    when,
)

from tallyweir.functions.literals import literal_struct_array, create_lookup_table
from tallyweir.functions.money import money_sum
from tallyweir.functions.predicates import is_real
from tallyweir.operators.transfers.partners import (
    CELL_KEY,
    AMOUNT_DAY_KEY,
    PairingRule,
    account_range_aggs,
    add_leg_columns,
    join_opposite_legs,
    mark_partnered,
    filter_partnered_legs,
)
from tallyweir.scaling.frames import skew_aware_join, top_n_per_group
from tallyweir.scaling.workspace import materialise_as_table
from tallyweir.schema import MONEY_TYPE

SWEEP_WINDOWS = (0, 1, 3, 7, 14)
SWEEP_TOLERANCES = (Decimal("0.00"), Decimal("0.01"), Decimal("0.50"))

_IN_OTHER_ACCOUNT = "account != other.first_account OR account != other.last_account"
_GRID_CELL_KEY = ["owner_id", "slack", "amounts", "days"]
_LEG_NUMERIC_COLUMNS = ("cents", "day", "micros")


def flag_pairs(ledger: DataFrame, rule: PairingRule = PairingRule()) -> DataFrame:
    """Set `internal_transfer` on every unflagged row that has an unflagged partner.

    Adds `newly_flagged`. Pairing is not one-to-one, and a second run flags no additional rows.
    """
    legs = add_leg_columns(ledger)
    return (
        mark_partnered(legs, legs.where(is_real()), rule)
        .withColumn("newly_flagged", col("has_partner") & is_real())
        .withColumn("internal_transfer", expr("newly_flagged OR internal_transfer"))
        .select(*ledger.columns, "newly_flagged")
    )


def flag_pairs_in_steps(
    ledger: DataFrame, rule: PairingRule = PairingRule()
) -> DataFrame:
    """Simulate running `flag_pairs` incrementally after each numbered `step` of incoming rows.

    Adds `flagged_in`, the step in which a row is paired, or null. Two partners are paired in the
    later of their steps, unless one was already flagged. This is solved by fixed-point iteration,
    starting with nothing flagged; each iteration finalises at least one more step, often several.
    Iterations process only cells that have a partner, so the ledger is not rescanned per step.
    Cells compress so well that Spark would treat millions as a small table and broadcast them in
    every iteration, so their joins use a sort-merge hint.
    """
    legs = add_leg_columns(ledger)
    cell_step_key = [*CELL_KEY, "step"]
    cells = filter_partnered_legs(
        legs.where(is_real()).select(*cell_step_key), rule
    ).distinct()
    cells = cells.withColumn("flagged_in", lit(None).cast("bigint"))
    while True:
        account_ranges = cells.groupBy(*AMOUNT_DAY_KEY, "step", "flagged_in").agg(
            *account_range_aggs()
        )
        pairing_step_expr = (
            "if(other.flagged_in < step, NULL, greatest(step, other.step))"
        )
        updated_cells = materialise_as_table(
            join_opposite_legs(cells, account_ranges.hint("merge"), rule)
            .where(_IN_OTHER_ACCOUNT)
            .groupBy(*cell_step_key, col("flagged_in").alias("assumed"))
            .agg(expr(f"bigint(min({pairing_step_expr})) AS flagged_in"))
        )
        cells = updated_cells.drop("assumed")
        if updated_cells.where("NOT assumed <=> flagged_in").isEmpty():
            break
    return (
        skew_aware_join(legs, cells.hint("merge"), cell_step_key)
        .withColumn("flagged_in", when(is_real(), col("flagged_in")))
        .withColumn(
            "internal_transfer", expr("flagged_in IS NOT NULL OR internal_transfer")
        )
        .drop(*_LEG_NUMERIC_COLUMNS)
    )


def sweep_pairing_parameters(
    ledger: DataFrame,
    windows: Sequence[int] = SWEEP_WINDOWS,
    tolerances: Sequence[Decimal] = SWEEP_TOLERANCES,
) -> DataFrame:
    """Summarise what `flag_pairs` would flag for each combination of window and tolerance.

    For each tolerance, one join finds the distance in days to each cell's nearest partner, which
    determines the result for all windows. Rows that cannot pair even under the widest setting are
    filtered out first.
    """
    cents_by_tolerance = {
        value: PairingRule(tolerance=value).tolerance_cents for value in tolerances
    }
    legs = _prefilter_partnered_legs(
        add_leg_columns(ledger.where(is_real())),
        max(cents_by_tolerance.values()),
        max(windows),
    )
    cells = legs.groupBy(*CELL_KEY).agg(
        count("*").alias("n"), F.sum(F.abs("amount")).alias("amount")
    )
    partner_distances = days_to_partners(
        materialise_as_table(cells),
        sorted(set(cents_by_tolerance.values())),
        max(windows),
    )
    param_schema = {
        "window_days": "int",
        "amount_tolerance": MONEY_TYPE,
        "tolerance_cents": "bigint",
    }
    param_grid = [
        {
            "window_days": window,
            "amount_tolerance": str(tolerance),
            "tolerance_cents": tolerance_cents,
        }
        for window in windows
        for tolerance, tolerance_cents in cents_by_tolerance.items()
    ]
    flagged_totals = (
        partner_distances.select(
            "*", inline(literal_struct_array(param_grid, param_schema))
        )
        .where("slack = tolerance_cents AND days_away <= window_days")
        .groupBy(*param_schema)
        .agg(
            F.sum("n").alias("flagged_rows"),
            money_sum().alias("flagged_amount"),
            count_distinct("owner_id").alias("owners"),
        )
    )
    param_table = create_lookup_table(ledger.sparkSession, param_grid, param_schema)
    return (
        param_table.join(flagged_totals, list(param_schema), "left")
        .drop("tolerance_cents")
        .fillna(0)
    )


def days_to_partners(cells: DataFrame, slacks: Sequence[int], window: int) -> DataFrame:
    """Compute `days_away` from the nearest partner per cell and `slack` (tolerance in cents).

    Distances are exact up to `window`. Each cell probes at most four buckets of an amount-by-day
    grid, regardless of its owner's row count. Amounts are split into bands of width `slack + 1`,
    so a tolerance range that overlaps a band includes one of its boundaries. Each bucket therefore
    stores, per band and day, only the two accounts closest to each boundary.
    """
    cells = cells.withColumn("slack", explode(lit(list(slacks)).cast("array<bigint>")))
    boundary_key = ["owner_id", "slack", "band", "day", "side"]
    amount_width = "(4 * slack + 1)"
    day_width = 4 * window + 1
    band_extremes = (
        cells.selectExpr(
            "*", "cents - pmod(cents, slack + 1) AS band", "stack(2, 1, -1) AS side"
        )
        .groupBy(*boundary_key, "account")
        .agg(expr("min(side * cents) AS depth"))
    )
    grid_buckets = (
        top_n_per_group(band_extremes, boundary_key, ["depth", "account"], 2)
        .withColumn("cents", expr("side * depth"))
        .selectExpr(
            "*", f"cents div {amount_width} AS amounts", f"day div {day_width} AS days"
        )
        .groupBy(*_GRID_CELL_KEY)
        .agg(expr("collect_set(struct(cents, day, account)) AS offers"))
    )
    amount_buckets = f"sequence((-cents - slack) div {amount_width}, (-cents + slack) div {amount_width})"
    day_buckets = (
        f"sequence((day - {window}) div {day_width}, (day + {window}) div {day_width})"
    )
    probes = cells.selectExpr("*", f"explode({amount_buckets}) AS amounts")
    probes = probes.selectExpr("*", f"explode({day_buckets}) AS days")
    partners_expr = (
        "filter(offers, o -> o.account != account AND abs(o.cents + cents) <= slack)"
    )
    return (
        skew_aware_join(probes, grid_buckets.hint("merge"), _GRID_CELL_KEY, "inner")
        .groupBy(*cells.columns)
        .agg(
            expr(
                f"min(array_min(transform({partners_expr}, o -> abs(o.day - day)))) AS days_away"
            )
        )
    )


def _prefilter_partnered_legs(
    legs: DataFrame, tolerance_cents: int, window: int
) -> DataFrame:
    """Return a superset of the legs with a partner within `tolerance_cents` and `window` days.

    Amounts and days are bucketed by those sizes, so partners are at most one bucket apart however
    wide the setting is.
    """
    bucketed_legs = legs.selectExpr(
        "owner_id",
        "account",
        "amount",
        "struct(cents, day) AS exact",
        f"cents div {max(tolerance_cents, 1)} AS cents",
        f"day div {max(window, 1)} AS day",
    )
    marked_legs = mark_partnered(
        bucketed_legs,
        bucketed_legs,
        PairingRule(window_days=1, tolerance=Decimal("0.01")),
    )
    return marked_legs.where("has_partner").select(
        "owner_id", "account", "amount", "exact.*"
    )
