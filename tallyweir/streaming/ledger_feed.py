"""Streaming jobs that consume the rows appended to a ledger (`schema.LEDGER`)."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, lit

from tallyweir.functions.money import money_sum
from tallyweir.functions.predicates import is_expense, is_real
from tallyweir.functions.times import month_label
from tallyweir.operators.periods import list_months, list_months_within_days, with_month
from tallyweir.operators.recurring import (
    OWNER_MERCHANT_KEY,
    MIN_RECURRING_MONTHS,
    filter_recent_rows,
)
from tallyweir.operators.reports.summaries import (
    FLOW_COLUMNS,
    compute_dashboard_summary,
)
from tallyweir.operators.transfers.partners import (
    PairingRule,
    add_leg_columns,
    find_partner_pairs,
)
from tallyweir.scaling.frames import skew_aware_join, semi_join_on_keys
from tallyweir.scaling.ordered import OrderedGroups
from tallyweir.schema import (
    MONEY_TYPE,
    MONEY_SUM_TYPE,
    OWNER_MONTH,
    TIMESTAMP_TYPE,
    TXN_KEY,
    get_ledger_schema,
)
from tallyweir.streaming.base import StreamingJob


class DashboardSummaryJob(StreamingJob):
    """Maintains the dashboard summary, rewriting only the month partitions a batch affects."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        summary_schema = {
            **get_ledger_schema(*OWNER_MONTH),
            **dict.fromkeys(FLOW_COLUMNS, MONEY_SUM_TYPE),
            "transfer_count": "bigint",
            "transfer_amount": MONEY_SUM_TYPE,
            "total_rows": "bigint",
            "real_rows": "bigint",
        }
        self._summary = self._table("summary", summary_schema, OWNER_MONTH, "month")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return compute_dashboard_summary(stream_df)

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        self._summary.upsert(batch_df, batch_label)

    def result(self) -> DataFrame:
        return self._summary.read()


class TransferPairsJob(StreamingJob):
    """Emits each unflagged transfer pair once, in the batch in which its second leg arrives.

    Legs are stored in a table partitioned by month. Each batch reads only the months within the
    pairing window, filtered to the owners in that batch.
    """

    _LEG = get_ledger_schema(
        *TXN_KEY, "posted_at", "account", "amount", "imported_at", "month"
    )
    _PAIR = {
        "owner_id": "bigint",
        "a_txn_id": "string",
        "b_txn_id": "string",
        "a_amount": MONEY_TYPE,
        "b_amount": MONEY_TYPE,
        "complete_at": TIMESTAMP_TYPE,
        "month": "string",
    }

    def __init__(
        self, spark: SparkSession, folder: str, rule: PairingRule = PairingRule()
    ):
        super().__init__(spark, folder)
        self._rule = rule
        self._legs = self._table(
            "legs", {**self._LEG, "batch": "string"}, TXN_KEY, "month"
        )
        pair_key = ["owner_id", "a_txn_id", "b_txn_id"]
        self._pairs = self._table("pairs", self._PAIR, pair_key, "month")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return with_month(stream_df.where(is_real())).select(*self._LEG)

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        new_legs_df = self._legs.append(
            batch_df.withColumn("batch", lit(batch_label)), batch_label
        )
        in_window_df = self._legs.read(
            list_months_within_days(new_legs_df, self._rule.window_days)
        )
        candidates_df = semi_join_on_keys(in_window_df, new_legs_df, ["owner_id"])
        # Legs in the same batch match in both directions, so keep only the match from the lower ID.
        matches_df = find_partner_pairs(
            add_leg_columns(new_legs_df), add_leg_columns(candidates_df), self._rule
        )
        matches_df = matches_df.where(
            "leg.batch != partner.batch OR leg.txn_id < partner.txn_id"
        )
        leg_structs = (
            "struct(leg.txn_id, leg.amount), struct(partner.txn_id, partner.amount)"
        )
        pairs_df = matches_df.selectExpr(
            "owner_id",
            f"least({leg_structs}).txn_id AS a_txn_id",
            f"greatest({leg_structs}).txn_id AS b_txn_id",
            f"least({leg_structs}).amount AS a_amount",
            f"greatest({leg_structs}).amount AS b_amount",
            "greatest(leg.imported_at, partner.imported_at) AS complete_at",
        )
        self._pairs.append(
            pairs_df.withColumn("month", month_label("complete_at")), batch_label
        )

    def result(self) -> DataFrame:
        return self._pairs.read().drop("month")


class RecurringMerchantsJob(StreamingJob):
    """Flags a merchant as recurring for an owner once it appears in a second recent month.

    The table has one row per owner and merchant, recording when each month was first seen. Rows are
    hash-partitioned by owner, and each batch reads only the buckets it affects. `num_buckets` must
    not change after the first run.
    """

    def __init__(
        self, spark: SparkSession, folder: str, now: datetime, num_buckets: int = 16
    ):
        super().__init__(spark, folder)
        self._now = now
        self._buckets = num_buckets
        merchants_schema = {
            **get_ledger_schema(*OWNER_MERCHANT_KEY),
            "months": f"array<struct<known_at: {TIMESTAMP_TYPE}, month: string, n: bigint>>",
            "bucket": "int",
        }
        self._merchants = self._table(
            "merchants", merchants_schema, OWNER_MERCHANT_KEY, "bucket"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        bucket_expr = f"pmod(hash(owner_id), {self._buckets}) AS bucket"
        return (
            filter_recent_rows(stream_df, self._now)
            .where("merchant IS NOT NULL")
            .selectExpr(
                *OWNER_MERCHANT_KEY,
                bucket_expr,
                "imported_at AS known_at",
                "month",
                "1L AS n",
            )
        )

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        buckets = [row.bucket for row in batch_df.select("bucket").distinct().collect()]
        existing_df = semi_join_on_keys(
            self._merchants.read(buckets), batch_df, OWNER_MERCHANT_KEY
        )
        merchants_df = (
            batch_df.unionByName(
                existing_df.select(*OWNER_MERCHANT_KEY, "bucket", inline("months"))
            )
            .groupBy(*OWNER_MERCHANT_KEY, "bucket", "month")
            .agg(F.min("known_at").alias("known_at"), F.sum("n").alias("n"))
            .groupBy(*OWNER_MERCHANT_KEY, "bucket")
            .agg(expr("sort_array(collect_list(struct(known_at, month, n))) AS months"))
        )
        self._merchants.upsert(merchants_df, batch_label)

    def result(self) -> DataFrame:
        recurring_df = self._merchants.read().where(
            f"size(months) >= {MIN_RECURRING_MONTHS}"
        )
        return recurring_df.selectExpr(
            *OWNER_MERCHANT_KEY,
            "bigint(size(months)) AS month_hits",
            "aggregate(months.n, 0L, (total, n) -> total + n) AS n",
            f"months[{MIN_RECURRING_MONTHS - 1}].known_at AS detected_at",
        )


class BudgetAlertsJob(StreamingJob):
    """Emits one alert for the first expense that takes a category over its monthly budget.

    The stream must arrive in import order. Totals are stored per group, and per-expense running
    totals are computed only for the groups that cross their budget in the current batch.
    """

    _GROUP = [*OWNER_MONTH, "category"]
    _ORDER = ["imported_at", "posted_at", "txn_id"]

    def __init__(self, spark: SparkSession, folder: str, budgets_df: DataFrame):
        super().__init__(spark, folder)
        self._budgets = budgets_df.withColumnRenamed("monthly_amount", "budget")
        key_schema = get_ledger_schema(*self._GROUP)
        spending_schema = {
            **dict.fromkeys(["spent", "spent_before"], MONEY_SUM_TYPE),
            **dict.fromkeys(["alerted", "alerted_before"], "boolean"),
            "budget": MONEY_TYPE,
        }
        alert_schema = {
            "budget": MONEY_TYPE,
            "txn_id": "string",
            "alerted_at": TIMESTAMP_TYPE,
            "spent_then": MONEY_SUM_TYPE,
        }
        self._totals = self._table(
            "totals", {**key_schema, **spending_schema}, self._GROUP, "month"
        )
        self._alerts = self._table(
            "alerts", {**key_schema, **alert_schema}, self._GROUP, "month"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        expenses_df = with_month(
            stream_df.where(is_expense()).where("category IS NOT NULL")
        )
        return expenses_df.selectExpr(*self._GROUP, *self._ORDER, "-amount AS size")

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        previous_totals_df = semi_join_on_keys(
            self._totals.read(list_months(batch_df)), batch_df, ["owner_id"]
        )
        totals_df = (
            batch_df.groupBy(*self._GROUP)
            .agg(money_sum("size").alias("size"))
            .join(previous_totals_df.drop("budget"), self._GROUP, "left")
            .join(self._budgets, ["owner_id", "category"], "left")
            .withColumn("spent_before", expr("coalesce(spent, 0)"))
            .withColumn("spent", expr("spent_before + size").cast(MONEY_SUM_TYPE))
            .withColumn("alerted_before", expr("alerted IS TRUE"))
            .withColumn("alerted", expr("alerted_before OR spent > budget"))
        )
        newly_exceeded_df = self._totals.upsert(totals_df, batch_label).where(
            "alerted AND NOT alerted_before"
        )
        expenses_df = skew_aware_join(batch_df, newly_exceeded_df, self._GROUP, "inner")
        alerts_df = (
            OrderedGroups.of(expenses_df, self._GROUP, self._ORDER)
            .running_total("in_batch", col("size"))
            .rows.withColumn(
                "spent_then", expr("spent_before + in_batch").cast(MONEY_SUM_TYPE)
            )
            .where(
                "spent_then > budget AND (in_batch = size OR spent_then - size <= budget)"
            )
        )
        self._alerts.append(
            alerts_df.withColumnRenamed("imported_at", "alerted_at"), batch_label
        )

    def result(self) -> DataFrame:
        return self._alerts.read()
