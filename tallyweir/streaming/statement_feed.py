"""Streaming jobs that consume typed statement rows (`schema.STAGED_ROWS`).

Duplicates of a transaction share its posting time. Previously seen IDs are therefore partitioned
by month, and each batch reads only its own months, no matter how late a duplicate arrives.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.functions.money import money_sum
from tallyweir.functions.text import TransferKeywords
from tallyweir.operators.dedupe import new_transactions
from tallyweir.operators.enrich import with_txn_id, derive_keyword_flags, with_merchant
from tallyweir.operators.periods import list_months, with_month
from tallyweir.operators.reports.breakdowns import aggregate_by_category
from tallyweir.operators.rules import RuleSet
from tallyweir.scaling.frames import semi_join_on_keys
from tallyweir.schema import MONEY_SUM_TYPE, OWNER_MONTH, TXN_KEY, get_ledger_schema
from tallyweir.streaming.base import StreamingJob


class DeduplicationJob(StreamingJob):
    """Emits each transaction exactly once, skipping those already in the given ledger."""

    _COLUMNS = [
        *TXN_KEY,
        "posted_at",
        "account",
        "amount",
        "description_raw",
        "balance",
    ]

    def __init__(self, spark: SparkSession, folder: str, ledger: DataFrame):
        super().__init__(spark, folder)
        self._stored = ledger.select(*TXN_KEY)
        output_schema = get_ledger_schema(*self._COLUMNS, "month")
        self._emitted = self._table("rows", output_schema, TXN_KEY, "month")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return with_month(with_txn_id(stream_df))

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        emitted_keys_df = self._emitted.read(list_months(batch_df)).select(*TXN_KEY)
        existing_keys_df = semi_join_on_keys(
            emitted_keys_df.union(self._stored), batch_df, ["owner_id"]
        )
        self._emitted.append(
            new_transactions(batch_df, existing_keys_df, ["row_id"]), batch_label
        )

    def result(self) -> DataFrame:
        return self._emitted.read().select(*self._COLUMNS)


class CategoryTotalsJob(StreamingJob):
    """Maintains monthly category totals. Transfers are detected by keyword matching only."""

    _GROUP = [*OWNER_MONTH, "category"]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: RuleSet,
        wording: TransferKeywords = TransferKeywords(),
    ):
        super().__init__(spark, folder)
        self._rules = rules
        self._wording = wording
        counted_schema = get_ledger_schema(
            *TXN_KEY, "month", "category", "amount", "internal_transfer"
        )
        totals_schema = {
            **get_ledger_schema(*self._GROUP),
            "total": MONEY_SUM_TYPE,
            "n": "bigint",
        }
        self._counted = self._table("counted", counted_schema, TXN_KEY, "month")
        self._totals = self._table("totals", totals_schema, self._GROUP, "month")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return with_month(with_txn_id(stream_df))

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        months = list_months(batch_df)
        existing_df = semi_join_on_keys(
            self._counted.read(months), batch_df, ["owner_id"]
        )
        new_txns_df = new_transactions(batch_df, existing_df, ["row_id"])
        enriched_df = with_merchant(new_txns_df).withColumns(
            derive_keyword_flags(self._wording)
        )
        deltas_df = aggregate_by_category(
            self._counted.append(self._rules.categorise_each(enriched_df), batch_label)
        )
        previous_totals_df = self._totals.read(months).join(
            deltas_df, self._GROUP, "left_semi"
        )
        totals = deltas_df.unionByName(previous_totals_df).groupBy(*self._GROUP)
        totals = totals.agg(money_sum("total").alias("total"), F.sum("n").alias("n"))
        self._totals.upsert(totals, batch_label)

    def result(self) -> DataFrame:
        return self._totals.read()
