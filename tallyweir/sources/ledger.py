"""The ledger table."""

from pyspark.sql import Column, DataFrame, SparkSession

from tallyweir.functions.times import month_label
from tallyweir.schema import LEDGER, TXN_KEY, get_ledger_schema
from tallyweir.sources.keyed_table import KeyedTable


class Ledger(KeyedTable):
    """Transactions for all owners, stored under `folder` and partitioned by posting month.

    A ledger that does not exist yet reads as empty. Jobs store their logs in the same folder.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = get_ledger_schema(*LEDGER, "month")
        super().__init__(
            spark, f"{folder}/transactions", schema, TXN_KEY, partition="month"
        )
        self.folder = folder

    def upsert(
        self,
        df: DataFrame,
        label: str = "",
        is_new: Column | None = None,
        regroup: bool = True,
    ) -> DataFrame:
        """Upsert transactions, deriving the `month` partition from `posted_at`."""
        return super().upsert(
            df.withColumn("month", month_label()), label, is_new, regroup
        )
