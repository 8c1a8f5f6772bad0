"""Default dates for the queries, and a helper that creates a working copy of the ledger."""

from datetime import datetime

from pyspark.sql import SparkSession

from tallyweir.scaling.workspace import new_scratch_path
from tallyweir.sources.ledger import Ledger
from tallyweir.sources.tables import InputTables

# Timestamps of the ledger's last load and of the subsequent incremental loads.
LEDGER_TIME = datetime(2025, 9, 7, 8)
LOAD_TIME = datetime(2025, 11, 30, 8)
NEXT_LOAD_TIME = datetime(2025, 12, 7, 8)
# The last complete month as of `LEDGER_TIME`.
REPORT_MONTH = "2025-08"
# Models are trained on rows posted before this date and evaluated on the rest.
TRAINING_CUTOFF = datetime(2025, 6, 1)


def create_working_ledger(spark: SparkSession, data_dir: str) -> Ledger:
    """Copy the input ledger to a scratch path so that a query can modify it."""
    ledger = Ledger(spark, new_scratch_path(spark, "ledger"))
    ledger.append(InputTables(spark, data_dir).ledger(), regroup=False)
    return ledger
