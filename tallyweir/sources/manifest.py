"""The load manifest, which records the outcome of each file in each load."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, lag

from tallyweir.functions.times import timestamp_literal
from tallyweir.scaling.frames import first_row_per_group
from tallyweir.schema import FILE_KEY, TIMESTAMP_TYPE, Schema
from tallyweir.sources.ledger import Ledger
from tallyweir.sources.outputs import Output

MANIFEST: Schema = {
    "file_id": "bigint",
    "owner_id": "bigint",
    "status": "string",
    "valid_rows": "bigint",
    "duplicate_rows": "bigint",
    "new_rows": "bigint",
    "archived_as": "string",
    "file_path": "string",
    "arrived_at": TIMESTAMP_TYPE,
    "reason": "string",
    "columns_found": "array<string>",
    "aliases_expected": "array<string>",
    "loaded_at": TIMESTAMP_TYPE,
}


class Manifest:
    """Load history for one ledger. Archived files are marked here rather than moved."""

    def __init__(self, ledger: Ledger):
        self._output = Output(ledger.spark, f"{ledger.folder}/manifest")

    def record(self, outcomes_df: DataFrame, loaded_at: datetime) -> DataFrame:
        """Write the outcomes of one load and return them as stored."""
        entries_df = outcomes_df.withColumn("loaded_at", timestamp_literal(loaded_at))
        return self._output.publish(entries_df.select(*MANIFEST))

    def read(self) -> DataFrame:
        """Return all load attempts for all files."""
        return self._output.history(MANIFEST)

    def attempts(self) -> DataFrame:
        """Like `read`, plus `previous_status` from any prior attempt for that owner and path."""
        path_window = Window.partitionBy("owner_id", "file_path")
        attempt_window = path_window.orderBy("loaded_at", "arrived_at", "file_id")
        return self.read().withColumn(
            "previous_status", lag("status").over(attempt_window)
        )

    def never_tried(self, files_df: DataFrame) -> DataFrame:
        """Return the files that have no manifest entry."""
        return files_df.join(self.read(), "file_id", "left_anti")

    def without_archived(self, files_df: DataFrame) -> DataFrame:
        """Return the files that have not been archived."""
        return files_df.join(
            self.read().where("archived_as IS NOT NULL"), FILE_KEY, "left_anti"
        )

    def awaiting_retry(self) -> DataFrame:
        """Return the latest attempt per owner and path, if it was rejected or had no valid rows."""
        latest_first = [
            desc(name) for name in ("loaded_at", "arrived_at", "valid_rows")
        ]
        latest_df = first_row_per_group(
            self.read(), ["owner_id", "file_path"], latest_first
        )
        return latest_df.where("status IN ('rejected', 'no_valid_rows')")
