"""Continuous ingestion of exports as they arrive in their source folders."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyweir.jobs.load import (
    load_pending_files,
    log_load_outcomes,
    list_pending_files,
)
from tallyweir.settings import Settings
from tallyweir.sources.export_folder import RawFolder
from tallyweir.sources.ledger import Ledger
from tallyweir.sources.manifest import Manifest
from tallyweir.streaming.base import StreamingJob


class ExportWatcher(StreamingJob):
    """Runs the full load job, including both flagging passes, when a raw folder has new files.

    Spark's file source processes each path only once, but banks reuse file names and owners correct
    files in place. Each batch therefore loads the files that the manifest has not archived, and the
    stream only acts as a trigger. Replays are idempotent, since the batch's files are already
    archived or its rows already stored.

    Rejected files stay in place and are listed by `Manifest.awaiting_retry`. They are retried on
    every start and whenever new files arrive.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw: RawFolder,
        ledger_folder: str,
        settings: Settings,
        clock: Callable[[], datetime] = datetime.now,
    ):
        super().__init__(spark, ledger_folder)
        self.ledger = Ledger(spark, ledger_folder)
        self._raw = raw
        self._settings = settings
        self._clock = clock
        self._has_retried = False

    def watch(self, every: str | None = None) -> StreamingQuery:
        """Poll the folder at an interval such as `10 minutes`, or once if none is given."""
        self._has_retried = False
        trigger_df = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        return self.start(trigger_df, every)

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        pending_df = list_pending_files(self._raw, self.ledger)
        if (
            self._has_retried
            and Manifest(self.ledger).never_tried(pending_df).isEmpty()
        ):
            return
        log_load_outcomes(
            load_pending_files(
                pending_df, self._raw, self.ledger, self._settings, self._clock()
            )
        )
        self._has_retried = True

    def result(self) -> DataFrame:
        return self.ledger.read()
