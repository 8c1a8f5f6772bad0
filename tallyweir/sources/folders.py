"""Write-once output folders, the storage layer for all results.

Each write goes to a new numbered folder and is committed only when Spark writes its `_SUCCESS`
marker. Partial writes are therefore invisible to readers, and nothing is overwritten or deleted.
Assumes a single writer at a time.
"""

import re
from typing import NamedTuple

from pyspark.sql import DataFrameWriter, SparkSession

_RUN_FOLDER_PATTERN = re.compile(r".*/run=(\d+)(?:-([\w-]+))?")


class Folder:
    """A path on any Hadoop-compatible file system accessible to the cluster."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        raw_path = self._hadoop_path(str(path))
        self._files = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._files.makeQualified(raw_path)
        self.path: str = self._location.toString()

    def depth(self) -> int:
        """Return the number of path components below the file system root."""
        return self._location.depth()

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._files.getContentSummary(self._location).getLength()

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._location)

    def matching(self, pattern: str) -> list[str]:
        """Return the full paths under this folder that match a glob pattern."""
        statuses = (
            self._files.globStatus(self._hadoop_path(self._location, pattern)) or []
        )
        return [status.getPath().toString() for status in statuses]


class Run(NamedTuple):
    """A single write. Its label identifies the unit of work and serves as an idempotency key."""

    number: int
    label: str
    path: str


class RunStore(Folder):
    """A folder of runs, each named `run=<number>[-<label>]`."""

    def finished(self) -> list[Run]:
        """Return the committed runs, oldest first."""
        markers = self.matching("run=*/_SUCCESS")
        return sorted(
            _parse_run(marker.removesuffix("/_SUCCESS")) for marker in markers
        )

    def write(self, writer: DataFrameWriter, label: str = "") -> Run:
        """Save the output of a configured writer as the next run."""
        run_number = 1 + max(
            (_parse_run(path).number for path in self.matching("run=*")), default=0
        )
        run = _parse_run(
            f"{self.path}/run={run_number:09d}" + (f"-{label}" if label else "")
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).save(
            run.path
        )
        return run


def _parse_run(path: str) -> Run:
    match = _RUN_FOLDER_PATTERN.fullmatch(path)
    if not match:
        raise ValueError(f"Not the name of a run: {path}")
    return Run(int(match[1]), match[2] or "", path)
