"""Versioned outputs. Readers see the latest version, and earlier versions are retained."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallyweir.functions.literals import empty_table
from tallyweir.schema import Schema, to_ddl
from tallyweir.sources.folders import Folder, RunStore
from tallyweir.sources.mirror import sync_folders

_FILE_EXTENSIONS = {"text": "md"}
_WRITE_OPTIONS = {
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "parquet": {"compression": "zstd"},
}
# With a `nullValue` that never occurs, unquoted empty fields are null and quoted ones stay empty.
_READ_OPTIONS = {
    "csv": {"header": True, "escape": '"', "multiLine": True, "nullValue": "\0"}
}


class Output:
    """A Parquet output that each run writes in full as a new version."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._runs = RunStore(spark, path)

    def publish(self, df: DataFrame) -> DataFrame:
        """Write a new version and return it as stored."""
        run = self._runs.write(df.write.format("parquet"))
        return self._spark.read.schema(df.schema).parquet(run.path)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._runs.finished())

    def latest(self) -> DataFrame:
        """Read the latest committed version."""
        runs = self._runs.finished()
        if not runs:
            raise FileNotFoundError(f"Nothing has been published in {self._runs.path}")
        return self._spark.read.parquet(runs[-1].path)

    def history(self, schema: Schema) -> DataFrame:
        """Read the columns in `schema` from all committed versions; empty if there are none."""
        paths = [run.path for run in self._runs.finished()]
        if not paths:
            return empty_table(self._spark, schema)
        return self._spark.read.schema(to_ddl(schema)).parquet(*paths)


class MonthlyOutput:
    """An output partitioned by month, with stable paths: `<path>/month=<month>/part-<n>.<format>`.

    Each run is first staged in full as a version in `<path>.editions`. Its files then overwrite
    those of the months it covers, and stale files are emptied, so reading `path` directly returns
    each current record exactly once. If a run is interrupted, publish again to restore consistency.
    """

    def __init__(self, spark: SparkSession, path: str, file_format: str = "csv"):
        self._spark = spark
        self._place = Folder(spark, path)
        self._editions = RunStore(spark, f"{self._place.path}.editions")
        self._format = file_format

    def publish(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        months: Iterable[str] = (),
        subpartition_cols: Sequence[str] = (),
        regroup: bool = True,
    ) -> None:
        """Overwrite the month partitions in `df`, and clear any of `months` that have no rows.

        Files are sorted by `order_by`, and `subpartition_cols` partitions each month further.
        With `regroup=False` there is no shuffle, and each task writes a file per month it holds.
        """
        options = _WRITE_OPTIONS.get(self._format, {})
        output_df = df.hint("rebalance", "month") if regroup else df
        output_df = output_df.sortWithinPartitions("month", *order_by)
        writer = output_df.write.format(self._format).partitionBy(
            "month", *subpartition_cols
        )
        version_folder = Folder(
            self._spark, self._editions.write(writer.options(**options)).path
        )
        month_folders = {f"month={month}" for month in months}
        month_folders |= {
            path.rpartition("/")[2] for path in version_folder.matching("month=*")
        }
        empty_content = _build_empty_file(
            df.drop("month", *subpartition_cols), self._format
        )
        extension = _FILE_EXTENSIONS.get(self._format, self._format)
        sync_folders(
            self._spark,
            version_folder.path,
            self._place.path,
            sorted(month_folders),
            extension,
            empty_content,
        )

    def read(self, schema: Schema) -> DataFrame:
        """Read all months' current records. `schema` lists the written columns, including `month`."""
        if not self._place.matching("month=*"):
            return empty_table(self._spark, schema)
        reader = self._spark.read.format(self._format).schema(to_ddl(schema))
        reader = reader.options(**_READ_OPTIONS.get(self._format, {}))
        return reader.load(self._place.path).select(*schema)


def _build_empty_file(df: DataFrame, file_format: str) -> bytes:
    """Return the contents of a file with the schema of `df` and no records."""
    if file_format == "parquet":
        sink = pa.BufferOutputStream()
        pq.write_table(to_arrow_schema(df.schema).empty_table(), sink)
        return sink.getvalue().to_pybytes()
    return f"{','.join(df.columns)}\n".encode() if file_format == "csv" else b""
