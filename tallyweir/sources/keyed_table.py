"""Parquet tables that support upserts by key."""

from collections import Counter
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, desc, expr, lit, when

from tallyweir.functions.literals import empty_table
from tallyweir.scaling.frames import first_row_per_group
from tallyweir.scaling.places import (
    ROW_POSITION_COLUMNS,
    RowSet,
    get_row_position_columns,
    with_row_positions,
)
from tallyweir.schema import Schema, to_ddl
from tallyweir.sources.folders import Folder, Run, RunStore

# Jobs that write repeatedly compact a partition once it spans more than this many folders.
FOLDERS_PER_PARTITION = 12

_SNAPSHOT = "snapshot"
# For rows of kind `amended`, these columns hold the position of the superseded row.
_REPLACED_ROW_SCHEMA = {"amends_file": "bigint", "amends_row": "bigint"}
# Up to this table size, a broadcast bitmap with one bit per row is at most tens of megabytes.
_BROADCAST_TABLE_BYTES = 16 << 30


class _RunPartition(NamedTuple):
    """One run's output for one partition, stored in `<run>/kind=<kind>/<partition>`."""

    run: Run
    kind: str
    partition: str


class KeyedTable:
    """A merge-on-read table in which each run writes only inserted and updated rows.

    A load updates a few flags in almost every month, so overwriting partitions would rewrite the
    whole table. Reads merge updates only in the partitions that have any: with a deletion bitmap
    if every update records the position of the row it supersedes, and otherwise with an anti-join
    on the key. `compact` merges the updates permanently. A row's `partition` value, a number or a
    simple string, must never change, and the table's files must not be renamed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: Sequence[str],
        partition: str | None = None,
    ):
        self.spark = spark
        self._runs = RunStore(spark, path)
        self._columns = schema
        self._partition = [partition] if partition else []
        self._key = list(dict.fromkeys([*key, *self._partition]))

    def read(self, partitions: Iterable[str | int] | None = None) -> DataFrame:
        """Read a snapshot of all or selected partitions, unaffected by later writes."""
        return self.read_placed(partitions).drop(*ROW_POSITION_COLUMNS)

    def read_placed(self, partitions: Iterable[str | int] | None = None) -> DataFrame:
        """Like `read`, but include `ROW_POSITION_COLUMNS`, valid until the table's next write.

        Rows passed to `upsert` with their positions can later be read without a shuffle.
        """
        parts = self._live(self._parts())
        if partitions is not None:
            selected_partitions = set(map(str, partitions))
            parts = [part for part in parts if part.partition in selected_partitions]
        return self._merge(parts)

    def last_change(self) -> DataFrame:
        """Return the rows written by the latest change, with `kind` as `added` or `replaced`."""
        change_runs = [run for run in self._runs.finished() if run.label != _SNAPSHOT]
        kind = expr("if(kind = 'added', kind, 'replaced') AS kind")
        return self._scan(change_runs[-1:]).select(*self._columns, kind)

    def labels(self) -> list[str]:
        """Return the labels of all committed runs except compactions, oldest first."""
        return [run.label for run in self._runs.finished() if run.label != _SNAPSHOT]

    def append(self, df: DataFrame, label: str = "", regroup: bool = True) -> DataFrame:
        """Like `upsert`, for rows whose keys are not yet in the table."""
        return self.upsert(df, label, is_new=lit(True), regroup=regroup)

    def upsert(
        self,
        df: DataFrame,
        label: str = "",
        is_new: Column | None = None,
        regroup: bool = True,
    ) -> DataFrame:
        """Atomically insert or update rows by key and return them as stored.

        Columns are matched by name. Flagging known inserts with `is_new` makes reads cheaper. If
        `label` is already committed, the write is skipped and the previously written rows are
        returned, which makes replays idempotent.

        With `regroup=False` there is no shuffle, and each task writes one file per table partition
        it has rows for. This suits rows read directly from large files.
        """
        is_new = lit(False) if is_new is None else is_new
        existing_runs = (
            [run for run in self._runs.finished() if run.label == label]
            if label
            else []
        )
        runs = existing_runs or [self._write(df, label, is_new, regroup)]
        return self._scan(runs).select(*self._columns)

    def compact(self, max_folders: int = 1) -> None:
        """Rewrite each partition that spans more than `max_folders` folders into a single one."""
        live_parts = self._live(self._parts())
        folder_counts = Counter(part.partition for part in live_parts)
        if parts_to_compact := [
            part for part in live_parts if folder_counts[part.partition] > max_folders
        ]:
            self._write(
                self._merge(parts_to_compact).drop(*ROW_POSITION_COLUMNS),
                _SNAPSHOT,
                lit(True),
            )

    def superseded_folders(self) -> list[str]:
        """Return the data folders made obsolete by compaction. Keep the `_SUCCESS` markers."""
        parts = self._parts()
        superseded_parts = sorted(set(parts) - set(self._live(parts)))
        return [
            self._folder(part.run.path, part.kind, part.partition)
            for part in superseded_parts
        ]

    def _write(
        self, df: DataFrame, label: str, is_new: Column, regroup: bool = True
    ) -> Run:
        replaced_row_cols = [
            when(is_new, None).otherwise(col(position_col)).alias(name)
            for position_col, name in zip(
                get_row_position_columns(df), _REPLACED_ROW_SCHEMA
            )
        ]
        kind = (
            when(is_new, "added")
            .otherwise("amended" if replaced_row_cols else "replaced")
            .alias("kind")
        )
        partition_cols = ["kind", *self._partition]
        output_df = df.select(*self._columns, *replaced_row_cols, kind)
        if regroup:
            output_df = output_df.hint("rebalance", *partition_cols)
        # Sort by the leading key column so that filters on it can skip most of each file.
        writer = output_df.sortWithinPartitions(
            *partition_cols, self._key[0]
        ).write.format("parquet")
        return self._runs.write(
            writer.option("compression", "zstd").partitionBy(*partition_cols), label
        )

    def _folder(self, run_path: str, kind: str, partition: str) -> str:
        return "/".join(
            [
                run_path,
                f"kind={kind}",
                *(f"{name}={partition}" for name in self._partition),
            ]
        )

    def _parts(self) -> list[_RunPartition]:
        committed_runs = {run.path: run for run in self._runs.finished()}
        parts = []
        for folder in self._runs.matching(self._folder("run=*", "*", "*")):
            run_path, _, suffix = folder.rpartition("/kind=")
            if run_path in committed_runs:
                parts.append(
                    _RunPartition(
                        committed_runs[run_path],
                        suffix.partition("/")[0],
                        suffix.partition("=")[2],
                    )
                )
        return sorted(parts)

    @staticmethod
    def _live(parts: Sequence[_RunPartition]) -> list[_RunPartition]:
        latest_snapshots = {
            part.partition: part.run for part in parts if part.run.label == _SNAPSHOT
        }
        return [
            part
            for part in parts
            if part.run >= latest_snapshots.get(part.partition, part.run)
        ]

    def _merge(self, parts: Sequence[_RunPartition]) -> DataFrame:
        key_merge_partitions = {
            part.partition for part in parts if part.kind == "replaced"
        }
        merged_df = self._merge_by_place(
            [part for part in parts if part.partition not in key_merge_partitions]
        )
        if key_merge_parts := [
            part for part in parts if part.partition in key_merge_partitions
        ]:
            inserts_df = self._rows(
                [part for part in key_merge_parts if part.kind == "added"]
            )
            updates_df = self._rows(
                [part for part in key_merge_parts if part.kind != "added"]
            )
            merged_df = merged_df.unionByName(
                inserts_df.join(updates_df, self._key, "left_anti")
            )
            merged_df = merged_df.unionByName(
                first_row_per_group(updates_df, self._key, [desc("run")])
            )
        return merged_df.select(*self._columns, *ROW_POSITION_COLUMNS)

    def _merge_by_place(self, parts: Sequence[_RunPartition]) -> DataFrame:
        df = self._rows(parts)
        amended_parts = [part for part in parts if part.kind == "amended"]
        if not amended_parts:
            return df
        total_bytes = sum(
            Folder(self.spark, path).size()
            for path in {part.run.path for part in parts}
        )
        superseded_df = (
            self._rows(amended_parts)
            .select(*_REPLACED_ROW_SCHEMA)
            .toDF(*ROW_POSITION_COLUMNS)
        )
        return RowSet.of(
            superseded_df, small=total_bytes <= _BROADCAST_TABLE_BYTES
        ).omit(df)

    def _rows(self, parts: Sequence[_RunPartition]) -> DataFrame:
        part_ids = [
            f"{part.run.number}/{part.kind}/{part.partition}".rstrip("/")
            for part in parts
        ]
        part_id_col = concat_ws(
            "/", expr("int(split_part(run, '-', 1))"), "kind", *self._partition
        )
        return self._scan(sorted({part.run for part in parts})).where(
            part_id_col.isin(part_ids)
        )

    def _scan(self, runs: Sequence[Run]) -> DataFrame:
        schema = {
            **self._columns,
            **_REPLACED_ROW_SCHEMA,
            "run": "string",
            "kind": "string",
        }
        if not runs:
            return empty_table(
                self.spark, schema | dict.fromkeys(ROW_POSITION_COLUMNS, "bigint")
            )
        reader = self.spark.read.schema(to_ddl(schema)).option(
            "basePath", self._runs.path
        )
        return with_row_positions(
            reader.parquet(*(run.path for run in runs)), "kind", *self._partition
        )
