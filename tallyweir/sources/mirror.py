"""Copy Spark output files to deterministic file names, running on the executors."""

import re
import shutil
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import SparkSession

from tallyweir.functions.literals import create_lookup_table
from tallyweir.sources.task_files import resolve_filesystem, walk_files, writing


def sync_folders(
    spark: SparkSession,
    source: str,
    target: str,
    folders: Sequence[str],
    extension: str,
    empty_content: bytes,
) -> None:
    """Sync the part files in `folders` from `source` to `target`.

    Each folder's files are copied to `part-00000.<extension>` and so on. Stale part files from an
    earlier, larger write are overwritten with `empty_content`. No other files are modified, none
    are deleted, and task retries are idempotent.
    """

    def plan_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (source_fs, source_root), (target_fs, target_root) = resolve_filesystem(
            source
        ), resolve_filesystem(target)
        for name in (name for batch in batches for name in batch["folder"].to_pylist()):
            existing_files = walk_files(target_fs, f"{target_root}/{name}")
            source_by_target = {
                file.path: ""
                for file in existing_files
                if re.fullmatch(part_pattern, file.base_name)
            }
            part_counts = Counter()
            for file in walk_files(source_fs, f"{source_root}/{name}"):
                if file.base_name.startswith("part-"):
                    folder = (
                        target_root
                        + file.path.removeprefix(source_root).rpartition("/")[0]
                    )
                    source_by_target[
                        f"{folder}/part-{part_counts[folder]:05d}.{extension}"
                    ] = file.path
                    part_counts[folder] += 1
            if source_by_target:
                yield pa.record_batch(
                    {
                        "path": list(source_by_target),
                        "origin": list(source_by_target.values()),
                    }
                )

    def copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (source_fs, _), (target_fs, _) = resolve_filesystem(source), resolve_filesystem(
            target
        )
        for batch in batches:
            for file in batch.to_pylist():
                with writing(target_fs, file["path"]) as target_stream:
                    if not file["origin"]:
                        target_stream.write(empty_content)
                        continue
                    with source_fs.open_input_stream(
                        file["origin"], compression=None
                    ) as source_stream:
                        shutil.copyfileobj(source_stream, target_stream)
            yield batch

    part_pattern = rf"part-\d+\.{extension}"
    plan_schema = "path string, origin string"
    folders_df = create_lookup_table(
        spark, [{"folder": name} for name in folders], {"folder": "string"}
    )
    plan_df = folders_df.mapInArrow(plan_copies, plan_schema)
    plan_df = plan_df.repartition(spark.sparkContext.defaultParallelism, "path")
    plan_df.mapInArrow(copy_files, plan_schema).write.format("noop").mode(
        "append"
    ).save()
