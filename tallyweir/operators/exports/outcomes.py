"""Track the load status and row counts of every input file."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, struct

from tallyweir.operators.dedupe import count_duplicates_per_batch
from tallyweir.operators.exports.files import inspect_exports, build_rejection_details
from tallyweir.operators.exports.records import typed_records_of_all_files
from tallyweir.schema import FILE_KEY


def read_records(files: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return typed records for all exports, with a placeholder row for each export that has none.

    The first row of each file carries the file-level metadata in the `file` struct.
    """
    detail_cols = [
        value.alias(name) for name, value in build_rejection_details().items()
    ]
    file_metadata = struct("file_path", "file_name", "reason", *detail_cols)
    exports = inspect_exports(files, profiles).withColumn("file", file_metadata)
    return (
        typed_records_of_all_files(exports, keep=["file"])
        .withColumn("file", expr("if(row_no > 1, NULL, file)"))
        .drop("date_text", "amount_text", "used_fallback", "mode")
    )


def compute_file_outcomes(
    records: DataFrame, inserted_rows: DataFrame, ignored_files: DataFrame
) -> DataFrame:
    """Compute each file's load status from the `read_records` output and the rows inserted from it.

    Files with valid rows, which are now all in the ledger, get an `archived_as` path. Other files
    are left in place.
    """
    valid_counts = count_duplicates_per_batch(records, FILE_KEY).drop("distinct_rows")
    inserted_counts = inserted_rows.groupBy(*FILE_KEY).agg(count("*").alias("new_rows"))
    exports = records.where("file IS NOT NULL").select(
        *FILE_KEY, "arrived_at", "source", "file.*"
    )
    status = """CASE WHEN source IS NULL THEN 'ignored'
                     WHEN reason IS NOT NULL THEN 'rejected'
                     WHEN valid_rows = 0 THEN 'no_valid_rows'
                     WHEN new_rows = 0 THEN 'all_duplicates'
                     ELSE 'loaded' END"""
    archived_as = (
        "if(valid_rows > 0, concat('processed/', source, '-', file_name), NULL)"
    )
    return (
        exports.join(valid_counts, FILE_KEY, "left")
        .join(inserted_counts, FILE_KEY, "left")
        .unionByName(
            ignored_files.select(*FILE_KEY, "arrived_at", "file_path"),
            allowMissingColumns=True,
        )
        .fillna({"valid_rows": 0, "duplicate_rows": 0, "new_rows": 0})
        .withColumns({"status": expr(status), "archived_as": expr(archived_as)})
    )
