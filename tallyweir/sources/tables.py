"""Input tables: a folder with one Parquet file or directory per table, `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tallyweir import schema
from tallyweir.scaling.frames import repartition_small_scan
from tallyweir.schema import Schema, to_ddl


class InputTables:
    """Reads the input tables in a folder, resolving columns by name against declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def export_files(self) -> DataFrame:
        """Read the CSV exports pending ingestion, one row per file with its full contents."""
        return repartition_small_scan(
            self._read("export_files", schema.EXPORT_FILES), "file_id"
        )

    def followup_files(self) -> DataFrame:
        """Read the following week's exports, which have the same schema as `export_files`."""
        return repartition_small_scan(
            self._read("followup_files", schema.EXPORT_FILES), "file_id"
        )

    def staged_rows(self) -> DataFrame:
        """Read typed statement rows that are not yet validated, enriched or deduplicated."""
        return repartition_small_scan(
            self._read("staged_rows", schema.STAGED_ROWS), "row_id"
        )

    def ledger(self) -> DataFrame:
        """Read the transactions of all owners. Columns missing from the files are null."""
        return self._read("ledger_txns", schema.LEDGER)

    def profiles(self) -> DataFrame:
        """Read the profiles that define how each source's exports are parsed."""
        return self._read("source_profiles", schema.SOURCE_PROFILES)

    def rules(self) -> DataFrame:
        """Read the categorisation rules."""
        return self._read("merchant_rules", schema.MERCHANT_RULES)

    def budgets(self) -> DataFrame:
        """Read the monthly spending limits per owner and category."""
        return self._read("category_budgets", schema.CATEGORY_BUDGETS)

    def taxonomy(self) -> DataFrame:
        """Read the allowed categories and their subcategories."""
        return self._read("category_taxonomy", schema.CATEGORY_TAXONOMY)

    def reviews(self) -> DataFrame:
        """Read owners' review decisions on their transactions."""
        return self._read("txn_reviews", schema.TXN_REVIEWS)

    def as_stored(self, table_name: str) -> DataFrame:
        """Read a table using the schema stored in its Parquet files."""
        return self._spark.read.parquet(f"{self._folder}/{table_name}.parquet")

    def _read(self, table_name: str, table_schema: Schema) -> DataFrame:
        return self._spark.read.schema(to_ddl(table_schema)).parquet(
            f"{self._folder}/{table_name}.parquet"
        )
