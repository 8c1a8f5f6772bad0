"""Migrate legacy ledgers to the current schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyweir.schema import LEDGER, TXN_KEY


def conform_to_ledger_schema(df: DataFrame) -> DataFrame:
    """Cast rows to the ledger schema, matching columns by name.

    Missing columns become null. Floating-point amounts are rounded to cents, half away from zero,
    and become null on NaN or overflow.
    """
    existing_cols = set(df.columns)
    return df.selectExpr(
        *(
            f"try_cast({name if name in existing_cols else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in LEDGER.items()
        )
    )


def find_legacy_only_rows(legacy: DataFrame, current: DataFrame) -> DataFrame:
    """Return conformed legacy rows absent from the current ledger; `usable` flags non-null amounts."""
    legacy_only = conform_to_ledger_schema(legacy).join(current, TXN_KEY, "left_anti")
    return legacy_only.withColumn("usable", col("amount").isNotNull())
