"""Helpers for embedding settings and other small values in a query plan as literals."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from tallyweir.schema import Schema, to_ddl


def literal_struct_array(rows: Sequence[Mapping], schema: Schema) -> Column:
    """Build a literal array of structs from a small list of rows. Missing fields are null."""
    return from_json(lit(json.dumps(rows)), f"array<struct<{to_ddl(schema)}>>")


def create_lookup_table(
    spark: SparkSession, rows: Sequence[Mapping], schema: Schema
) -> DataFrame:
    """Create a lookup DataFrame from literal rows, so the optimiser knows it is small."""
    return spark.range(1, numPartitions=1).select(
        inline(literal_struct_array(rows, schema))
    )


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimiser knows is empty, so it can eliminate joins with it."""
    return (
        spark.range(0)
        .limit(0)
        .selectExpr(
            *(
                f"cast(NULL AS {data_type}) AS `{name}`"
                for name, data_type in schema.items()
            )
        )
    )
