"""Helpers for building test tables and comparing results."""

import math
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyweir import schema

_FLAG_COLUMNS = ("recurring", "internal_transfer", "is_refund")
TABLE_SCHEMAS = {
    "export_files": schema.EXPORT_FILES,
    "followup_files": schema.EXPORT_FILES,
    "staged_rows": schema.STAGED_ROWS,
    "ledger_txns": schema.LEDGER,
    "legacy_txns": {
        name: "double" if dtype == schema.MONEY_TYPE else dtype
        for name, dtype in schema.LEDGER.items()
        if name not in _FLAG_COLUMNS
    },
    "txn_reviews": schema.TXN_REVIEWS,
    "category_budgets": schema.CATEGORY_BUDGETS,
    "source_profiles": schema.SOURCE_PROFILES,
    "merchant_rules": schema.MERCHANT_RULES,
    "category_taxonomy": schema.CATEGORY_TAXONOMY,
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "string": pa.string(),
    "array<string>": pa.list_(pa.string()),
    schema.MONEY_TYPE: pa.decimal128(18, 2),
    schema.TIMESTAMP_TYPE: pa.timestamp("us"),
}


class Dataset:
    """A folder of Parquet input tables, readable from Spark queries, plain Python and DuckDB."""

    def __init__(self, folder: Path):
        self.folder = str(folder)

    @classmethod
    def write(cls, folder: Path, tables: Mapping[str, list[dict]]) -> "Dataset":
        for name, columns in TABLE_SCHEMAS.items():
            pq.write_table(
                to_arrow_table(tables.get(name, []), columns),
                folder / f"{name}.parquet",
            )
        return cls(folder)

    @cache
    def rows(self, table: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()

    def sql(self, statement: str) -> list[dict]:
        with duckdb.connect() as connection:
            for name in TABLE_SCHEMAS:
                connection.read_parquet(f"{self.folder}/{name}.parquet").create_view(
                    name
                )
            cursor = connection.execute(statement)
            column_names = [column[0] for column in cursor.description]
            return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def to_arrow_table(rows: Iterable[dict], columns: schema.Schema) -> pa.Table:
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}
    )
    return pa.Table.from_pylist(list(rows), arrow_schema)


def make_df(
    spark: SparkSession, rows: Iterable[dict], columns=schema.LEDGER
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, columns), schema.to_ddl(columns))


def make_txn(
    txn_id: str, posted_at: str, amount: str, account: str = "Everyday", **overrides
) -> dict:
    """Build a synthetic ledger row, belonging to owner 1 by default."""
    return {
        "owner_id": 1,
        "txn_id": txn_id,
        "posted_at": datetime.fromisoformat(posted_at),
        "amount": Decimal(amount),
        "account": account,
        "currency": "AUD",
        "source": "bank",
        "imported_at": datetime(2025, 9, 7, 8),
        **overrides,
    }


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_as_map(df: DataFrame, key_col: str, value_col: str) -> dict:
    rows = df.select(key_col, value_col).collect()
    assert len({row[0] for row in rows}) == len(rows), f"{key_col} repeats"
    return {row[0]: row[1] for row in rows}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan once `df` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(df: DataFrame, expected: Iterable[Mapping]) -> None:
    """Assert that rows match on the columns of `df`, ignoring order and float rounding error."""

    def to_sorted_tuples(rows):
        values = [tuple(row[name] for name in columns) for row in rows]
        return sorted(values, key=lambda row: [_sort_key(value) for value in row])

    columns = df.columns
    actual_rows = to_sorted_tuples(collect_rows(df))
    expected_rows = to_sorted_tuples(expected)
    for got, want in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, got, want)
        ), f"{columns}\n   got {got}\nwanted {want}"
    assert len(actual_rows) == len(expected_rows)


def parse_documented_schemas(path: Path) -> dict[str, list[tuple[str, str]]]:
    """Map each query name to its (column, type) pairs, from a file with one paragraph per query."""
    paragraphs = (
        text.split() for text in path.read_text(encoding="utf-8").split("\n\n")
    )
    return {
        query: list(zip(tokens[::2], (dtype.rstrip(",") for dtype in tokens[1::2])))
        for query, *tokens in paragraphs
    }


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _sort_key(value):
    return (0,) if value is None else (1,) if isinstance(value, float) else (2, value)


def _values_match(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-12, abs_tol=1e-12)
    return got == want
