"""Helpers for building small synthetic corpora, and a reference tokenizer."""

import zlib
from collections.abc import Iterable
from functools import cache
from random import Random

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tallyweir.llm.queries import load_vocabulary

_SYLLABLES = "ka lo mi nu pe ra so ti vu wé xa yo zi bä ce do fu ga hi ñu".split()
# Column names that the operators use internally, plus one that needs quoting.
_CONFLICTING_COLUMN_NAMES = """
    a b block bucket component count document end family group id ids key label length offset others
    score set_key shard sieve signature slot spans start status template version width words x.y
""".split()


def words(seed: int, num_words: int) -> list[str]:
    rng = Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def make_prose(seed: int, num_words: int) -> str:
    return " ".join(words(seed, num_words))


def make_edge_case_texts() -> list[str | None]:
    """Return null, empty, blank, single-character, repetitive, Unicode-heavy and very long texts."""
    unicode_text = "麺 🙂🙂\u00a0\u3000 é\x00 \ufeff<|endoftext|> İẞ\r\n\tend"
    return [
        None,
        "",
        " \n\t ",
        "x",
        "a" * 3000,
        "ab " * 700,
        unicode_text,
        make_prose(999, 30_000),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table)


def labels(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    string_rows = (
        (doc_id, None if label is None else str(label)) for doc_id, label in rows
    )
    return documents(spark, string_rows).selectExpr("doc_id", "int(text) AS label")


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    missing_cols = [
        name for name in _CONFLICTING_COLUMN_NAMES if name not in df.columns
    ]
    return df.select("*", *(lit("extra").alias(name) for name in missing_cols))


@cache
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(load_vocabulary().path)


@cache
def token_ids(text: str | None) -> list[int]:
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, 2]


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def run_sql(dataset, table_name: str, query: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{dataset.folder}/{table_name}.parquet").create_view(
            table_name
        )
        return connection.sql(query).to_arrow_table().to_pylist()


def get_held_out_predictions(
    dataset, rows: list[dict], label_col: str
) -> list[tuple[int, int]]:
    """Return a (prediction, true label) pair for each labelled held-out document."""
    true_labels = {row["doc_id"]: row[label_col] for row in dataset.rows("labels")}
    eval_rows = [
        row for row in rows if row["held_out"] and row["doc_id"] in true_labels
    ]
    return [(row["predicted"], true_labels[row["doc_id"]]) for row in eval_rows]
