"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the input
columns, including any extra ones regardless of name. Every stage drops rows with a null `doc_id`,
passes through nulls in other columns, processes texts of any length without truncation, and
returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyweir.llm import queries
from tallyweir.llm.corpus import filter_valid_doc_ids
from tallyweir.llm.decontamination import drop_contaminated
from tallyweir.llm.near_duplicates import drop_near_duplicates
from tallyweir.llm.packing import pack_documents
from tallyweir.llm.queries import read_table, repartition_if_small
from tallyweir.llm.repeated_passages import drop_repeated_passages
from tallyweir.scaling.workspace import materialise_as_table, new_scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Each row is scored on its own text, with null treated as empty, so duplicate rows get the same
    result. The threshold is inclusive.
    """
    docs = filter_valid_doc_ids(repartition_if_small(docs))
    return queries.train_quality_model(spark, docs, sf_dir).keep_good(
        docs, queries.QUALITY_THRESHOLD
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates.

    Texts that are null or have no words never count as duplicates and are kept. Rows that share an
    id are kept or dropped together.
    """
    return drop_near_duplicates(repartition_if_small(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a lower-id document, and drop documents left empty.

    `n_chars` is recomputed. Null and empty input texts pass through unchanged. Rows that share an
    id are deduplicated to the one with the maximum text value.
    """
    deduplicated_df = drop_repeated_passages(docs, queries.MIN_REPEAT_BYTES)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn("n_chars", length("text").cast("long"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item.

    Null and empty texts never match. Rows that share an id are kept or dropped together.
    """
    return drop_contaminated(
        repartition_if_small(docs), read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's chunks with their token ids and positions in the packed sequences.

    A null or empty text yields one chunk containing only the end token. Duplicate rows are packed
    separately, chunks of equal length are placed in id order, and other input columns are dropped.
    """
    return pack_documents(
        repartition_if_small(docs),
        queries.load_vocabulary(),
        queries.MAX_SEQUENCE_TOKENS,
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materialising each result in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise_as_table(
            stage(spark, docs, sf_dir), new_scratch_path(spark, name)
        )
    return docs
