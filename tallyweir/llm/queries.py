"""Predefined corpus queries, called as `query(spark, data_dir)` on a directory of Parquet tables."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, octet_length, sha2, size

from tallyweir.llm.decontamination import flag_contamination
from tallyweir.llm.near_duplicates import cluster_near_duplicates
from tallyweir.llm.packing import pack_documents
from tallyweir.llm.quality import QualityModel
from tallyweir.llm.repeated_passages import remove_repeated_passages
from tallyweir.llm.revisits import (
    pages_to_captures,
    deduplicate_captures,
    resolve_revisits,
)
from tallyweir.llm.token_store import TokenStore
from tallyweir.llm.tokens import Vocabulary, ids_crc32
from tallyweir.llm.toxicity import ToxicityTagger, infer_spans_from_document_labels
from tallyweir.llm.warc_files import read_archives, write_archives
from tallyweir.scaling.workspace import materialise_as_table, new_scratch_path

MAX_SEQUENCE_TOKENS = 1024
MIN_REPEAT_BYTES = 50
QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.3

# Holdout sets: these documents' labels are excluded from training and reserved for evaluation.
QUALITY_HOLDOUT_FILTER = "crc32(cast(doc_id AS string)) % 3 = 1"
TOXICITY_HOLDOUT_FILTER = "crc32(cast(doc_id AS string)) % 4 = 2"

_MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repartition_if_small(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Repartition a table too small to give each core a split, ahead of expensive text processing."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = (
        df._jdf.queryExecution()
        .optimizedPlan()
        .collectLeaves()
        .head()
        .stats()
        .sizeInBytes()
    )
    return (
        df.repartition(n_cores, key) if size_bytes < n_cores * _MIN_SPLIT_BYTES else df
    )


def load_vocabulary() -> Vocabulary:
    """Load the byte-level BPE vocabulary from `TOKENIZER_DIR`, with 2 as the end-of-document id."""
    return Vocabulary.named("byte_bpe_50k.json", end_id=2)


def train_quality_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> QualityModel:
    """Train a model on the `quality` labels, excluding the holdout set."""
    return QualityModel.fit(
        documents,
        _read_training_labels(spark, data_dir, "quality", QUALITY_HOLDOUT_FILTER),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with numbers and names changed."""
    return flag_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return cluster_near_duplicates(_read_documents(spark, data_dir))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all documents as token ids and read back each one's offset, token count and checksum."""
    store = TokenStore(spark, new_scratch_path(spark, "tokens"))
    store.write(read_table(spark, data_dir, "documents"), load_vocabulary())
    checksum = ids_crc32("ids").alias("ids_crc32")
    return store.documents().select("doc_id", "start", "n_tokens", checksum)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is of good quality."""
    documents = _read_documents(spark, data_dir)
    score = train_quality_model(spark, documents, data_dir).score()
    return _select_predictions(
        documents, QUALITY_HOLDOUT_FILTER, score, QUALITY_THRESHOLD
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier ones, with a digest of the remaining bytes."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        MIN_REPEAT_BYTES,
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences and return each piece's position and checksum."""
    pieces = pack_documents(
        _read_documents(spark, data_dir), load_vocabulary(), MAX_SEQUENCE_TOKENS
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads and read back each page's record."""
    archive_dir = new_scratch_path(spark, "archives")
    pages = read_table(spark, data_dir, "pages")
    write_archives(
        deduplicate_captures(pages_to_captures(pages, datetime.now(timezone.utc))),
        archive_dir,
    )
    headers = read_archives(spark, archive_dir).selectExpr(
        "capture_id",
        "record_type",
        "payload_digest",
        "bigint(length(payload)) AS payload_bytes",
    )
    return resolve_revisits(materialise_as_table(headers), "payload_bytes").selectExpr(
        "capture_id AS page_id",
        "payload_bytes",
        "substring_index(payload_digest, ':', -1) AS payload_digest",
        "record_type",
        "refers_to",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability and its toxic `spans`."""
    documents = _read_documents(spark, data_dir)
    labels = _read_training_labels(spark, data_dir, "toxic", TOXICITY_HOLDOUT_FILTER)
    tagger = ToxicityTagger.fit(
        infer_spans_from_document_labels(documents, labels), "label"
    )
    tagged = documents.withColumn("tags", tagger.tag(span_threshold=TOXICITY_THRESHOLD))
    score = col("tags.score")
    spans = col("tags.spans")
    return _select_predictions(
        tagged, TOXICITY_HOLDOUT_FILTER, score, TOXICITY_THRESHOLD, spans
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str, holdout_filter: str
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").where(f"NOT ({holdout_filter})")
    return labels.select("doc_id", col(label_column).alias("label"))


def _select_predictions(
    df: DataFrame,
    holdout_filter: str,
    score: Column,
    threshold: float,
    *extra_columns: Column,
) -> DataFrame:
    predicted = (score >= threshold).cast("int").alias("predicted")
    is_held_out = expr(holdout_filter).alias("held_out")
    return df.select(
        "doc_id", is_held_out, score.alias("score"), predicted, *extra_columns
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
