"""Near-duplicate clustering using MinHash LSH with tensored banding.

Standard banding computes new minhashes for every hash table. Here each document gets two small
collections of *half-keys*, and their cross product forms the table keys (Christiani, "Fast
Locality-Sensitive Hashing Frameworks for Approximate Near Neighbor Search", 2019). By default, 64
minhashes replace the 1,024 needed for 256 tables, and a pair with similarity 0.75 is missed with
probability below four in a million. Unshared half-keys are dropped before the cross product.

Buckets are never expanded into all pairs. Each member is verified against the bucket's most
central member, which resolves groups of duplicates in linear time. If a bucket still spans several
clusters, an exact prefix filter finds the remaining edges between them.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyweir.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    hash_spans,
    mix64,
    iter_chunk_slices,
    expand_ranges,
)
from tallyweir.llm.corpus import (
    semi_join_ids,
    filter_valid_doc_ids,
    apply_text_udf,
    sanitize_utf8,
    anti_join_ids,
)
from tallyweir.scaling.components import connected_components
from tallyweir.scaling.frames import first_row_per_group, skew_aware_join
from tallyweir.scaling.workspace import materialise_as_table, temporary_tables

_SIGNATURE_SCHEMA = "struct<n_shingles: long, set_key: binary, halves: array<long>>"

MaterializeFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class BandingConfig:
    """LSH settings: two collections of `collection_size` half-keys of `half_width` minhashes each."""

    collection_size: int = 16
    half_width: int = 2

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share no table key."""
        collection_miss_prob = (1 - similarity**self.half_width) ** self.collection_size
        return 1 - (1 - collection_miss_prob) ** 2


@dataclass(frozen=True)
class _SimilarityConfig:
    """The shingle size and Jaccard threshold that define a near-duplicate pair."""

    shingle_words: int
    threshold: Fraction

    def sets(self, texts: pa.Array) -> Ragged:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        text_bytes = Ragged.of_bytes(texts)
        width = self.shingle_words
        raw = text_bytes.values
        lowercased = raw | ((raw >= ord("A")) & (raw <= ord("Z"))).view(np.uint8) << 5
        starts, lengths = text_bytes.with_values(
            (raw != 0x20) & ((raw < 0x09) | (raw > 0x0D))
        ).runs()
        # Zero-pad after each text's words so that a short text still forms one full shingle.
        word_hashes = np.zeros(len(lengths) + width * (len(text_bytes) + 1), np.uint64)
        text_offsets = starts.offsets[:-1] + width * np.arange(len(text_bytes))
        word_hashes[expand_ranges(text_offsets, starts.lengths)] = hash_spans(
            lowercased, starts.values, lengths
        )
        shingles = word_hashes[:-width].copy()
        for shift in range(1, width):
            shingles *= GOLDEN_RATIO_64
            shingles += word_hashes[shift : shift - width]
        counts = np.maximum(starts.lengths - width + 1, starts.lengths > 0)
        return Ragged.of_lengths(
            mix64(shingles[expand_ranges(text_offsets, counts)]), counts
        ).distinct()

    def is_reached(self, overlap: Column | np.ndarray, total_size: Column | np.ndarray):
        """Check the Jaccard threshold, given two sets' intersection size and summed sizes."""
        return (
            overlap * self.threshold.denominator
            >= (total_size - overlap) * self.threshold.numerator
        )


def cluster_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    banding: BandingConfig = BandingConfig(),
) -> DataFrame:
    """Cluster documents that are connected by a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace, with A to Z lowercased. A document's shingles are its
    distinct n-grams of `shingle_words` words, or a single shingle if it has fewer words. Every
    match is verified on the full shingle sets, compared as 64-bit hashes.

    Returns one row per document: `doc_id`, `n_shingles`, `component_id` (the lowest `doc_id` in its
    cluster) and `kept` (whether it has that id). Texts that are null or have no words match nothing.
    Rows with a null `doc_id` are dropped; for duplicate ids, the text with the lowest hash is used.
    Other columns are ignored, and empty input gives empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    similarity = _SimilarityConfig(
        shingle_words, Fraction(threshold).limit_denominator(10_000)
    )
    valid_docs = filter_valid_doc_ids(documents).select(
        "doc_id", sanitize_utf8().alias("text")
    )
    valid_docs = valid_docs.withColumn("version", xxhash64("text"))
    with temporary_tables(documents.sparkSession) as materialise:
        signatures = materialise(_compute_signatures(valid_docs, similarity, banding))
        representatives = materialise(
            first_row_per_group(
                signatures.where("n_shingles > 0"), ["set_key"], ["doc_id"]
            )
        )
        candidates = materialise(
            _build_candidate_pairs(
                materialise(_find_shared_half_keys(representatives, banding))
            )
        )
        candidate_ids = candidates.select(
            explode(array("a", "b")).alias("doc_id")
        ).distinct()
        texts = first_row_per_group(
            semi_join_ids(valid_docs, candidate_ids), ["doc_id"], ["version"]
        )
        texts = materialise(texts.drop("version"))

        clusters = connected_components(_verify_pairs(candidates, texts, similarity))
        unresolved = materialise(
            _find_mixed_bucket_members(candidates, clusters).join(texts, "doc_id")
        )
        cross_edges = _verify_pairs(
            _find_cross_cluster_pairs(unresolved, similarity, materialise),
            texts,
            similarity,
        )
        clusters = connected_components(
            cross_edges.unionByName(clusters.toDF("a", "b"))
        )
        return materialise_as_table(
            _assign_components(signatures, representatives, clusters)
        )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Return the rows of documents marked `kept` by `cluster_near_duplicates`, with all columns."""
    duplicate_ids = (
        cluster_near_duplicates(documents, **options).where("NOT kept").select("doc_id")
    )
    return anti_join_ids(filter_valid_doc_ids(documents), duplicate_ids)


def _compute_signatures(
    documents: DataFrame, similarity: _SimilarityConfig, banding: BandingConfig
) -> DataFrame:
    """Compute each document's shingle count, 128-bit `set_key` and both half-key collections."""
    n_half_keys = 2 * banding.collection_size
    multipliers = (
        mix64(np.arange(n_half_keys * banding.half_width)).reshape(n_half_keys, -1) | 1
    )

    def compute_signature(texts: pa.Array) -> pa.Array:
        sets = similarity.sets(texts)
        half_keys = np.zeros((n_half_keys, len(sets)), np.uint64)
        for half_key, key_multipliers in zip(half_keys, multipliers):
            for multiplier in key_multipliers:
                half_key[:] = mix64(
                    half_key
                    + sets.with_values(sets.values * multiplier).reduce(np.minimum)
                )
        checksums = [
            sets.reduce(np.add),
            sets.with_values(mix64(sets.values)).reduce(np.add),
        ]
        columns = [
            sets.lengths,
            Ragged.of_matrix(np.column_stack(checksums)).to_binary(),
            Ragged.of_matrix(half_keys.view(np.int64).T).to_lists(),
        ]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "set_key", "halves"])

    signatures = documents.select(
        "doc_id",
        "version",
        apply_text_udf(compute_signature, _SIGNATURE_SCHEMA, "text").alias("signature"),
    )
    return first_row_per_group(signatures, ["doc_id"], ["version"]).select(
        "doc_id", "signature.*"
    )


def _find_shared_half_keys(
    representatives: DataFrame, banding: BandingConfig
) -> DataFrame:
    """Return each document's `left` and `right` half-keys shared with others, and its `centrality`."""
    half_keys = representatives.select(
        "doc_id", posexplode("halves").alias("place", "half")
    )
    shared_keys = half_keys.groupBy("half").count().where("count > 1")
    is_left = col("place") < banding.collection_size
    tie_break = pmod(xxhash64("doc_id"), lit(1 << 20)) / (1 << 20)
    return (
        skew_aware_join(half_keys, shared_keys, ["half"], "inner")
        .groupBy("doc_id")
        .agg(
            collect_list(when(is_left, col("half"))).alias("left"),
            collect_list(when(~is_left, col("half"))).alias("right"),
            (F.sum("count") + tie_break).alias("centrality"),
        )
        .where("size(left) > 0 AND size(right) > 0")
    )


def _build_candidate_pairs(shared_half_keys: DataFrame) -> DataFrame:
    """Return distinct pairs of a bucket member `a` and that bucket's most central member `b`."""
    bucket_keys = (
        shared_half_keys.withColumn("left", explode("left"))
        .withColumn("right", explode("right"))
        .select(
            xxhash64("left", "right").alias("key"),
            col("doc_id").alias("a"),
            "centrality",
        )
    )
    centre = max_by("a", "centrality").alias("b")
    buckets = bucket_keys.groupBy("key").agg(centre, count("*").alias("n"))
    star_edges = skew_aware_join(bucket_keys, buckets.where("n > 1"), ["key"], "inner")
    return star_edges.select("a", "b").where("a != b").distinct()


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: _SimilarityConfig
) -> DataFrame:
    """Keep the pairs (`a`, `b`) whose full shingle sets meet the similarity threshold."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for outer_slice in iter_chunk_slices(batch["text_a"]):
                for inner_slice in iter_chunk_slices(batch[outer_slice]["text_b"]):
                    chunk = batch[outer_slice][inner_slice]
                    left, right = similarity.sets(chunk["text_a"]), similarity.sets(
                        chunk["text_b"]
                    )
                    overlaps = [
                        len(np.intersect1d(*set_pair, True))
                        for set_pair in zip(left, right)
                    ]
                    is_match = similarity.is_reached(
                        np.array(overlaps), left.lengths + right.lengths
                    )
                    yield chunk.select(["a", "b"]).filter(is_match)

    for side in ("a", "b"):
        pairs = pairs.join(texts.toDF(side, f"text_{side}"), side)
    # Force a stage boundary so the downstream clustering does not need a second Python worker.
    return pairs.mapInArrow(verify_batches, "a long, b long").hint("rebalance", "b")


def _find_mixed_bucket_members(candidates: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return `doc_id` and `component` for members that share a centre but span several clusters."""
    members = candidates.join(clusters.toDF("a", "component"), "a", "left")
    members = members.withColumn("component", coalesce("component", "a"))
    centres = members.groupBy("b").agg(
        (F.min("component") < F.max("component")).alias("mixed")
    )
    mixed_members = skew_aware_join(members, centres.where("mixed"), ["b"], "left_semi")
    return mixed_members.groupBy(col("a").alias("doc_id")).agg(
        F.min("component").alias("component")
    )


def _find_cross_cluster_pairs(
    texts: DataFrame, similarity: _SimilarityConfig, materialise: MaterializeFn
) -> DataFrame:
    """Use prefix filtering to find all cross-cluster pairs that could meet the threshold.

    The rarest shingle shared by a matching pair must be followed by enough shingles in both sets
    (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection", 2008). A
    shingle's most frequent cluster is left off the probe side, avoiding a large cluster's self-join.
    """
    prefixes = materialise(_build_prefix_index(texts, similarity))
    cluster_counts = prefixes.groupBy("shingle", "component").count()
    top_clusters = cluster_counts.groupBy("shingle").agg(
        F.max(struct("count", "component")).alias("top")
    )
    probes = skew_aware_join(prefixes, top_clusters, ["shingle"], "inner").where(
        "component != top.component"
    )
    x, y = probes.alias("x"), prefixes.alias("y")
    is_canonical_order = expr(
        "y.component = x.top.component OR y.component < x.component"
    )
    can_match = similarity.is_reached(
        least("x.rest", "y.rest"), col("x.n") + col("y.n")
    )
    pairs = x.join(y, "shingle").where(is_canonical_order & can_match)
    return pairs.selectExpr("x.doc_id AS a", "y.doc_id AS b").distinct()


def _build_prefix_index(texts: DataFrame, similarity: _SimilarityConfig) -> DataFrame:
    """Index each document's rarest cross-cluster shingles, with the suffix length in `rest`.

    Documents that only share boilerplate have too few such shingles and produce no rows.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_chunk_slices(batch["text"])
        ):
            sets = similarity.sets(chunk["text"])
            doc_metadata = chunk.select(["doc_id", "component"]).append_column(
                "n", sets.lengths
            )
            yield doc_metadata.take(sets.rows).append_column(
                "shingle", sets.values.view(np.int64)
            )

    shingles = texts.mapInArrow(
        explode_shingles, "doc_id long, component long, n long, shingle long"
    )
    cross_cluster_shingles = (
        shingles.groupBy("shingle")
        .agg(
            count("*").alias("count"),
            (F.min("component") < F.max("component")).alias("mixed"),
        )
        .where("mixed")
    )
    rarest_first = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    return (
        skew_aware_join(shingles, cross_cluster_shingles, ["shingle"], "inner")
        .groupBy("doc_id", "component", "n")
        .agg(rarest_first.alias("shared"))
        .select("*", posexplode("shared").alias("place", "shingle"))
        .withColumn("rest", (size("shared") - col("place")).cast("long"))
        .where(similarity.is_reached(col("rest"), col("n") + col("rest")))
        .drop("shared", "place")
    )


def _assign_components(
    signatures: DataFrame, representatives: DataFrame, clusters: DataFrame
) -> DataFrame:
    min_ids = clusters.groupBy("component").agg(F.min("node").alias("lowest"))
    labelled_nodes = skew_aware_join(clusters, min_ids, ["component"], "inner")
    set_components = representatives.selectExpr("set_key", "doc_id AS node").join(
        labelled_nodes, "node", "left"
    )
    component_id = coalesce("lowest", "node", "doc_id")
    return signatures.join(set_components, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )
