"""Cluster owners by the distribution of their purchases across categories.

Feature vectors are sparse, so the cost per owner depends on the number of categories they use
rather than the total number of categories.
"""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    map_from_entries,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from tallyweir.functions.predicates import category_label, is_expense
from tallyweir.scaling.frames import skew_aware_join
from tallyweir.scaling.ordered import OrderedGroups
from tallyweir.scaling.workspace import materialise, new_scratch_path

_OWNERS_PER_PARTITION = 50_000
_SEED = 7
# Sum as decimals so that results do not depend on summation order.
_EXACT_DECIMAL_TYPE = "decimal(38,24)"


class Segmentation(NamedTuple):
    """Each owner's segment and distance to its centroid, and each segment's size and centroid."""

    members: DataFrame
    centres: DataFrame


def segment_owners(ledger: DataFrame, num_segments: int = 5) -> Segmentation:
    """Cluster owners with k-means by the share of their expense rows in each category."""
    counts = ledger.where(is_expense()).groupBy("owner_id", category_label()).count()
    shares = counts.selectExpr(
        "*", "sum(count) OVER (PARTITION BY owner_id) AS expense_rows"
    )
    shares = materialise(shares.withColumn("share", expr("count / expense_rows")))
    assignments = materialise(_assign_segments(shares, num_segments))
    shares = shares.join(assignments, "owner_id")
    means = materialise(
        shares.groupBy("segment", "category")
        .agg(
            F.sum(col("share").cast(_EXACT_DECIMAL_TYPE)).cast("double").alias("total")
        )
        .join(assignments.groupBy("segment").agg(count("*").alias("owners")), "segment")
        .withColumn("mean", expr("total / owners"))
        .withColumn("square", F.pow("mean", 2).cast(_EXACT_DECIMAL_TYPE))
    )
    # Squared distance is the centroid's squared norm plus a correction per category the owner uses.
    squared_norms = means.groupBy("segment").agg(F.sum("square").alias("from_origin"))
    correction = F.sum(
        expr("pow(share - mean, 2)").cast(_EXACT_DECIMAL_TYPE) - col("square")
    ).alias("altered")
    members = (
        skew_aware_join(shares, means, ["segment", "category"], "inner")
        .groupBy("owner_id", "expense_rows", "segment")
        .agg(correction)
        .join(broadcast(squared_norms), "segment")
        .withColumn("distance", expr("sqrt(greatest(from_origin + altered, 0))"))
        .select("owner_id", "expense_rows", "segment", "distance")
    )
    centroid = map_from_entries(sort_array(collect_list(struct("category", "mean"))))
    return Segmentation(
        members, means.groupBy("segment", "owners").agg(centroid.alias("centre"))
    )


def _assign_segments(shares: DataFrame, num_segments: int) -> DataFrame:
    num_owners, num_categories = shares.agg(
        count_distinct("owner_id"), count_distinct("category")
    ).first()
    if num_owners < 2:
        return shares.selectExpr("owner_id", "0 AS segment").distinct()
    # Seeded initialisation depends on partitioning and row order, so make both deterministic.
    partitioned_df = _build_feature_vectors(shares, num_categories).repartition(
        num_owners // _OWNERS_PER_PARTITION + 1, "owner_id"
    )
    sorted_df = materialise(partitioned_df.sortWithinPartitions("owner_id"))
    kmeans = KMeans(
        k=num_segments, seed=_SEED, maxIter=100, tol=1e-4, predictionCol="segment"
    )
    return kmeans.fit(sorted_df).transform(sorted_df).select("owner_id", "segment")


def _build_feature_vectors(shares: DataFrame, num_categories: int) -> DataFrame:
    """Return each owner's shares as a sparse `features` vector of length `num_categories`."""
    categories = shares.selectExpr("category", "'all' AS list").distinct()
    category_indices = (
        OrderedGroups.of(categories, ["list"], ["category"]).numbered("place").rows
    )
    entries_sql = (
        "sort_array(collect_list(struct(int(place - 1) AS place, share))) AS entries"
    )
    fields_sql = f"0Y AS type, {num_categories} AS size, entries.place AS indices, entries.share AS values"
    profiles = (
        skew_aware_join(shares, category_indices, ["category"])
        .groupBy("owner_id")
        .agg(expr(entries_sql))
    )
    # No SQL expression builds a sparse vector, so write its fields as a struct and read as VectorUDT.
    spark = shares.sparkSession
    scratch_path = new_scratch_path(shares.sparkSession, "profiles")
    profiles.selectExpr("owner_id", f"struct({fields_sql}) AS features").write.parquet(
        scratch_path
    )
    schema = StructType().add("owner_id", "long").add("features", VectorUDT())
    return spark.read.schema(schema).parquet(scratch_path)
