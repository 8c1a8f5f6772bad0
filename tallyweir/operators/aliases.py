"""Cluster spelling variants of merchant names."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lower,
    regexp_replace,
    sha1,
)

from tallyweir.scaling.components import connected_components
from tallyweir.scaling.frames import skew_aware_join, repartition_small_scan
from tallyweir.scaling.workspace import materialise

# Shorter names that differ by one letter too often belong to different merchants.
MIN_FUZZY_MATCH_LETTERS = 8


def cluster_merchant_aliases(ledger: DataFrame) -> DataFrame:
    """Map each merchant to a canonical name: the most frequent spelling in its connected component.

    Two spellings are linked if their lowercased letters are equal, or if both have at least
    `MIN_FUZZY_MATCH_LETTERS` letters and differ by one insertion, deletion or substitution.
    """
    merchants = materialise(
        ledger.groupBy("merchant")
        .agg(count("*").alias("n"))
        .withColumn("letters", regexp_replace(lower("merchant"), r"\P{L}+", ""))
    )
    merchants = merchants.where("letters != ''").withColumn("node", sha1("letters"))
    components = connected_components(_build_fuzzy_match_edges(merchants))
    members = skew_aware_join(merchants, components, ["node"]).selectExpr(
        "merchant", "n", "coalesce(component, node) AS cluster"
    )
    canonical_names = members.groupBy("cluster").agg(
        expr("min(struct(-n, merchant)).merchant AS canonical"),
        count("*").alias("cluster_size"),
    )
    return skew_aware_join(members, canonical_names, ["cluster"]).drop("cluster")


def _build_fuzzy_match_edges(merchants: DataFrame) -> DataFrame:
    """Link spellings at edit distance 1, using single-letter deletion variants as blocking keys.

    If a variant is itself a spelling, all spellings that produce it link to it. Otherwise, those
    with the same deletion position link to the smallest node among them. This avoids pairwise
    comparisons, and a variant is shared by at most one spelling per position and alphabet letter.
    """
    spellings = merchants.where(f"length(letters) >= {MIN_FUZZY_MATCH_LETTERS}")
    deletion_variants = (
        repartition_small_scan(spellings.select("node", "letters"), "node")
        .distinct()
        .selectExpr("*", "explode(sequence(0, length(letters))) AS cut")
        .selectExpr(
            "node",
            "cut",
            "unhex(sha1(concat(left(letters, cut - 1), substring(letters, cut + 1)))) AS remainder",
        )
    )
    variant_window = Window.partitionBy("remainder")
    exact_match_node = F.max(expr("if(cut = 0, node, NULL)")).over(
        variant_window.orderBy("cut")
    )
    min_node_at_position = F.min("node").over(
        variant_window.orderBy("cut").rangeBetween(0, 0)
    )
    target_node = coalesce(exact_match_node, min_node_at_position)
    return deletion_variants.select(col("node").alias("a"), target_node.alias("b"))
