"""Mine merchant rules from reviewed transactions that the current rules misclassify."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    format_string,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
)

from tallyweir.functions.predicates import has_merchant
from tallyweir.models.labels import get_latest_verdicts
from tallyweir.operators.rules import RuleSet
from tallyweir.scaling.frames import first_row_per_group, skew_aware_join
from tallyweir.scaling.workspace import materialise
from tallyweir.schema import TXN_KEY

# A phrase is a unigram or a whitespace-separated bigram. The lookahead allows overlapping bigrams.
_UNIGRAM_PATTERN = r"(?U)\b(\p{L}{3,})\b"
_BIGRAM_PATTERN = r"(?U)\b(?=(\p{L}++\s++\p{L}++)\b)"
_PROPOSAL_KEY = ["phrase", "verdict", "place"]


def suggest_rules(
    ledger: DataFrame,
    reviews: DataFrame,
    rules: RuleSet,
    min_corrected: int = 3,
    min_precision: float = 0.8,
) -> DataFrame:
    """Suggest patterns that assign misclassified or uncategorised rows their reviewed category.

    A proposed rule belongs directly before rule `before_rule_no`, or at the end if that is null. It
    is evaluated on all reviewed rows for which it would be the first match: `precision` is the
    fraction it classifies correctly, `corrected_rows` counts fixes, and `broken_rows` counts
    regressions. Only the best proposal per misclassified merchant is kept, to prune redundant ones.
    """
    end_position = 1 + max((rule["rule_no"] for rule in rules.rules), default=0)
    reviewed_phrases = materialise(
        _extract_reviewed_phrases(ledger, reviews, rules, end_position)
    )
    proposals = _score_proposals(reviewed_phrases).where(
        f"corrected_rows >= {min_corrected} AND corrected_rows > broken_rows"
        f" AND precision >= {min_precision}"
    )
    misclassified = reviewed_phrases.where("NOT is_right").withColumnRenamed(
        "place", "lost_at"
    )
    ranking_order = [
        expr("corrected_rows - broken_rows").desc(),
        desc("precision"),
        desc("place"),
        length("phrase").desc(),
        "phrase",
    ]
    candidates = skew_aware_join(
        misclassified, proposals, ["phrase", "verdict"], "inner"
    ).where("place <= lost_at")
    best_per_merchant = first_row_per_group(
        candidates, ["merchant", "verdict"], ranking_order
    )
    return first_row_per_group(
        best_per_merchant, ["phrase", "verdict"], ["place", desc("n"), "merchant"]
    ).select(
        format_string(r"\b%s\b", replace("phrase", lit(" "), lit(r"\s+"))).alias(
            "pattern"
        ),
        col("verdict").alias("category"),
        nullif("place", lit(end_position)).alias("before_rule_no"),
        "won_rows",
        "corrected_rows",
        "broken_rows",
        "precision",
        col("merchant").alias("example_merchant"),
    )


def _extract_reviewed_phrases(
    ledger: DataFrame, reviews: DataFrame, rules: RuleSet, end_position: int
) -> DataFrame:
    """Return the row count and matching rule's position (`place`) per merchant, label and phrase."""
    merchants = (
        ledger.where(has_merchant())
        .join(get_latest_verdicts(reviews, "category"), TXN_KEY)
        .groupBy("merchant", "verdict")
        .agg(count("*").alias("n"))
    )
    normalised = regexp_replace(lower("merchant"), r"(?U)\s+", " ")
    unigrams, bigrams = (
        regexp_extract_all(normalised, lit(pattern))
        for pattern in (_UNIGRAM_PATTERN, _BIGRAM_PATTERN)
    )
    phrases = array_union(unigrams, bigrams)
    return rules.categorise_each(merchants).select(
        "merchant",
        "verdict",
        "n",
        coalesce("rule_no", lit(end_position)).alias("place"),
        expr("category <=> verdict AS is_right"),
        explode(phrases).alias("phrase"),
    )


def _score_proposals(reviewed_phrases: DataFrame) -> DataFrame:
    """Score each combination of phrase, category and position that corrects at least one row.

    Pre-aggregation bounds the self-join: a phrase has at most one row per category and rule,
    however many transactions contain it.
    """
    phrase_counts = reviewed_phrases.groupBy(*_PROPOSAL_KEY, "is_right").agg(
        F.sum("n").alias("n")
    )
    phrase_matches = phrase_counts.selectExpr("phrase", "struct(*) AS met")
    return (
        phrase_counts.where("NOT is_right")
        .join(phrase_matches, "phrase")
        .where("met.place >= place")
        .withColumn("agrees", expr("met.verdict = verdict"))
        .groupBy(*_PROPOSAL_KEY)
        .agg(
            expr("sum(met.n) AS won_rows"),
            expr("sum(if(agrees AND NOT met.is_right, met.n, 0)) AS corrected_rows"),
            expr("sum(if(NOT agrees AND met.is_right, met.n, 0)) AS broken_rows"),
            expr("sum(if(agrees, met.n, 0)) / sum(met.n) AS precision"),
        )
    )
