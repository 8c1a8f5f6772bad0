"""Detect transfers between an owner's own accounts with a classifier trained on review labels."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    expr,
    isnotnull,
    signum,
)

from tallyweir.functions.predicates import is_transfer
from tallyweir.functions.text import extract_words
from tallyweir.functions.times import timestamp_literal
from tallyweir.models.classifier import TokenClassifier, feature_token
from tallyweir.models.labels import get_latest_verdicts
from tallyweir.operators.periods import filter_before, filter_since
from tallyweir.operators.transfers.partners import (
    PairingRule,
    add_leg_columns,
    mark_partnered,
)
from tallyweir.scaling.workspace import materialise
from tallyweir.schema import TXN_KEY
from tallyweir.sources.outputs import Output

logger = logging.getLogger(__name__)


def train_and_score_transfers(
    ledger: DataFrame, reviews: DataFrame, cutoff: datetime, folder: str
) -> DataFrame:
    """Train on labelled rows posted before `cutoff` and score all later rows.

    The classifier is saved to `folder`. Held-out precision and recall are written to the `quality`
    subfolder, for both the model and the stored transfer flag.
    """
    spark = ledger.sparkSession
    labels = get_latest_verdicts(reviews, "is_transfer")
    is_needed = col("verdict").isNotNull() | (
        col("posted_at") >= timestamp_literal(cutoff)
    )
    features_df = materialise(
        with_transfer_features(ledger).join(labels, TXN_KEY, "left").where(is_needed)
    )
    training_df = _with_tokens(filter_before(features_df, cutoff)).selectExpr(
        "tokens", "string(verdict) AS verdict"
    )
    classifier = TokenClassifier.fit(materialise(training_df))
    classifier.save(spark, folder)
    scores = materialise(score_transfers(filter_since(features_df, cutoff), classifier))
    metrics = Output(spark, f"{folder}/quality").publish(
        _compute_precision_recall(scores.join(labels, TXN_KEY))
    )
    logger.info("Learned transfers: %s", metrics.collect())
    return scores.drop("stored_flag")


def with_transfer_features(ledger: DataFrame) -> DataFrame:
    """Build the model's input columns, including whether a row has a matching leg, flagged or not."""
    text_cols = ("merchant", "description_raw", "category", "account")
    legs = add_leg_columns(
        ledger.select(*TXN_KEY, *text_cols, "posted_at", "amount", "internal_transfer")
    )
    return mark_partnered(legs, legs, PairingRule())


def score_transfers(df: DataFrame, classifier: TokenClassifier) -> DataFrame:
    """Return the probability that each row from `with_transfer_features` is a transfer.

    Falls back to the stored flag and `has_partner` unless the training data contained both classes.
    """
    if classifier.model:
        score = col("probabilities")[classifier.classes.index("true")]
    else:
        score = (is_transfer() | col("has_partner")).cast("double")
    return classifier.with_probabilities(_with_tokens(df)).select(
        *TXN_KEY,
        score.alias("score"),
        (score >= 0.5).alias("predicted_transfer"),
        is_transfer().alias("stored_flag"),
    )


def _with_tokens(df: DataFrame) -> DataFrame:
    feature_tokens = array(
        feature_token("sign", signum("amount")),
        feature_token("category", "category"),
        feature_token("flagged", is_transfer()),
        feature_token("partner", "has_partner"),
        feature_token("partner_and_category", "has_partner", isnotnull("category")),
        feature_token("multiple_of_ten", expr("amount % 10 = 0")),
    )
    words = extract_words(coalesce("merchant", "description_raw"))
    return df.withColumn("tokens", array_union(words, feature_tokens))


def _compute_precision_recall(labelled_scores: DataFrame) -> DataFrame:
    unpivot_sql = "stack(2, 'model', predicted_transfer, 'stored_flag', stored_flag) AS (method, called)"
    true_positives_sql = "count_if(called AND verdict)"
    return (
        labelled_scores.selectExpr("verdict", unpivot_sql)
        .groupBy("method")
        .agg(
            expr(f"try_divide({true_positives_sql}, count_if(called)) AS precision"),
            expr(f"try_divide({true_positives_sql}, count_if(verdict)) AS recall"),
            expr(
                f"try_divide(2 * {true_positives_sql}, count_if(called) + count_if(verdict)) AS f1"
            ),
        )
    )
