"""Predict categories from owners' review labels, including for transactions that match no rule."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_union,
    coalesce,
    expr,
    get,
    lit,
    signum,
)

from tallyweir.functions.text import extract_words
from tallyweir.models.classifier import TokenClassifier, feature_token
from tallyweir.models.labels import get_latest_verdicts
from tallyweir.operators.periods import filter_before, filter_since
from tallyweir.scaling.workspace import materialise
from tallyweir.schema import TXN_KEY
from tallyweir.sources.outputs import Output

logger = logging.getLogger(__name__)


def train_and_predict_categories(
    ledger: DataFrame, reviews: DataFrame, cutoff: datetime, folder: str
) -> DataFrame:
    """Train on labelled rows posted before `cutoff` and predict categories for all later rows.

    The classifier is saved to `folder`, and its held-out accuracy to the `accuracy` subfolder.
    """
    spark = ledger.sparkSession
    labels = get_latest_verdicts(reviews, "category")
    training_df = _with_tokens(filter_before(ledger, cutoff).join(labels, TXN_KEY))
    classifier = TokenClassifier.fit(
        materialise(training_df.select("tokens", "verdict"))
    )
    classifier.save(spark, folder)
    predictions = materialise(
        predict_categories(filter_since(ledger, cutoff), classifier)
    )
    accuracy = predictions.join(labels, TXN_KEY).selectExpr(
        "count(*) AS held_out_rows",
        "avg(int(predicted_category <=> verdict)) AS accuracy",
    )
    published_df = Output(spark, f"{folder}/accuracy").publish(accuracy)
    logger.info("On %d held-out verdicts the accuracy is %s", *published_df.first())
    return predictions


def predict_categories(df: DataFrame, classifier: TokenClassifier) -> DataFrame:
    """Return each row's most likely category and its probability, or nulls if there are no classes."""
    confidence = array_max("probabilities")
    class_names = lit(list(classifier.classes)).cast("array<string>")
    predicted_category = get(
        class_names, array_position("probabilities", confidence).cast("int") - 1
    )
    return classifier.with_probabilities(_with_tokens(df)).select(
        *TXN_KEY,
        predicted_category.alias("predicted_category"),
        confidence.alias("confidence"),
    )


def _with_tokens(df: DataFrame) -> DataFrame:
    sign = signum("amount")
    feature_tokens = array(
        feature_token("sign", sign),
        feature_token("size", sign, expr("floor(log2(abs(amount)))")),
        feature_token("category", sign, "category"),
        feature_token("subcategory", "category", "subcategory"),
    )
    words = extract_words(coalesce("merchant", "description_raw"))
    return df.withColumn("tokens", array_union(words, feature_tokens))
