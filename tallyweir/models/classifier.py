"""Logistic regression on a transaction's word tokens and categorical features."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    col,
    concat_ws,
    lit,
    transform,
)

from tallyweir.functions.literals import create_lookup_table
from tallyweir.sources.outputs import Output

_EXAMPLES_PER_PARTITION = 20_000
_MAX_ITERATIONS = 25
# Relative to the summed loss, so regularisation weakens as the training set grows.
_REGULARISATION_STRENGTH = 1.0
# Floating-point sums across tasks can vary between runs; round probabilities to keep them stable.
_DECIMALS = 4


def feature_token(name: str, *values: Column | str) -> Column:
    """Encode a categorical feature as a token, such as `sign=-1`."""
    return concat_ws("=", lit(name), *values)


@dataclass(frozen=True)
class TokenClassifier:
    """Predicts a string `verdict` from a `tokens` array. `model` is None with fewer than two classes."""

    classes: Sequence[str]
    model: PipelineModel | None

    @classmethod
    def fit(cls, examples: DataFrame, num_buckets: int = 1 << 22) -> "TokenClassifier":
        """Train on a materialised DataFrame with `tokens` and `verdict` columns.

        There is no minimum token frequency. Tokens are hashed into `num_buckets` buckets to bound
        the model size, and only buckets seen in training get weights.
        """
        class_counts = dict(examples.groupBy("verdict").count().collect())
        classes = sorted(class_counts)
        num_examples = sum(class_counts.values())
        if len(classes) < 2:
            return cls(classes, None)
        buckets_sql = (
            f"transform(tokens, token -> string(pmod(xxhash64(token), {num_buckets})))"
        )
        hasher = SQLTransformer(
            statement=f"SELECT *, {buckets_sql} AS slots FROM __THIS__"
        )
        vectoriser = CountVectorizer(
            inputCol="slots", outputCol="features", binary=True, vocabSize=num_buckets
        )
        regression = LogisticRegression(
            maxIter=_MAX_ITERATIONS,
            regParam=_REGULARISATION_STRENGTH / num_examples,
            standardization=False,
        )
        label = array_position(lit(classes), col("verdict")) - 1.0
        training_df = examples.repartition(
            num_examples // _EXAMPLES_PER_PARTITION + 1
        ).withColumn("label", label)
        return cls(
            classes, Pipeline(stages=[hasher, vectoriser, regression]).fit(training_df)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TokenClassifier":
        """Load the most recently saved classifier from `folder`."""
        classes, model_path = Output(spark, f"{folder}/editions").latest().first()
        return cls(
            classes,
            PipelineModel.load(f"{folder}/{model_path}") if model_path else None,
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the classifier as a new version in `folder`, recording its classes and model path."""
        metadata = {"classes": self.classes, "model": None}
        if self.model:
            metadata["model"] = f"models/{uuid.uuid4().hex}"
            self.model.save(f"{folder}/{metadata['model']}")
        schema = {"classes": "array<string>", "model": "string"}
        Output(spark, f"{folder}/editions").publish(
            create_lookup_table(spark, [metadata], schema)
        )

    def with_probabilities(self, df: DataFrame) -> DataFrame:
        """Add `probabilities`, an array with one entry for each of `classes`."""
        if not self.model:
            constant_probabilities = array_repeat(lit(1.0), len(self.classes))
            return df.withColumn("probabilities", constant_probabilities)
        rounded = transform(
            vector_to_array("probability"), lambda p: F.round(p, _DECIMALS)
        )
        return self.model.transform(df).select(
            *df.columns, rounded.alias("probabilities")
        )
