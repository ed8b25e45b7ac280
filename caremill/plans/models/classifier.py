"""A binary classifier over ``facts``, an array column of string feature tokens.

Feature hashing maps the tokens to a fixed-size vector, so the model size is independent of the
data and no vocabulary has to be built.
"""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    count,
    expr,
    lit,
    transform,
)

from caremill.scratch import materialize

HASH_BUCKETS = 2**14
# Inverse variance of the prior on each weight (L2 penalty); shrinks rare features toward zero.
PRIOR_STRENGTH = 10.0
MAX_ITERATIONS = 40
EXAMPLES_PER_TASK = 100_000


def categorical_feature(name: str, value: Column) -> Column:
    """Encode a value as a single ``name=value`` token. Null is treated as its own category."""
    return array(concat_ws("=", lit(name), value.cast("string")))


def multi_hot_features(name: str, values: Column) -> Column:
    """Encode each array element as a ``name=value`` token."""
    return transform(coalesce(values, array()), lambda v: concat_ws("=", lit(name), v))


def threshold_features(column: str, thresholds: Sequence[int]) -> Column:
    """Emit one token per threshold a number meets, so similar values share most features."""
    num_met_sql = " + ".join(
        f"if(`{column}` >= {threshold}, 1, 0)" for threshold in thresholds
    )
    tokens_sql = ", ".join(f"'{column}>={threshold}'" for threshold in thresholds)
    return expr(f"slice(array({tokens_sql}), 1, {num_met_sql})")


def train(examples: DataFrame, model_path: str) -> None:
    """Fit logistic regression on the labelled examples and save the model to a new folder.

    Duplicate examples are aggregated into weights, so each iteration reads only distinct rows.
    """
    labelled = materialize(
        examples.dropna(subset="label").groupBy("facts", "label").count()
    )
    num_distinct, num_examples, has_both_classes = labelled.agg(
        count("*"), F.sum("count"), F.min("label") < F.max("label")
    ).first()
    if not has_both_classes:
        # Training needs both classes. Fall back to two featureless examples, which predict 0.5.
        empty_features = "CAST(array() AS array<string>) AS facts"
        labelled = examples.sparkSession.range(2).selectExpr(
            empty_features, "id label", "1 count"
        )
        num_examples = 2
    # Partitioning and row order depend only on the data, which makes the fit reproducible.
    partitioned = labelled.repartition(num_distinct // EXAMPLES_PER_TASK + 1, "facts")
    hashing_tf = HashingTF(
        numFeatures=HASH_BUCKETS, binary=True, inputCol="facts", outputCol="features"
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=PRIOR_STRENGTH / num_examples,
        standardization=False,
        maxIter=MAX_ITERATIONS,
    )
    pipeline = Pipeline(stages=[hashing_tf, regression])
    pipeline.fit(partitioned.sortWithinPartitions("facts", "label")).save(model_path)


def score(examples: DataFrame, model_path: str, output_col: str) -> DataFrame:
    """Add the saved model's positive-class probability as ``output_col`` and drop ``facts``."""
    scored = PipelineModel.load(model_path).transform(examples)
    probability = vector_to_array("probability")[1]
    return scored.select(*examples.drop("facts").columns, probability.alias(output_col))


def train_and_score(examples: DataFrame, model_path: str, output_col: str) -> DataFrame:
    """Train on the examples where ``is_past`` is true and score those where it is false."""
    examples = materialize(examples.dropna(subset="is_past"))
    train(examples.where("is_past"), model_path)
    return score(examples.where("NOT is_past").drop("is_past"), model_path, output_col)
