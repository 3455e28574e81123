"""Shared ML utilities for reproducible training input, classification and evaluation."""

import logging
import math
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subledger.functions.measures import null_to_zero

log = logging.getLogger(__name__)

_MIN_TASKS = 8
_EXAMPLES_PER_TASK = 100_000

# Gradients are summed in task completion order, so a score's last digits are nondeterministic.
_SCORE_DECIMALS = 6


def log_scale(value: Column | str) -> Column:
    """Apply log1p to a count or amount, treating null and negative values as 0."""
    return F.log1p(F.greatest(value, F.lit(0)))


def smoothed_mean(sum_col: str, count_col: str, prior: float, weight: float) -> Column:
    """Return the mean smoothed toward `prior`, which counts as `weight` pseudo-observations."""
    return (null_to_zero(sum_col) + prior * weight) / (null_to_zero(count_col) + weight)


def feature_array(features: Mapping[str, Column]) -> Column:
    """Assemble the named features into the array column `features`."""
    return F.array(*(value.cast("double") for value in features.values())).alias(
        "features"
    )


def repartition_deterministically(
    examples: DataFrame, num_rows: int, *key_cols: str
) -> DataFrame:
    """Repartition and sort within partitions by `key_cols`, so that training is reproducible."""
    num_partitions = max(_MIN_TASKS, math.ceil(num_rows / _EXAMPLES_PER_TASK))
    return examples.repartition(num_partitions, *key_cols).sortWithinPartitions(
        *key_cols
    )


def predict_probability(
    train_df: DataFrame, scoring_df: DataFrame, label_col: str, score_col: str
) -> DataFrame:
    """Fit a logistic regression and add P(`label_col` = 1) to `scoring_df` as `score_col`.

    Both inputs need `account_id`, `features` and a 0/1 label. Logs the ROC AUC on `scoring_df`.
    If `train_df` has fewer than two classes, every row gets the smoothed base rate instead.
    """
    num_rows, num_positives = train_df.agg(
        F.count("*"), F.count_if(F.col(label_col) == 1)
    ).first()
    if num_positives in (0, num_rows):
        log.warning(
            "%s: the %d training rows do not have both outcomes", score_col, num_rows
        )
        return scoring_df.withColumn(
            score_col, F.lit((num_positives + 1) / (num_rows + 2))
        )

    vector_cols = {"features": array_to_vector("features")}
    examples = repartition_deterministically(
        train_df, num_rows, "account_id", "features", label_col
    ).withColumns(vector_cols)
    model = LogisticRegression(labelCol=label_col, regParam=0.02, tol=1e-4).fit(
        examples
    )
    probability = F.round(vector_to_array("probability")[1], _SCORE_DECIMALS)
    scores = model.transform(scoring_df.withColumns(vector_cols)).withColumn(
        score_col, probability
    )
    log.info(
        "%s: area under the ROC curve %.3f",
        score_col,
        area_under_roc(scores, label_col, score_col),
    )
    return scores


def area_under_roc(scores: DataFrame, label_col: str, score_col: str) -> float:
    """Return ROC AUC: the probability that a random positive row outranks a random negative one."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol=label_col
    )
    return evaluator.evaluate(scores)
