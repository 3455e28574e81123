"""Churn reason classification from customer feedback text."""

import logging
from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.functions.text import has_content, bigrams, extract_words
from subledger.session import checkpoint
from subledger.sources.tables import Tables

log = logging.getLogger(__name__)

TRAINING_CUTOFF = date(2024, 7, 1)


def predict_reasons(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Add `predicted_reason` to `scoring_df` using naive Bayes on feedback unigrams and bigrams.

    Terms are hashed into a fixed number of buckets, so model size is independent of the vocabulary.
    """
    if train_df.isEmpty():
        return scoring_df.withColumn("predicted_reason", F.lit(None).cast("string"))

    def with_terms(df: DataFrame) -> DataFrame:
        tokenized = df.withColumn("terms", extract_words("feedback_text"))
        return tokenized.withColumn("terms", F.concat("terms", bigrams(F.col("terms"))))

    stages = [
        StringIndexer(
            inputCol="known_reason", outputCol="label", stringOrderType="alphabetAsc"
        ),
        HashingTF(
            inputCol="terms", outputCol="features", numFeatures=1 << 15, binary=True
        ),
        NaiveBayes(smoothing=0.1),
    ]
    examples = with_terms(train_df).withColumnRenamed("reason_code", "known_reason")
    indexer, hasher, classifier = Pipeline(stages=stages).fit(examples).stages
    label_decoder = IndexToString(
        inputCol="prediction",
        outputCol="predicted_reason",
        labels=list(indexer.labelsArray[0]),
    )
    predictions = label_decoder.transform(
        classifier.transform(hasher.transform(with_terms(scoring_df)))
    )
    return predictions.select(*scoring_df.columns, "predicted_reason")


def churn_reason_from_feedback(
    spark: SparkSession, data_dir: str, trained_before: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict reason codes from feedback for unlabeled and held-out churn events.

    Logs the accuracy on the held-out events that have a reason code.
    """
    churn_events = Tables(spark, data_dir).staged_once("churn_events")
    churn_events = checkpoint(churn_events.where(has_content(F.col("feedback_text"))))
    is_training_row = F.isnotnull("reason_code") & (
        F.col("churn_date") < trained_before
    )
    predictions = predict_reasons(
        churn_events.where(is_training_row),
        churn_events.where(~is_training_row.eqNullSafe(True)),
    ).select("churn_event_id", "reason_code", "predicted_reason")

    is_correct = F.col("predicted_reason") == F.col("reason_code")
    num_correct, num_labeled = predictions.agg(
        F.count_if(is_correct), F.count("reason_code")
    ).first()
    log.info(
        "predicted_reason: accuracy %.3f on %d coded notices",
        num_correct / max(num_labeled, 1),
        num_labeled,
    )
    return predictions
