"""Recurring themes in churn feedback, and the revenue lost to each.

Feedback is split into clauses. Filler clauses that occur regardless of churn reason, such as
pleasantries, are dropped. Each remaining clause is vectorized from the words of all churn events
that contain it, so two complaints can be similar without sharing a word or a language. K-means
then clusters the clauses, and each theme is named after its most frequent clause.
"""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StopWordsRemover
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subledger.functions.measures import (
    sum_money,
    null_to_zero,
    safe_divide,
    sum_columns,
)
from subledger.functions.text import (
    restore_script_spacing,
    split_clauses,
    extract_words,
)
from subledger.operators.rows import top_n_per_group
from subledger.operators.skew import lookup_join
from subledger.operators.timelines import level_changes, levels_on
from subledger.plans.learning.training import repartition_deterministically
from subledger.session import checkpoint
from subledger.sources.tables import Tables

STOP_WORD_LANGUAGES = ("english", "german", "french", "spanish")

# A clause is filler if it occurs in at least this many labeled churn events and no reason reaches
# the minimum association, defined as (share within the clause - base rate) / (1 - base rate).
_MIN_FILLER_NOTICES = 5
_MIN_REASON_ASSOCIATION = 0.3

_NUM_HASH_BUCKETS = 1024
_NUM_RESTARTS = 8
_MAX_TOP_CLAUSES = 5


def _extract_clause_mentions(churn_events: DataFrame) -> DataFrame:
    """Return one row per churn event and distinct feedback `clause`, as lowercase words."""
    normalized_clauses = F.transform(
        split_clauses("feedback_text"),
        lambda clause: F.array_join(extract_words(clause), " "),
    )
    return churn_events.select(
        "churn_event_id",
        "account_id",
        F.col("churn_date").alias("day"),
        "reason_code",
        F.explode(F.array_distinct(normalized_clauses)).alias("clause"),
    )


def _find_filler_clauses(mentions: DataFrame) -> DataFrame:
    """Find clauses not associated with any reason code, provided there are multiple codes."""
    labeled = mentions.dropna(subset=["reason_code"])
    base_rates = labeled.groupBy("reason_code").agg(
        (F.count("*") / max(labeled.count(), 1)).alias("usual")
    )
    clause_total = F.sum("count").over(Window.partitionBy("clause"))
    association = safe_divide(
        F.col("count") / F.col("notices") - F.col("usual"), 1 - F.col("usual")
    )
    counts = (
        labeled.groupBy("clause", "reason_code")
        .count()
        .withColumn("notices", clause_total)
    )
    return (
        lookup_join(counts, base_rates, ["reason_code"], "inner", "clause")
        .where(F.col("notices") >= _MIN_FILLER_NOTICES)
        .groupBy("clause")
        .agg(F.max(association).alias("leaning"))
        .where(F.col("leaning") < _MIN_REASON_ASSOCIATION)
    )


def _extract_complaints(mentions: DataFrame) -> DataFrame:
    """Return non-filler mentions that still have `content` after stop word removal."""
    stop_words = [
        word
        for language in STOP_WORD_LANGUAGES
        for word in StopWordsRemover.loadDefaultStopWords(language)
    ]
    content_words = F.array_except(
        F.split("clause", " "), F.split(F.lit(" ".join(stop_words)), " ")
    )
    non_filler = lookup_join(
        mentions,
        _find_filler_clauses(mentions),
        ["clause"],
        "left_anti",
        "churn_event_id",
    )
    return non_filler.withColumn("content", content_words).where(F.size("content") > 0)


def _filter_recurring_complaints(complaints: DataFrame) -> DataFrame:
    """Keep complaints that occur more than once or share a content word with one that does."""
    clause_counts = complaints.groupBy("clause", "content").count()
    clause_words = clause_counts.select(
        "clause", "count", F.explode("content").alias("word")
    )
    recurring_words = clause_words.where(F.col("count") > 1).select("word").distinct()
    related_clauses = lookup_join(
        clause_words, recurring_words, ["word"], "left_semi", "clause"
    ).select("clause")
    return lookup_join(
        complaints,
        related_clauses.distinct(),
        ["clause"],
        "left_semi",
        "churn_event_id",
    )


def _vectorize_clauses(complaints: DataFrame) -> DataFrame:
    """Build TF-IDF `features` per clause from the hashed words of the events that contain it."""
    hashed_words = F.transform(
        "content", lambda word: F.pmod(F.xxhash64(word), F.lit(_NUM_HASH_BUCKETS))
    )
    event_words = checkpoint(
        complaints.select("churn_event_id", F.explode(hashed_words).alias("word"))
        .groupBy("churn_event_id")
        .agg(F.collect_set("word").alias("words"))
    )
    idf = (
        event_words.select(F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.log1p(event_words.count() / F.count("*")).alias("rarity"))
    )
    term_counts = (
        lookup_join(complaints, event_words, ["churn_event_id"], "inner", "clause")
        .select("clause", F.explode("words").alias("word"))
        .groupBy("clause", "word")
        .count()
    )
    tfidf_entry = F.struct("word", F.log1p("count") * F.col("rarity"))
    buckets = F.sequence(F.lit(0), F.lit(_NUM_HASH_BUCKETS - 1))
    features = F.transform(
        buckets, lambda bucket: null_to_zero(F.try_element_at("weights", bucket))
    )
    return (
        lookup_join(term_counts, idf, ["word"], "inner", "clause")
        .groupBy("clause")
        .agg(F.map_from_entries(F.collect_list(tfidf_entry)).alias("weights"))
        .select("clause", array_to_vector(features).alias("features"))
    )


def _cluster_clauses(complaints: DataFrame, max_themes: int) -> DataFrame:
    """Return each clause's `uses` and `theme` ID, with k = sqrt(recurring clauses) up to a cap."""
    clause_counts = complaints.groupBy("clause").agg(F.count("*").alias("uses"))
    num_clauses, num_recurring = clause_counts.agg(
        F.count("*"), F.count_if(F.col("uses") > 1)
    ).first()
    num_themes = min(round(math.sqrt(num_recurring)), max_themes)
    if num_themes < 2:
        return clause_counts.withColumn("theme", F.lit(0))
    vectorized = _vectorize_clauses(complaints).join(clause_counts, "clause")
    vectorized = checkpoint(
        repartition_deterministically(vectorized, num_clauses, "clause")
    )
    kmeans = KMeans(
        k=num_themes, distanceMeasure="cosine", weightCol="uses", predictionCol="theme"
    )
    models = [kmeans.setSeed(seed).fit(vectorized) for seed in range(_NUM_RESTARTS)]
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 6))
    return best_model.transform(vectorized).drop("features")


def _get_top_clauses(clustered_clauses: DataFrame) -> DataFrame:
    """Return each theme's most frequent clauses, in descending order of frequency."""
    order_by = [F.desc("uses"), "clause"]
    sorted_clauses = F.sort_array(
        F.collect_list(
            F.struct("place", restore_script_spacing("clause").alias("clause"))
        )
    )
    top_clauses = top_n_per_group(
        clustered_clauses, ["theme"], order_by, _MAX_TOP_CLAUSES, "place"
    )
    return top_clauses.groupBy("theme").agg(sorted_clauses["clause"].alias("wordings"))


def _calculate_churn_losses(
    churn_events: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Calculate refunds and active MRR per account and churn `day`."""
    daily_churn = (
        churn_events.dropna(subset=["account_id", "churn_date"])
        .groupBy("account_id", F.col("churn_date").alias("day"))
        .agg(*sum_columns("refund_amount_usd"))
    )
    measures = {"mrr_amount": F.col("mrr_amount")}
    changes = level_changes(
        subscriptions, ["account_id"], F.col("start_date"), F.col("end_date"), measures
    )
    return levels_on(daily_churn, changes, ["account_id"], list(measures))


def _get_top_reasons(themed_complaints: DataFrame) -> DataFrame:
    """Return each theme's most frequent reason code and its share of the theme's labeled events."""
    top_reason = F.max(F.struct("notices", "reason_code"))
    return (
        themed_complaints.where(F.isnotnull("reason_code"))
        .groupBy("theme", "reason_code")
        .agg(F.count_distinct("churn_event_id").alias("notices"))
        .groupBy("theme")
        .agg(
            top_reason["reason_code"].alias("top_reason"),
            safe_divide(top_reason["notices"], F.sum("notices")).alias(
                "top_reason_share"
            ),
        )
    )


def summarize_themes(
    churn_events: DataFrame,
    subscriptions: DataFrame,
    min_accounts: int,
    max_themes: int,
) -> DataFrame:
    """Summarize churn events and losses for themes raised by at least `min_accounts` accounts."""
    mentions = checkpoint(
        _extract_clause_mentions(churn_events).where(F.col("clause") != "")
    )
    complaints = checkpoint(_filter_recurring_complaints(_extract_complaints(mentions)))
    clustered_clauses = checkpoint(_cluster_clauses(complaints, max_themes))
    themed_complaints = lookup_join(
        complaints, clustered_clauses, ["clause"], "inner", "churn_event_id"
    )
    return (
        themed_complaints.groupBy("theme", "account_id", "day")
        .agg(F.count_distinct("churn_event_id").alias("notices"))
        .join(
            _calculate_churn_losses(churn_events, subscriptions),
            ["account_id", "day"],
            "left",
        )
        .groupBy("theme")
        .agg(
            *sum_columns("notices"),
            F.count_distinct("account_id").alias("accounts"),
            sum_money("mrr_amount").alias("lost_mrr_usd"),
            sum_money("refund_amount_usd").alias("refund_usd"),
        )
        .where(F.col("accounts") >= min_accounts)
        .join(_get_top_reasons(themed_complaints), "theme", "left")
        .join(_get_top_clauses(clustered_clauses), "theme")
        .withColumns(
            {"theme": F.col("wordings")[0], "wordings": F.array_join("wordings", "; ")}
        )
    )


def churn_feedback_themes(
    spark: SparkSession, data_dir: str, min_accounts: int = 2, max_themes: int = 50
) -> DataFrame:
    """Report recurring themes in churn feedback, with the revenue lost to each.

    Recurring complaints are clustered into at most `max_themes` themes, each listed with its most
    frequent clauses. `lost_mrr_usd` is the MRR of the theme's accounts on their churn dates; a
    churn event with multiple themes is counted in full under each.
    """
    tables = Tables(spark, data_dir)
    churn_events = tables.staged_once("churn_events")
    return summarize_themes(
        churn_events, tables.subscriptions, min_accounts, max_themes
    )
