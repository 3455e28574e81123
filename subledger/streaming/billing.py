"""Streaming aggregations of recurring revenue and warehouse cost."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.functions.dates import hour_start
from subledger.functions.measures import sum_money_columns, sum_columns
from subledger.plans.cost.credits import BILLING_COLUMNS, as_credits, credit_seconds
from subledger.plans.loading.subscription_changes import (
    to_initial_states,
    is_not_deleted,
    get_latest_states,
)
from subledger.session import persisted
from subledger.sources.tables import Tables
from subledger.streaming.runner import AVAILABLE_NOW, TriggerConfig, StreamJob


def _to_account_contributions(states: DataFrame) -> DataFrame:
    """Map subscription states to account contributions. Only open ones keep their `account_id`."""
    is_open = is_not_deleted() & F.col("end_date").isNull()
    return states.select(
        "subscription_id",
        "change_id",
        F.when(is_open, F.col("account_id")).alias("account_id"),
        F.col("seats").cast("bigint"),
        "mrr_amount",
    )


def _aggregate_by_account(amounts: DataFrame) -> DataFrame:
    totals = (
        amounts.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            *sum_columns("open_subscriptions", "seats"),
            *sum_money_columns("mrr_amount"),
        )
    )
    return totals.where("open_subscriptions != 0 OR seats != 0 OR mrr_amount != 0")


def _calculate_deltas(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """For each update newer than the stored row, add its contribution and retract the old one."""

    def build_delta(side: str, sign: int) -> Column:
        return F.struct(
            F.col(f"{side}.account_id"),
            F.lit(sign).alias("open_subscriptions"),
            *(
                (F.col(f"{side}.{name}") * sign).alias(name)
                for name in ("seats", "mrr_amount")
            ),
        )

    return (
        updates.alias("new")
        .join(existing.alias("old"), "subscription_id", "left")
        .where(
            F.isnull("old.change_id")
            | (F.col("new.change_id") > F.col("old.change_id"))
        )
        .select(F.inline(F.array(build_delta("new", 1), build_delta("old", -1))))
    )


def stream_account_mrr(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally maintain open subscriptions, seats and MRR per account.

    Bootstraps from the subscription export, then applies the change feed. Changes may be
    duplicated or out of order, and may move a subscription to another account.
    """
    job = StreamJob("stream_account_mrr", Tables(spark, data_dir), warehouse, trigger)
    change_feed = job.source("subscription_changes")
    contributions = job.keyed_table("holdings", "subscription_id")
    account_totals = job.table("totals", _aggregate_by_account)
    if not account_totals.exists():
        contributions.replace(
            _to_account_contributions(
                to_initial_states(job.tables.subscriptions, change_feed)
            )
        )
        account_totals.merge(
            contributions.read().withColumn("open_subscriptions", F.lit(1))
        )

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        with persisted(get_latest_states(changes)) as updates:
            # Commit totals first: until they include this batch, a replay needs the old contributions.
            account_totals.merge(
                _calculate_deltas(contributions.matching(updates), updates), batch_id
            )
            contributions.merge(updates, get_latest_states, batch_id)

    job.run(_to_account_contributions(change_feed), process_batch)
    return account_totals.read()


def _aggregate_by_hour(costs: DataFrame) -> DataFrame:
    return costs.groupBy("start_hour", "user_name").agg(*sum_columns("queries", "cost"))


def _calculate_hourly_cost(queries: DataFrame) -> DataFrame:
    derived_columns = {
        "start_hour": hour_start("start_time"),
        "queries": F.lit(1),
        "cost": credit_seconds(),
    }
    return _aggregate_by_hour(queries.withColumns(derived_columns))


def stream_credit_cost(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Aggregate credit usage per start hour and user from the query log, counting each query once.

    Each batch is deduplicated against the processed query IDs for its start dates.
    """
    job = StreamJob("stream_credit_cost", Tables(spark, data_dir), warehouse, trigger)
    hourly_totals = job.table("totals", _aggregate_by_hour)
    processed_ids = job.dated_table("counted", "start_date")
    dedup_key = ["query_id", "start_date"]

    def process_batch(queries: DataFrame, batch_id: int) -> None:
        with (
            persisted(queries.distinct()) as distinct_queries,
            persisted(processed_ids.unseen(distinct_queries, dedup_key)) as new_queries,
        ):
            # Commit totals first: until they include this batch, a replay must see it as unprocessed.
            hourly_totals.append(_calculate_hourly_cost(new_queries), batch_id)
            processed_ids.append(new_queries.select(dedup_key), batch_id)

    query_log = job.source("query_history").select(*BILLING_COLUMNS, "user_name")
    job.run(
        query_log.withColumn("start_date", F.col("start_time").cast("date")),
        process_batch,
    )
    return (
        hourly_totals.read()
        .withColumn("credits", as_credits(F.col("cost")))
        .drop("cost")
    )
