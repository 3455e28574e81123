"""Track failed charges and their recovery from the payment gateway's event stream."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subledger.functions.dates import hour_start
from subledger.functions.measures import flag, sum_columns
from subledger.session import persisted, get_shuffle_partitions
from subledger.sources.tables import Tables
from subledger.streaming.runner import AVAILABLE_NOW, TriggerConfig, StreamJob


def _merge_attempt_runs(runs: DataFrame, *partition_cols: str) -> DataFrame:
    """Merge each invoice's consecutive attempt runs, starting a new run after each recovery."""
    attempt_window = Window.partitionBy("invoice_id", *partition_cols).orderBy("begins")
    prior_recoveries = F.count("recovery").over(
        attempt_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn("number", prior_recoveries)
        .groupBy("invoice_id", *partition_cols, "number")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("begins", "first_failure", "recovery")
            ),
            *sum_columns("failures"),
            F.max("last_failed_at").alias("last_failed_at"),
        )
    )


def failure_cases(charges: DataFrame) -> DataFrame:
    """Return one case per run of consecutive failed `charges` on an invoice, with any recovery.

    Runs are first computed per hour. Only those at an hour boundary are merged in the
    invoice-level window, so an invoice stuck in a retry loop does not skew a task.
    """
    is_failed = F.col("status") == "failed"
    details = F.struct("attempted_at", "payment_id", "method", "failure_code", "amount")
    # AQE would coalesce partitions by shuffle size, which is only a fraction of the data to sort.
    by_hour = charges.withColumn("hour", hour_start("attempted_at")).repartition(
        get_shuffle_partitions(charges.sparkSession), "invoice_id", "hour"
    )
    single_attempt_runs = by_hour.distinct().select(
        "invoice_id",
        "hour",
        F.struct("attempted_at", "payment_id").alias("begins"),
        F.when(is_failed, details).alias("first_failure"),
        F.when(~is_failed, F.struct("attempted_at", "amount")).alias("recovery"),
        flag(is_failed).alias("failures"),
        F.when(is_failed, F.col("attempted_at")).alias("last_failed_at"),
    )
    is_boundary_run = (F.col("number") == 0) | F.isnull("recovery")
    # Interior runs keep their hour. Each ends with a recovery, so they are never merged.
    hourly_runs = _merge_attempt_runs(single_attempt_runs, "hour").withColumn(
        "hour", F.when(~is_boundary_run, F.col("hour"))
    )
    return (
        _merge_attempt_runs(hourly_runs, "hour")
        .where(F.col("failures") > 0)
        .select(
            F.col("first_failure.payment_id").alias("case_id"),
            "invoice_id",
            F.col("first_failure.attempted_at").alias("failed_at"),
            "first_failure.method",
            "first_failure.failure_code",
            F.col("first_failure.amount").alias("at_risk_usd"),
            "failures",
            "last_failed_at",
            F.col("recovery.attempted_at").alias("recovered_at"),
            F.col("recovery.amount").alias("recovered_usd"),
        )
    )


def stream_failed_payments(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain one case per run of failed charges on an invoice, with its recovery, if any.

    A late event may extend, split or close a case, so the cases of each invoice in a batch are
    recomputed from its stored charges. Refunds and pending attempts are ignored, and an invoice's
    charges are sorted only once at least one has failed.
    """
    job = StreamJob(
        "stream_failed_payments", Tables(spark, data_dir), warehouse, trigger
    )
    charges, cases = (
        job.keyed_table(name, "invoice_id") for name in ("charges", "cases")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with persisted(batch_df.distinct()) as batch_df:
            charges.append(batch_df, batch_id)
            failures = charges.matching(batch_df).where(F.col("status") == "failed")
            with persisted(
                failures.select("invoice_id").distinct()
            ) as failed_invoice_ids:
                cases.replace_keys(
                    batch_df,
                    failure_cases(charges.matching(failed_invoice_ids)),
                    batch_id,
                )

    is_charge = F.isnotnull("invoice_id") & (F.col("amount") > 0)
    has_final_status = F.col("status").isin("failed", "succeeded")
    job.run(
        job.raw_source("payments").where(is_charge & has_final_status), process_batch
    )
    return cases.read()
