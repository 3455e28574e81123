"""Plan transitions and renewal chains across each account's subscriptions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.functions.measures import to_money, sum_money, null_to_zero
from subledger.functions.terms import is_trial
from subledger.operators.ordered import Lag, assign_ranges, with_ordered_columns
from subledger.operators.rows import union_by_name
from subledger.operators.skew import salted_join
from subledger.operators.timelines import cumulative_window
from subledger.sources.tables import Tables


def count_plan_transitions(subscriptions: DataFrame) -> DataFrame:
    """Count tier transitions between an account's subscriptions, ordered by start date and id."""
    order_by = ["start_date", "subscription_id"]
    plans = subscriptions.dropna(subset=["account_id", "start_date"]).select(
        "account_id",
        *order_by,
        "upgrade_flag",
        "downgrade_flag",
        F.struct("plan_tier", to_money("mrr_amount").alias("price")).alias("plan"),
    )
    ranges = assign_ranges(plans, "account_id", *order_by)
    return (
        with_ordered_columns(
            ranges, ["account_id"], order_by, earlier=Lag(F.col("plan"))
        )
        .where(F.col("earlier").isNotNull())
        .groupBy(
            F.col("earlier.plan_tier").alias("from_tier"),
            F.col("plan.plan_tier").alias("to_tier"),
        )
        .agg(
            F.count("*").alias("moves"),
            F.count_if("upgrade_flag").alias("flagged_upgrades"),
            F.count_if("downgrade_flag").alias("flagged_downgrades"),
            sum_money(F.col("plan.price") - F.col("earlier.price")).alias("mrr_change"),
        )
    )


def plan_change_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tier transitions and MRR changes between consecutive non-trial subscriptions.

    Each account's subscriptions are ordered by start date. A renewal in the same tier also counts
    as a transition.
    """
    return count_plan_transitions(
        Tables(spark, data_dir).subscriptions.where(~is_trial())
    )


def trace_renewals(subscriptions: DataFrame, max_gap_days: int = 31) -> DataFrame:
    """Return each subscription's predecessor, renewal chain root and depth in the chain.

    The predecessor is the account's latest subscription to end 1 to `max_gap_days` days before the
    start, with ties broken by smallest id. It depends only on the account and start date, and each
    end date has only one candidate. An account's chains therefore fit in arrays with one element
    per date, regardless of subscription count, and their roots are resolved within a single row.
    """
    valid_subscriptions = subscriptions.dropna(subset=["account_id", "start_date"])
    chains = _link_by_date(valid_subscriptions, max_gap_days).withColumn(
        "roots", _resolve_chain_roots(F.col("terms"))
    )

    predecessor = F.get("terms", F.col("link"))
    root_pointer = F.get("roots", F.col("link"))
    renewal_lookup = chains.select(
        "account_id", "terms", "roots", F.inline("starts")
    ).select(
        "account_id",
        "start_date",
        predecessor["subscription_id"].alias("previous_id"),
        F.get("terms", root_pointer["place"]).alias("root"),
        (root_pointer["links"] + 1).alias("renewals"),
    )
    all_subscriptions = subscriptions.select(
        "subscription_id", "account_id", "start_date"
    )
    join_keys = ["account_id", "start_date"]
    return salted_join(
        all_subscriptions, renewal_lookup, join_keys, "left", "subscription_id"
    ).select(
        "subscription_id",
        "previous_id",
        F.coalesce("root.subscription_id", "subscription_id").alias("root_id"),
        null_to_zero("renewals").alias("renewals"),
        F.coalesce("root.start_date", "start_date").alias("chain_start"),
    )


def _link_by_date(subscriptions: DataFrame, max_gap_days: int) -> DataFrame:
    """Collect each account's candidate predecessors (`terms`) and renewal start dates (`starts`).

    `terms` is sorted by end date. Each element's `link` is the index of its predecessor in `terms`.
    """
    start = F.col("start_date")
    end = F.col("end_date")
    candidates = (
        subscriptions.where(start <= end)
        .groupBy("account_id", "end_date")
        .agg(F.min(F.struct("subscription_id", "start_date")).alias("first"))
        .select("account_id", "end_date", "first.*")
    )
    # Emit two events per candidate: a start to look up its predecessor, and an end that later
    # starts can match.
    events = F.array(
        F.struct(start.alias("day"), F.lit(False).alias("is_end")),
        F.struct(end.alias("day"), F.lit(True).alias("is_end")),
    )
    start_dates = subscriptions.select("account_id", "start_date").distinct()
    timeline = union_by_name([candidates, start_dates]).select("*", F.inline(events))

    is_end = F.col("is_end")
    window = cumulative_window(["account_id"], "day", "is_end")
    gap_days = F.datediff("day", F.max(F.when(is_end, end)).over(window))
    predecessor_index = F.when(
        gap_days <= max_gap_days, F.count_if(is_end).over(window).cast("int") - 1
    )
    term = F.struct("end_date", "subscription_id", "start_date", "link")
    is_renewal_start = end.isNull() & F.col("link").isNotNull()
    return (
        timeline.where(F.col("day").isNotNull())
        .withColumn("link", predecessor_index)
        .where(~is_end)
        .groupBy("account_id")
        .agg(
            F.sort_array(F.collect_list(F.when(end.isNotNull(), term))).alias("terms"),
            F.collect_list(
                F.when(is_renewal_start, F.struct("start_date", "link"))
            ).alias("starts"),
        )
    )


def _resolve_chain_roots(terms: Column) -> Column:
    """Return the root index (`place`) and chain depth (`links`) for each element of `terms`.

    Uses pointer jumping: each iteration follows the target's pointer, doubling the distance covered.
    """

    def init_pointer(term: Column, index: Column) -> Column:
        distance = term["link"].isNotNull().cast("int")
        return F.struct(
            F.coalesce(term["link"], index).alias("place"), distance.alias("links")
        )

    def advance_pointers(pointers: Column, _: Column) -> Column:
        def follow_pointer(pointer: Column) -> Column:
            target = F.get(pointers, pointer["place"])
            distance = pointer["links"] + target["links"]
            return F.struct(target["place"].alias("place"), distance.alias("links"))

        return F.transform(pointers, follow_pointer)

    iterations = F.sequence(F.lit(1), F.length(F.bin(F.size(terms))))
    return F.aggregate(iterations, F.transform(terms, init_pointer), advance_pointers)


def renewal_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each subscription back to the root of its renewal chain.

    A subscription renews the account's latest subscription to end 1 to 31 days before its start.
    Chains may branch and may be of any length.
    """
    return trace_renewals(Tables(spark, data_dir).subscriptions)
