"""Daily usage audit that detects usage before a subscription's start, after churn or after expiry.

A subscription is audited on every day in the calendar from the month before its start onward. The
audit is computed per subscription and month using day bitmasks, which are only expanded for outputs
that need daily rows. Every audited day belongs to exactly one phase:

- `served_days`: within the term, before the account's first churn on an audited day;
- `after_churn_days`: within the term, on or after that churn date;
- `after_expiry_days`: outside the term, on or after the end date;
- `before_start_days`: all remaining days.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subledger.functions import day_sets
from subledger.functions.dates import month_date, month_number
from subledger.functions.measures import flag, null_to_zero
from subledger.operators.checks import WEIGHT
from subledger.operators.rows import FIRST_COPY, repeat_rows, split_copies
from subledger.operators.skew import salted_join, scan_position
from subledger.operators.spines import (
    expand_days,
    expand_months,
    expand_spans,
    collect_month_map,
    repartition_for_expansion,
)
from subledger.session import get_shuffle_partitions
from subledger.settings import AUDIT_START, FALLBACK_STATUS, OPEN_END_DATE
from subledger.sources.calendar import Calendar
from subledger.sources.tables import Tables

# Usage audit statuses. Each out-of-service phase maps to a (used, unused) pair.
IN_SERVICE_STATUS = "Correct"
OUT_OF_SERVICE_STATUSES = {
    "before_start_days": (
        "Incorrect Used Before Start",
        "Correct Not Used Before Start",
    ),
    "after_churn_days": ("Incorrect Used After Churn", "Correct Not Used After Churn"),
    "after_expiry_days": (
        "Incorrect Used After Expiration",
        "Correct Not Used After Expiration",
    ),
}
USAGE_STATUSES = (
    IN_SERVICE_STATUS,
    *(label for pair in OUT_OF_SERVICE_STATUSES.values() for label in pair),
)

# Supported sort orders for the stored mart. Both use the day as the final sort key.
BY_SUBSCRIPTION = ("subscription_id", "cal_month")
BY_MONTH = ("cal_month", "subscription_id")

# Maximum number of subscription months packed into one row for sorting. Longer spans shuffle less
# data, but with `BY_MONTH` each task writes one file per month in its span.
_SPAN_MONTHS = 6


def aggregate_used_days_by_month(
    usage: DataFrame, date_col: str = "usage_date"
) -> DataFrame:
    """Build the `used_days` bitmask per subscription and `month`. Any row counts as usage."""
    grouped = usage.groupBy("subscription_id", month_number(date_col).alias("month"))
    return grouped.agg(F.bit_or(day_sets.from_date(date_col)).alias("used_days"))


@dataclass(frozen=True)
class UsageAudit:
    """The audit calendar and the `terms` (one row per subscription) used to validate usage."""

    calendar: Calendar
    terms: DataFrame

    @classmethod
    def of(cls, tables: Tables, audit_start: date = AUDIT_START) -> "UsageAudit":
        """Create an audit from `audit_start` onward for subscriptions that have a start date."""
        calendar = tables.calendar.between(audit_start)
        subscriptions = tables.subscriptions.dropna(subset=["start_date"]).select(
            "subscription_id",
            "account_id",
            F.col("plan_tier").alias("subscription_tier"),
            "start_date",
            F.coalesce("end_date", F.lit(OPEN_END_DATE)).alias("end_date"),
            "mrr_amount",
            (month_number("start_date") - 1).alias("lead_in_month"),
        )
        churn = _aggregate_churn_by_account(tables.churn_events, calendar)
        lead_in_start = month_date("lead_in_month")
        terms = salted_join(
            subscriptions, churn, ["account_id"], "left", "subscription_id"
        )
        churned_on = F.array_min(
            F.filter("churn_dates", lambda day: day >= lead_in_start)
        )
        return cls(
            calendar, terms.withColumn("churned_on", churned_on).drop("churn_dates")
        )

    def all_months(
        self, usage_months: DataFrame, sort_keys: tuple[str, str] | None = None
    ) -> DataFrame:
        """Return every audited subscription month with phases and `used_days` from `usage_months`.

        If `sort_keys` is given, returns sorted parts for `build_daily_mart_rows` to expand. Only
        multi-month spans are shuffled and sorted, and phases are computed afterward.
        """
        usage = collect_month_map(usage_months, "subscription_id", "used_days", "usage")
        terms = repartition_for_expansion(self.terms, "subscription_id").join(
            usage, "subscription_id", "left"
        )
        if sort_keys is None:
            months = expand_months(terms, self.calendar, F.col("lead_in_month"))
        else:
            months = self._ordered_months(terms, sort_keys)
        used_days = null_to_zero(F.try_element_at("usage", F.col("month")))
        return self._with_phases(
            months.withColumn("used_days", used_days).drop("usage")
        )

    def classify(self, df: DataFrame) -> DataFrame:
        """Add subscription terms and phases to rows that have `subscription_id` and `month`.

        Rows for unaudited subscriptions are dropped, and unaudited months get empty phase bitmasks.
        Aggregate usage first to avoid skew on `subscription_id`.
        """
        return self._with_phases(df.join(self.terms, "subscription_id"))

    def classify_each(self, usage: DataFrame) -> DataFrame:
        """Like `classify`, for raw usage rows read from files. Each gets a one-day `used_days`."""
        joined = salted_join(
            usage, self.terms, ["subscription_id"], "inner", scan_position()
        )
        date_cols = {
            "month": month_number("usage_date"),
            "used_days": day_sets.from_date("usage_date"),
        }
        return self._with_phases(joined.withColumns(date_cols))

    def _ordered_months(
        self, terms: DataFrame, sort_keys: tuple[str, str]
    ) -> DataFrame:
        """Sort multi-month spans, then expand them into monthly rows.

        Each span is one part, unless it contains a day with multiple churn notices, in which case
        each month is split into parts separately. Until expansion, a part's `cal_month` is the
        first month of its span.
        """
        span_start = F.greatest("span_start", "lead_in_month")
        span_end = F.col("span_end")
        month = F.col("month")
        last_month = F.col("last_month")
        is_split = F.col("is_cut")
        has_repeats = F.exists(
            F.map_keys("repeats"), lambda key: key.between(span_start, span_end)
        )
        start_months = F.when(is_split, F.sequence(span_start, span_end)).otherwise(
            F.array(span_start)
        )
        spans = (
            expand_spans(terms, self.calendar, F.col("lead_in_month"), _SPAN_MONTHS)
            .withColumn("is_cut", has_repeats)
            .withColumn("month", F.explode(start_months))
            .withColumn("last_month", F.when(is_split, month).otherwise(span_end))
            .withColumns(
                {
                    "usage": F.map_filter(
                        "usage", lambda key, _: key.between(month, last_month)
                    ),
                    "cal_month": month_date("span_start"),
                    "listed_days": F.lit(day_sets.ALL_DAYS).cast("bigint"),
                }
            )
            .drop("span_start", "span_end", "is_cut")
        )
        max_span_months = min(_SPAN_MONTHS, len(self.calendar.days_by_month)) or 1
        parts = _build_sorted_mart_parts(
            spans, sort_keys, max_span_months * day_sets.MAX_DAYS
        )
        return expand_months(parts, self.calendar, month, last_month).drop("last_month")

    def _with_phases(self, df: DataFrame) -> DataFrame:
        month = F.col("month")
        audited_days = F.when(
            month >= F.col("lead_in_month"), self.calendar.days_of(month)
        ).otherwise(0)
        listed_days = F.col("listed_days")
        in_term = F.col("_in_term")
        not_churned = F.col("_not_churned")
        not_ended = F.col("_not_ended")
        return (
            df.withColumns(
                {"cal_month": month_date(month), "listed_days": audited_days}
            )
            .withColumns(
                {
                    "_in_term": day_sets.between("cal_month", "start_date", "end_date"),
                    "_not_churned": day_sets.before("cal_month", "churned_on"),
                    "_not_ended": day_sets.before("cal_month", "end_date"),
                }
            )
            .withColumns(
                {
                    "churned_days": day_sets.difference(listed_days, not_churned),
                    "served_days": day_sets.intersection(
                        listed_days, in_term, not_churned
                    ),
                    "after_churn_days": day_sets.difference(
                        day_sets.intersection(listed_days, in_term), not_churned
                    ),
                    "after_expiry_days": day_sets.difference(
                        listed_days, in_term, not_ended
                    ),
                    "before_start_days": day_sets.difference(
                        day_sets.intersection(listed_days, not_ended), in_term
                    ),
                }
            )
            .drop("_in_term", "_not_churned", "_not_ended")
        )


def build_audited_months(tables: Tables, audit_start: date = AUDIT_START) -> DataFrame:
    """Build every audited subscription month using all usage in `tables`."""
    return UsageAudit.of(tables, audit_start).all_months(tables.usage_months)


def count_churn_notices_by_day(
    churn_events: DataFrame, calendar: Calendar
) -> DataFrame:
    """Count churn `notices` per account and churn date, for dates in `calendar`."""
    return (
        churn_events.where(calendar.lists_day("churn_date"))
        .groupBy("account_id", "churn_date")
        .agg(F.count("*").alias("notices"))
    )


def _aggregate_churn_by_account(
    churn_events: DataFrame, calendar: Calendar
) -> DataFrame:
    """Collect each account's first churn date per month and its `repeats` map.

    `repeats` maps month -> day bitmask -> notice count, for days with multiple churn notices.
    """
    day_entry = F.when(
        F.col("notices") > 1, F.struct(day_sets.from_date("churn_date"), "notices")
    )
    month_entry = F.when(F.size("repeats") > 0, F.struct("month", "repeats"))
    return (
        count_churn_notices_by_day(churn_events, calendar)
        .repartition("account_id")
        .groupBy("account_id", month_number("churn_date").alias("month"))
        .agg(
            F.min("churn_date").alias("churn_date"),
            F.map_from_entries(F.collect_list(day_entry)).alias("repeats"),
        )
        .groupBy("account_id")
        .agg(
            F.collect_list("churn_date").alias("churn_dates"),
            F.map_from_entries(F.collect_list(month_entry)).alias("repeats"),
        )
    )


def leak_days() -> Column:
    """Return the bitmask of audited days on which a subscription was used while out of service."""
    audited_used_days = day_sets.intersection(F.col("used_days"), F.col("listed_days"))
    return day_sets.difference(audited_used_days, F.col("served_days"))


def usage_status(day_mask: Column, is_used: Column) -> Column:
    """Return the usage status of the single day in `day_mask`, or null if it is not audited."""
    status = F.when(
        day_sets.overlaps(day_mask, F.col("served_days")), IN_SERVICE_STATUS
    )
    for phase, (used_status, unused_status) in OUT_OF_SERVICE_STATUSES.items():
        in_phase = day_sets.overlaps(day_mask, F.col(phase))
        status = status.when(
            in_phase, F.when(is_used, used_status).otherwise(unused_status)
        )
    return status.when(
        day_sets.overlaps(day_mask, F.col("listed_days")), FALLBACK_STATUS
    )


def _days_by_status() -> dict[str, Column]:
    """Map each usage status to the bitmask of matching days in a subscription month."""
    status_masks = {IN_SERVICE_STATUS: F.col("served_days")}
    for phase, (used_status, unused_status) in OUT_OF_SERVICE_STATUSES.items():
        status_masks[used_status] = day_sets.intersection(
            F.col(phase), F.col("used_days")
        )
        status_masks[unused_status] = day_sets.difference(
            F.col(phase), F.col("used_days")
        )
    phases = map(F.col, ["served_days", *OUT_OF_SERVICE_STATUSES])
    return status_masks | {
        FALLBACK_STATUS: day_sets.difference(F.col("listed_days"), *phases)
    }


def split_by_status(months: DataFrame) -> DataFrame:
    """Unpivot each subscription month to one row per `usage_status` present, with its `days`."""
    stack_args = [
        arg
        for status, days in _days_by_status().items()
        for arg in (F.lit(status), days)
    ]
    # Unlike `unpivot`, a generator preserves the output partitioning by subscription.
    statuses = F.stack(F.lit(len(stack_args) // 2), *stack_args).alias(
        "usage_status", "days"
    )
    return months.select("*", statuses).where(F.col("days") != 0)


def _split_into_mart_parts(months: DataFrame) -> DataFrame:
    """Split months into mart parts, each with a `days` bitmask and a repeat count (`copies`).

    A month containing a day with multiple churn notices is split into one part per day. Any other
    month is a single part.
    """
    days = F.col("days")
    listed_days = F.col("listed_days")
    part_masks = F.when(F.isnull("repeats"), F.array(listed_days)).otherwise(
        day_sets.single_days()
    )
    return (
        months.withColumn("repeats", F.try_element_at("repeats", F.col("month")))
        .withColumn("days", F.explode(part_masks))
        .where(day_sets.overlaps(days, listed_days))
        .withColumn("copies", F.coalesce(F.try_element_at("repeats", days), F.lit(1)))
        .drop("repeats")
    )


def _build_sorted_mart_parts(
    df: DataFrame, sort_keys: tuple[str, str], max_days: int
) -> DataFrame:
    """Split rows covering up to `max_days` days each into mart parts, sorted by `sort_keys`."""
    # Each part expands to at most `max_days` rows, which keeps the range partitions balanced.
    parts = split_copies(_split_into_mart_parts(df), "copies", max_days)
    # Pin the partition count because the row count grows 30x or more after the shuffle.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    sort_cols = [*sort_keys, "month", "days", FIRST_COPY]
    return parts.repartitionByRange(num_partitions, *sort_cols).sortWithinPartitions(
        *sort_cols
    )


def count_mart_statuses(months: DataFrame) -> DataFrame:
    """Compute the daily mart's `row_count` per `usage_status` without expanding to daily rows."""
    count_exprs = [
        F.sum(
            day_sets.size(day_sets.intersection(days, F.col("days"))) * F.col("copies")
        ).alias(status)
        for status, days in _days_by_status().items()
    ]
    return (
        _split_into_mart_parts(months)
        .agg(*count_exprs)
        .unpivot([], [*USAGE_STATUSES, FALLBACK_STATUS], "usage_status", "row_count")
        .where(F.col("row_count") > 0)
    )


def build_weighted_mart_rows(months: DataFrame, daily_from: date) -> DataFrame:
    """Build weighted daily mart keys and statuses for data tests, without a full expansion.

    Rows are at daily grain from the month of `daily_from` onward. In earlier months, days with the
    same status collapse into one row dated on the earliest of them. Duplicates of a day increase
    its weight instead of adding rows.
    """
    days, row_mask = F.col("days"), F.col("piece")
    is_recent = F.col("cal_month") >= F.lit(daily_from.replace(day=1))
    row_masks = F.when(is_recent, day_sets.single_days()).otherwise(F.array(days))
    return (
        split_by_status(
            _split_into_mart_parts(months).withColumnRenamed("days", "part")
        )
        .withColumn("days", day_sets.intersection(days, F.col("part")))
        .withColumn("piece", F.explode(row_masks))
        .where(day_sets.overlaps(row_mask, days))
        .select(
            "subscription_id",
            "account_id",
            day_sets.earliest("cal_month", row_mask).alias("cl_date"),
            "usage_status",
            (day_sets.size(row_mask) * F.col("copies")).alias(WEIGHT),
        )
    )


def build_daily_mart_rows(months: DataFrame, sort_keys: tuple[str, str]) -> DataFrame:
    """Expand audited months to daily rows. Days with churn notices get one row per notice.

    The output includes `cal_month` and is sorted by subscription and day: globally with
    `BY_SUBSCRIPTION`, or within each month with `BY_MONTH`. The monthly rows are shuffled and
    sorted first, unless `all_months` was given the same `sort_keys`; expansion preserves the order.
    """
    is_sorted = FIRST_COPY in months.columns
    parts = (
        months
        if is_sorted
        else _build_sorted_mart_parts(months, sort_keys, day_sets.MAX_DAYS)
    )

    day_mask = F.col("day")
    days = day_sets.intersection(F.col("days"), F.col("listed_days"))
    is_used = day_sets.overlaps(day_mask, F.col("used_days"))
    # Only single-day parts have multiple copies, so repeating whole parts preserves the date order.
    return expand_days(repeat_rows(parts, "copies"), "cal_month", days).select(
        "subscription_id",
        "account_id",
        "cl_date",
        "subscription_tier",
        "start_date",
        "end_date",
        flag(is_used).alias("is_used"),
        flag(day_sets.overlaps(day_mask, F.col("churned_days"))).alias("is_churned"),
        flag(F.col("cl_date") == F.col("start_date")).alias("is_started"),
        usage_status(day_mask, is_used).alias("usage_status"),
        "cal_month",
    )
