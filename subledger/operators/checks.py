"""Declarative data tests, run together with one scan per model and a single shared shuffle.

Every test reduces to counting rows by a key. Each model emits the key of every row that a test
selects, the keys of all tests are counted in one aggregation, and each test's rule converts the
counts into violations. Rows that no test selects are filtered out at the scan.

Only `daily_grain` needs its own scan and shuffle, which return just the duplicate keys.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subledger.functions.dates import month_start
from subledger.functions.day_sets import MAX_DAYS
from subledger.functions.measures import flag, null_to_zero, total
from subledger.operators.rows import from_values, union_by_name

# Optional column holding the number of source rows that each row of a model represents.
WEIGHT = "_weight"


@dataclass(frozen=True)
class Selection:
    """The rows of `model` that satisfy `where`, to be counted by the columns in `key`.

    With `repeated_days`, the last key column must be a date, and only duplicate keys are kept.
    """

    model: str
    key: Sequence[str]
    where: Column
    repeated_days: bool = False


@dataclass(frozen=True)
class Check:
    """A data test. `violations` maps a key's counts in `rows` and `parents` to a violation count."""

    test: str
    column_name: str
    rows: Selection
    violations: Callable[[Column, Column], Column]
    parents: Selection | None = None

    @property
    def model(self) -> str:
        return self.rows.model

    def where(self, condition: Column) -> "Check":
        """Return a copy of this check restricted to the rows that satisfy `condition`."""
        return replace(self, rows=replace(self.rows, where=self.rows.where & condition))


def not_null(model: str, column: str) -> Check:
    """Build a check that counts the rows in which `column` is null."""
    nulls = Selection(model, [column], F.col(column).isNull())
    return Check("not_null", column, nulls, lambda row_count, parent_count: row_count)


def unique(model: str, column: str) -> Check:
    """Build a check that counts the non-null values of `column` that occur more than once."""
    values = Selection(model, [column], F.col(column).isNotNull())
    return Check(
        "unique", column, values, lambda row_count, parent_count: flag(row_count > 1)
    )


def grain(model: str, *columns: str) -> Check:
    """Build a check that counts duplicated combinations of `columns`. Nulls compare as equal."""
    combinations = Selection(model, columns, F.lit(True))
    return Check(
        "grain", "*", combinations, lambda row_count, parent_count: flag(row_count > 1)
    )


def daily_grain(model: str, *columns: str, day: str) -> Check:
    """Build a `grain` check on `columns` and the date `day`, for models with rows on most days."""
    check = grain(model, *columns, day)
    return replace(check, rows=replace(check.rows, repeated_days=True))


def accepted_values(model: str, column: str, accepted: Sequence[str]) -> Check:
    """Build a check that counts the distinct values of `column` not in `accepted`. Nulls pass."""
    invalid = Selection(model, [column], ~F.col(column).isin(*accepted))
    return Check(
        "accepted_values", column, invalid, lambda row_count, parent_count: F.lit(1)
    )


def relationship(model: str, column: str, parent: str, parent_column: str) -> Check:
    """Build a foreign key check that counts the rows whose non-null `column` has no parent row."""
    children = Selection(model, [column], F.col(column).isNotNull())
    parents = Selection(parent, [parent_column], F.col(parent_column).isNotNull())
    return Check(
        "relationships",
        column,
        children,
        lambda row_count, parent_count: row_count * flag(parent_count == 0),
        parents,
    )


def run_checks(models: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Run `checks` and return one row per check with its violation count and whether it passed."""
    selections = [
        (check_id, False, check.rows) for check_id, check in enumerate(checks)
    ]
    selections += [
        (i, True, check.parents) for i, check in enumerate(checks) if check.parents
    ]
    shared_selections = [entry for entry in selections if not entry[2].repeated_days]
    scans = [
        (
            models[model],
            [entry for entry in shared_selections if entry[2].model == model],
        )
        for model in dict.fromkeys(
            selection.model for _, _, selection in shared_selections
        )
    ]
    for check_id, is_parent, selection in selections:
        if selection.repeated_days:
            duplicates = _find_duplicate_days(
                models[selection.model].where(selection.where), selection.key
            )
            scans.append(
                (
                    duplicates,
                    [(check_id, is_parent, replace(selection, where=F.lit(True)))],
                )
            )
    keys = union_by_name(_selected_keys(*scan) for scan in scans)
    is_parent = F.col("is_parent")
    weight = F.col(WEIGHT)
    key_counts = keys.groupBy(keys.drop("is_parent", WEIGHT).columns).agg(
        total(F.when(~is_parent, weight)).alias("rows"),
        total(F.when(is_parent, weight)).alias("parents"),
    )
    check_id, row_count, parent_count = F.col("number"), F.col("rows"), F.col("parents")
    violation_exprs = [
        F.when(check_id == i, c.violations(row_count, parent_count))
        for i, c in enumerate(checks)
    ]
    violation_counts = key_counts.groupBy("number").agg(
        F.sum(F.coalesce(*violation_exprs)).alias("violations")
    )

    check_metadata = from_values(
        keys.sparkSession,
        [
            (i, check.model, check.test, check.column_name)
            for i, check in enumerate(checks)
        ],
        "number int, model string, test string, column_name string",
    )
    return (
        check_metadata.join(violation_counts, "number", "left")
        .select(
            "model",
            "test",
            "column_name",
            null_to_zero("violations").alias("violations"),
        )
        .withColumn("passed", F.col("violations") == 0)
    )


def _weight(df: DataFrame) -> Column:
    return F.col(WEIGHT) if WEIGHT in df.columns else F.lit(1).alias(WEIGHT)


def _find_duplicate_days(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each duplicate `key` with its count as the weight. The last key column is a date.

    Daily counts are pivoted into one row per month, so a task holds and shuffles one key per month
    instead of one per day. A null date is treated as the first day of a null month.
    """
    *entity_keys, day = key
    offset, weight = F.col("_offset"), F.col(WEIGHT)
    daily_counts = [
        F.sum(F.when(offset == i, weight).otherwise(0)) for i in range(MAX_DAYS)
    ]
    return (
        df.select(
            *key, null_to_zero(F.dayofmonth(day) - 1).alias("_offset"), _weight(df)
        )
        .groupBy(*entity_keys, month_start(day).alias("_month"))
        .agg(F.array(*daily_counts).alias("_counts"))
        .select(
            *entity_keys, "_month", F.posexplode("_counts").alias("_offset", WEIGHT)
        )
        .where(weight > 1)
        .select(*entity_keys, F.date_add("_month", offset).alias(day), weight)
    )


def _selected_keys(
    df: DataFrame, selections: list[tuple[int, bool, Selection]]
) -> DataFrame:
    """Emit the check number, parent flag and key for each row of `df` and selection it matches.

    Key columns are named by type and position, such as `date_2`, so that the keys of all tests fit
    into a few shared columns without a cast.
    """
    key_maps = [
        {
            f"{df.schema[name].dataType.typeName()}_{i}": name
            for i, name in enumerate(s.key)
        }
        for _, _, s in selections
    ]
    aliases = sorted(set().union(*key_maps))
    entries = [
        F.struct(
            selection.where.alias("selected"),
            F.lit(check_id).alias("number"),
            F.lit(is_parent).alias("is_parent"),
            *(
                (F.col(key_map[alias]) if alias in key_map else F.lit(None)).alias(
                    alias
                )
                for alias in aliases
            ),
        )
        for (check_id, is_parent, selection), key_map in zip(selections, key_maps)
    ]
    matches_any = reduce(
        operator.or_, (selection.where for _, _, selection in selections)
    )
    exploded = df.where(matches_any).select(F.inline(F.array(*entries)), _weight(df))
    return exploded.where("selected").drop("selected")
