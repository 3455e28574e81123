"""Hot key detection and skew-aware joins that avoid straggler tasks."""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subledger.functions.measures import total, sum_columns
from subledger.session import checkpoint, get_shuffle_partitions

# Session config key for the maximum size of a broadcast lookup, in bytes. Set to -1 to disable.
BROADCAST_LIMIT_KEY = "spark.subledger.maxBroadcastBytes"
_DEFAULT_BROADCAST_LIMIT = 32 << 20

# A hot key's salt buckets are hashed to tasks. Using many small buckets evens out collisions.
_SALTS_PER_TASK = 32

# A large scan produces too many sketches for one task to merge, so this many groups share the work.
_MERGE_GROUPS = 128

# The maximum number of keys that Spark's frequent-items sketch can track.
_SKETCH_LIMIT = 1_000_000


def heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Find the values of `key` estimated to account for at least `min_share` of its non-null rows.

    Returns up to about `1 / min_share` rows of `key`, `estimated_rows` and the exact `total_rows`.
    A single pass builds a frequent-items sketch in each task, and only the sketches are shuffled.
    Each merge group reports all keys with at least `min_share / 10` of its own rows, and these
    counts are summed. The estimation error is less than `min_share / 5` of the total.
    """
    max_keys = math.ceil(1 / min_share)
    k, max_tracked = (
        F.lit(min(factor * max_keys, _SKETCH_LIMIT)) for factor in (10, 32)
    )
    top_k = F.call_function("approx_top_k", F.col(key), k, max_tracked)
    return (
        df.where(F.isnotnull(key))
        .select(key, (F.spark_partition_id() % _MERGE_GROUPS).alias("_group"))
        .groupBy("_group")
        .agg(top_k.alias("frequent"), F.count("*").alias("total_rows"))
        .agg(
            F.flatten(F.collect_list("frequent")).alias("frequent"),
            *sum_columns("total_rows"),
        )
        .select(F.inline("frequent").alias(key, "estimated_rows"), "total_rows")
        .groupBy(key)
        .agg(*sum_columns("estimated_rows"), F.max("total_rows").alias("total_rows"))
        .where(F.col("estimated_rows") >= F.col("total_rows") * min_share)
    )


def salted_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str, salt_by: Column | str
) -> DataFrame:
    """Join `df`, which may be skewed on the join key, to a `lookup` with few rows per key.

    A first pass finds the hot keys that would fill more than half a task. Their rows, and rows with
    a null in the join key, are salted by the hash of `salt_by`, and only the lookup rows of hot
    keys are replicated. Adaptive execution cannot handle this skew when the lookup is itself an
    aggregate on the join key. Spark may still broadcast the lookup if it is small enough.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the copies of the lookup rows")
    if df.select(*on).dtypes != lookup.select(*on).dtypes:
        raise TypeError(
            f"{', '.join(on)} must have the same type on both sides to hash alike"
        )
    key_not_null = reduce(operator.and_, map(F.isnotnull, on))
    num_salts = _salts_needed(df.where(key_not_null), F.xxhash64(*on))
    row_hash = F.hash(salt_by)
    # A null key never matches, so it can take any salt without replicating lookup rows.
    salt = F.when(key_not_null, F.pmod(row_hash, num_salts)).otherwise(row_hash)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return (
        df.withColumn("_salt", salt)
        .join(lookup.withColumn("_salt", all_salts), [*on, "_salt"], how)
        .drop("_salt")
    )


def _salts_needed(df: DataFrame, key: Column) -> Column:
    """Return the number of salts per `key` value: proportional to row count if hot, otherwise 1.

    There are at most two hot keys per task, and together they need about `_SALTS_PER_TASK`
    copies of a lookup row per task.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    hot_key_stats = heavy_hitters(
        df.select(key.alias("key")), "key", 0.5 / num_partitions
    ).collect()
    if not hot_key_stats:
        return F.lit(1)
    hot_keys = [value for value, _, _ in hot_key_stats]
    salt_counts = [
        math.ceil(_SALTS_PER_TASK * num_partitions * key_rows / total_rows)
        for _, key_rows, total_rows in hot_key_stats
    ]
    salts_by_key = F.map_from_arrays(
        F.lit(hot_keys).cast("array<bigint>"), F.lit(salt_counts)
    )
    return F.when(key.isin(hot_keys), salts_by_key[key]).otherwise(1)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    salt_by: Column | str,
    max_bytes: int | None = None,
) -> DataFrame:
    """Join `df` to a computed `lookup` that is usually, but not always, small enough to broadcast.

    Spark only learns the size of such a lookup after it has started shuffling `df`, so the lookup
    is checkpointed and measured first. It is broadcast if its JSON size is at most `max_bytes`
    (default: the session's `BROADCAST_LIMIT_KEY` setting); otherwise `salted_join` is used.
    """
    return materialized_lookup_join(df, checkpoint(lookup), on, how, salt_by, max_bytes)


def materialized_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    salt_by: Column | str,
    max_bytes: int | None = None,
) -> DataFrame:
    """Join like `lookup_join`, for a lookup that is already stored or persisted."""
    if max_bytes is None:
        max_bytes = int(
            df.sparkSession.conf.get(BROADCAST_LIMIT_KEY, str(_DEFAULT_BROADCAST_LIMIT))
        )
    (lookup_bytes,) = lookup.agg(
        total(F.octet_length(F.to_json(F.struct("*"))))
    ).first()
    if lookup_bytes <= max_bytes:
        return df.join(F.broadcast(lookup), list(on), how)
    return salted_join(df, lookup, on, how, salt_by)


def scan_position() -> Column:
    """Return a `salt_by` value for rows without a unique id, distinct even for exact duplicates.

    Use it only on rows read directly from files, where it is deterministic: a task that is retried
    after an executor loss assigns each row the same position.
    """
    return F.monotonically_increasing_id()
