"""Deterministic sampling and holdout splits for training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = 1 << 62


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the holdout fold, which is excluded from all training.

    The fold is one of `num_folds` and depends only on `doc_id`. Null ids are never held out.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(1)


def bounded_sample(df: DataFrame, max_rows: int, key: str) -> DataFrame:
    """Sample at most `max_rows` rows, selected and ordered by the hash of `key`.

    A prefilter keeps slightly more rows than requested, so the input to the final sort and limit
    does not grow with the table size or partition count.
    """
    fraction = min(1.0, (1.2 * max_rows + 100) / max(df.count(), 1))
    key_hash = F.pmod(F.xxhash64(key), F.lit(_HASH_RANGE))
    return (
        df.where(key_hash < int(fraction * _HASH_RANGE))
        .orderBy(key_hash, *df.columns)
        .limit(max_rows)
    )
