"""Versioned Parquet tables with atomic commits and idempotent batch writes.

Overwriting a Parquet folder deletes the old rows before the new ones exist. Instead, each write
goes to a new folder and is then committed by a small version file that lists the table's
folders. Nothing is ever deleted, so readers keep a consistent snapshot.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from subledger.session import persisted, get_shuffle_partitions, override_settings
from subledger.sources.folders import Folder

# One writer per partition lets Spark skip the sort, which preserves row order within files.
_PRESERVE_ORDER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": str(2**31 - 1)}

# A task with a single bucket writes it without sorting. Spark sorts only if it sees a second one.
_SINGLE_BUCKET_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "2"}

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_BUCKET_COLUMN = "bucket"

Transform = Callable[[DataFrame], DataFrame]


def identity(rows: DataFrame) -> DataFrame:
    return rows


def _get_partition_path(folder: str) -> str:
    return "/".join(folder.split("/")[2:])


def _version_file(version_number: int) -> str:
    return f"versions/{version_number:012}.json"


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    last_batch: int = -1


class StoredTable:
    """A versioned table at `path` that supports one writer at a time.

    Writes accept an optional, increasing `batch_id`, which is committed together with the rows.
    Batches that are already committed are skipped, so a restarted job can safely replay them.

    With `keep_order`, the files of a partitioned table preserve the input row order. Each task
    then keeps one file open per table partition, so it should write to only a few partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        keep_order: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.keep_order = keep_order
        self._folder = Folder(spark, path)
        self._seen = _Version()

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._current().number > 0

    def last_batch(self) -> int:
        """Return the highest committed batch ID, or -1 if there is none."""
        return self._current().last_batch

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the latest committed version, optionally pruned to the given partition values."""
        version = self._current()
        if version.number == 0:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        folders = version.folders if partitions is None else self._within(partitions)
        return self._scan(version.schema, folders)

    def schema(self) -> StructType:
        """Return the schema of the latest committed version."""
        return StructType.fromJson(self._current().schema)

    def locations(self) -> list[str]:
        """Return the paths of the plain Parquet folders in the current version."""
        return [f"{self.path}/{name}" for name in self._current().folders]

    def is_partitioned(self) -> bool:
        """Return whether all data in the current version is partitioned."""
        return all(map(_get_partition_path, self._current().folders))

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the table with `rows`."""
        self._write(rows, batch_id, lambda old, new: new)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append `rows` to the table."""
        self._write(rows, batch_id, lambda old, new: old + new)

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection, batch_id: int | None = None
    ) -> None:
        """Overwrite the given partitions with `rows`, reusing the files of all other partitions."""
        replaced = set(self._within(partitions))
        self._write(
            rows,
            batch_id,
            lambda old, new: [name for name in old if name not in replaced] + new,
        )

    def unused_folders(self) -> list[str]:
        """List folders left by old versions and aborted writes, for retention cleanup."""
        in_use = {folder.split("/")[1] for folder in self._current().folders}
        unused = [name for name in self._folder.names_in("data") if name not in in_use]
        return [f"{self.path}/data/{name}" for name in unused]

    def _within(self, partitions: Collection) -> list[str]:
        if self.partition_by is None or not self.is_partitioned():
            raise ValueError(f"{self.path} is not partitioned")
        partition_paths = {
            f"{self.partition_by}={_NULL_PARTITION if v is None else v}"
            for v in partitions
        }
        return [
            name
            for name in self._current().folders
            if _get_partition_path(name) in partition_paths
        ]

    def _current(self) -> _Version:
        """Return the latest version. Streams write many, so list them only if the cache is stale."""
        if self._seen.number == 0 or self._folder.exists(
            _version_file(self._seen.number + 1)
        ):
            for name in self._folder.names_in("versions")[-1:]:
                self._seen = _Version(
                    **json.loads(self._folder.read_text(f"versions/{name}"))
                )
        return self._seen

    def _scan(self, schema_json: dict, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(schema_json)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        return reader.parquet(*(f"{self.path}/{name}" for name in folders)).select(
            schema.names
        )

    def _write(
        self,
        rows: DataFrame,
        batch_id: int | None,
        choose_folders: Callable[[list[str], list[str]], list[str]],
    ) -> None:
        previous = self._current()
        if batch_id is not None and batch_id <= previous.last_batch:
            return
        version_number = previous.number + 1
        target = f"data/write=v{version_number}-{uuid.uuid4().hex}"
        with override_settings(
            rows.sparkSession, _PRESERVE_ORDER_SETTINGS if self.keep_order else {}
        ):
            rows.write.parquet(f"{self.path}/{target}", partitionBy=self.partition_by)
        new_folders = [target]
        if self.partition_by:
            new_folders = [f"{target}/{name}" for name in self._folder.names_in(target)]
        version = _Version(
            number=version_number,
            schema=rows.schema.jsonValue(),
            folders=choose_folders(previous.folders, new_folders),
            last_batch=previous.last_batch if batch_id is None else batch_id,
        )
        self._folder.create_text(
            _version_file(version_number), json.dumps(asdict(version))
        )
        self._seen = version


class IncrementalTable(StoredTable):
    """A merge-on-read table for streaming micro-batches, such as new rows or partial aggregates.

    `combine` aggregates any subset of the table's rows, and must give the same result however its
    input was pre-aggregated. Batches are appended and combined on read. A partition is compacted
    once it has more than `max_folders` folders.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Transform = identity,
        partition_by: str | None = None,
        max_folders: int = 16,
    ):
        super().__init__(spark, path, partition_by)
        self.combine = combine
        self.max_folders = max_folders

    def merge(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Pre-aggregate `rows` with `combine` and append the result."""
        self.append(self.combine(rows), batch_id)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append `rows`, which must be pre-aggregated, and compact partitions as needed."""
        super().append(rows, batch_id)
        by_partition = defaultdict(list)
        for name in self._current().folders:
            by_partition[_get_partition_path(name)].append(name)
        fragmented = [
            folders
            for folders in by_partition.values()
            if len(folders) > self.max_folders
        ]
        if to_compact := {
            name for folders in fragmented for name in self._small_end(folders)
        }:
            compacted = self._scan(self._current().schema, sorted(to_compact))
            self._write(
                compacted,
                None,
                lambda old, new: [n for n in old if n not in to_compact] + new,
            )

    def _small_end(self, folders: list[str]) -> list[str]:
        # Compact a folder only once the newer folders add up to its size. This limits write
        # amplification: a row is rewritten about once each time its partition doubles.
        sizes = [self._folder.size_of(name) for name in folders]
        start_indices = (
            i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])
        )
        return folders[next(start_indices, len(folders) - 2) :]

    def _scan(self, schema_json: dict, folders: list[str]) -> DataFrame:
        rows = super()._scan(schema_json, folders)
        return rows if len(folders) == 1 else self.combine(rows).select(rows.columns)


class BucketedTable:
    """A merge-on-write table, hash-bucketed by `key`.

    Reads are plain scans. Updates and lookups open only the buckets that contain their keys. The
    bucket count is the session's shuffle partition count at the time of the first write.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        self.key = list(key)
        self._stored = IncrementalTable(spark, path, partition_by=_BUCKET_COLUMN)
        self._buckets = get_shuffle_partitions(spark)
        if self.exists():
            self._buckets = self._stored.schema()[_BUCKET_COLUMN].metadata["buckets"]

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._stored.exists()

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._stored.read().drop(_BUCKET_COLUMN)

    def near(self, rows: DataFrame) -> DataFrame:
        """Read only the buckets that the keys in `rows` hash to, for joining with `rows`."""
        return self._stored.read(self._buckets_of(rows)).drop(_BUCKET_COLUMN)

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in `rows`."""
        return self.near(rows).join(
            rows.select(self.key).distinct(), self.key, "left_semi"
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`."""
        self._stored.replace(self._bucketed(rows).hint("rebalance", _BUCKET_COLUMN))

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append `rows`, keeping any existing rows with the same keys."""
        self._stored.append(
            self._bucketed(rows).hint("rebalance", _BUCKET_COLUMN), batch_id
        )

    def replace_keys(
        self, keys: DataFrame, rows: DataFrame, batch_id: int | None = None
    ) -> None:
        """Delete the stored rows whose key appears in `keys` and insert `rows` in their place."""
        if self.exists():
            unchanged = self.near(keys).join(
                keys.select(self.key).distinct(), self.key, "left_anti"
            )
            rows = rows.unionByName(unchanged)
        bucketed = self._bucketed(rows).hint("rebalance", _BUCKET_COLUMN)
        self._stored.replace_partitions(bucketed, self._buckets_of(keys), batch_id)

    def merge(
        self, rows: DataFrame, combine: Transform, batch_id: int | None = None
    ) -> None:
        """Upsert `rows` by rewriting their buckets. `combine` reduces each key to one or a few rows.

        `rows` are pre-aggregated so that a hot key does not skew its bucket. The first write has
        nothing to merge with, so it stores the pre-aggregated rows directly.
        """
        if not self.exists():
            self._write_buckets(self._by_bucket(combine(rows)), set(), batch_id)
            return
        with persisted(combine(rows)) as updates:
            affected_buckets = self._buckets_of(updates)
            unioned = (
                self._stored.read(affected_buckets)
                .drop(_BUCKET_COLUMN)
                .unionByName(updates)
            )
            self._write_buckets(
                combine(self._by_bucket(unioned)), affected_buckets, batch_id
            )

    def _by_bucket(self, rows: DataFrame) -> DataFrame:
        """Repartition `rows` to match the buckets. Aggregating by the key reuses this shuffle."""
        return rows.repartition(self._buckets, *self.key)

    def _write_buckets(
        self, rows: DataFrame, replaced_buckets: set[int], batch_id: int | None
    ) -> None:
        with override_settings(rows.sparkSession, _SINGLE_BUCKET_WRITE_SETTINGS):
            self._stored.replace_partitions(
                self._bucketed(rows), replaced_buckets, batch_id
            )

    def _bucketed(self, rows: DataFrame) -> DataFrame:
        bucket = F.pmod(F.hash(*self.key), F.lit(self._buckets))
        return rows.select(
            "*", bucket.alias(_BUCKET_COLUMN, metadata={"buckets": self._buckets})
        )

    def _buckets_of(self, rows: DataFrame) -> set[int]:
        buckets = (
            self._bucketed(rows.select(self.key)).select(_BUCKET_COLUMN).distinct()
        )
        return {bucket for (bucket,) in buckets.collect()}
