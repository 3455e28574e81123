"""Shuffle many small integer records as a few compressed rows.

Shuffling one row per token would cost several times the size of the source text. Instead, each task
batches its records into one compressed packet per shard, at a few bytes per record.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from subledger.llm.arrays import find_runs
from subledger.session import get_shuffle_partitions

PACKET_SCHEMA = "shard int, kind int, packet binary"

_UNPACK_BATCH_SIZE = 1 << 20

# The input of one shard, as (packet kind, record matrix) pairs.
ShardRecords = Iterator[tuple[int, np.ndarray]]


def pack(columns: np.ndarray) -> bytes:
    """Compress an int64 matrix. Values that fit in 31 bits are stored as byte planes."""
    is_wide = columns >> 31 != 0
    narrow = np.where(is_wide, -1, columns).astype("<i4", order="C")
    planes = narrow.view(np.uint8).reshape(*columns.shape, 4).swapaxes(1, 2)
    parts = [np.array(columns.shape), *(plane for column in planes for plane in column)]
    stream = zstandard.ZstdCompressor(1).compressobj()
    flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    blocks = [
        stream.compress(part.tobytes()) + stream.flush(flush_mode) for part in parts
    ]
    return b"".join(
        [*blocks, stream.compress(columns[is_wide].tobytes()), stream.flush()]
    )


def unpack(packet: bytes) -> np.ndarray:
    """Decompress a packet created by `pack` into the original matrix."""
    data = zstandard.ZstdDecompressor().decompressobj().decompress(packet)
    num_columns, num_records = np.frombuffer(data, np.int64, 2)
    planes = np.frombuffer(data, np.uint8, 4 * num_columns * num_records, 16).reshape(
        num_columns, 4, num_records
    )
    columns = (
        np.stack(planes.swapaxes(0, 1), axis=-1).view("<i4")[..., 0].astype(np.int64)
    )
    columns[columns < 0] = np.frombuffer(data, np.int64, offset=16 + planes.size)
    return columns


def scatter(shards: np.ndarray, kind: int, columns: np.ndarray) -> pa.RecordBatch:
    """Build one packet per non-empty shard, preserving record order within each shard."""
    sort_keys = np.sort(shards << 32 | np.arange(len(shards)))
    shards, columns = sort_keys >> 32, columns.take(sort_keys & 0xFFFFFFFF, axis=1)
    starts, sizes = find_runs(shards)
    packets = [
        pack(columns[:, start : start + size]) for start, size in zip(starts, sizes)
    ]
    return pa.record_batch(
        {
            "shard": shards[starts].astype(np.int32),
            "kind": np.full(len(starts), kind, np.int32),
            "packet": pa.array(packets, pa.binary()),
        }
    )


def map_shards(
    packets_df: DataFrame,
    handler: Callable[[int, ShardRecords], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Distribute shards evenly across partitions and stream each one's records through `handler`.

    Records arrive sorted by kind, in batches of bounded size. The sort order is total, so a task
    retried after an executor loss emits identical packets.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        packets = (
            row
            for batch in batches
            for row in zip(
                batch["shard"].to_pylist(), batch["kind"].to_pylist(), batch["packet"]
            )
        )
        for shard, shard_packets in groupby(packets, itemgetter(0)):
            yield from handler(shard, _unpack_in_batches(shard_packets))

    partitioned_df = packets_df.repartitionById(
        get_shuffle_partitions(packets_df.sparkSession), "shard"
    )
    return partitioned_df.sortWithinPartitions("shard", "kind", "packet").mapInArrow(
        process_partition, schema
    )


class Routing(NamedTuple):
    """Multi-hop routing that keeps packets large regardless of the number of `shards`.

    A sender emits at most `fan_out` packets at a time. With more shards than that, each packet
    covers a range of shards and goes to a relay that splits it further.
    """

    shards: int
    fan_out: int

    def send(
        self, shards: np.ndarray, kind: int, columns: np.ndarray
    ) -> pa.RecordBatch:
        """Build the first-hop packets for records addressed to `shards`."""
        return _scatter_to_relays(shards, kind, columns, self.range_sizes()[0])

    def range_sizes(self) -> list[int]:
        """Return the number of shards a packet covers at each hop."""
        sizes = [1]
        while sizes[0] * self.fan_out < self.shards:
            sizes.insert(0, sizes[0] * self.fan_out)
        return sizes


def route_packets(packets_df: DataFrame, routing: Routing) -> DataFrame:
    """Relay the packets from `routing.send` until each one targets a single shard."""
    for size in routing.range_sizes()[1:]:
        packets_df = map_shards(
            packets_df, partial(_relay, range_size=size), PACKET_SCHEMA
        )
    return packets_df


def _scatter_to_relays(
    shards: np.ndarray, kind: int, columns: np.ndarray, range_size: int
) -> pa.RecordBatch:
    if range_size == 1:
        return scatter(shards, kind, columns)
    # Any shard in a range can act as its relay, so vary the choice by sender to balance the load.
    relays = shards - shards % range_size + shards.sum() % range_size
    return scatter(relays, kind, np.vstack([columns, shards]))


def _relay(
    _: int, deliveries: ShardRecords, range_size: int
) -> Iterator[pa.RecordBatch]:
    return (
        _scatter_to_relays(records[-1], kind, records[:-1], range_size)
        for kind, records in deliveries
    )


def _unpack_in_batches(packets: Iterable[tuple[int, int, pa.Scalar]]) -> ShardRecords:
    for kind, kind_packets in groupby(packets, itemgetter(1)):
        buffer, num_records = [], 0
        for _, _, packet in kind_packets:
            if num_records >= _UNPACK_BATCH_SIZE:
                batch = np.hstack(buffer)
                buffer = []
                num_records = 0
                yield kind, batch
            buffer.append(unpack(packet.as_py()))
            num_records += buffer[-1].shape[1]
        yield kind, np.hstack(buffer)
