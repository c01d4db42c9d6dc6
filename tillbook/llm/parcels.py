"""Shuffle large numbers of small records as compressed Arrow batches (*parcels*).

With one record per word of a corpus, Spark's per-row overhead would dominate. Each task therefore
packs all its records for one shard into a single row, and Spark shuffles those rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from tillbook.llm.arrays import run_bounds
from tillbook.llm.tasks import MEGABYTE, Batches, map_blocks, map_partitions

PACKED_BATCH_SCHEMA = "address int, records binary"

_REPACK_BLOCK_BYTES = 16 * MEGABYTE


@dataclass(frozen=True)
class ShardRouter:
    """Hash-partitions records into ``count`` shards, with one task per shard.

    With more than ``fan_out`` shards, each packed batch would hold too few records. The shuffle
    then has two stages: records are packed by shard group, and intermediate tasks repack by shard.
    """

    count: int
    fan_out: int = 1024

    @property
    def _group_size(self) -> int:
        return 1 if self.count <= self.fan_out else math.isqrt(self.count - 1) + 1

    def pack(self, records: pa.RecordBatch, hashes: np.ndarray) -> pa.RecordBatch:
        """Pack the records into batches, partitioned by the upper 32 bits of their hashes."""
        shards = ((hashes >> np.uint64(32)) % np.uint64(self.count)).astype(np.int32)
        if self._group_size > 1:
            records = records.append_column("shard", pa.array(shards))
        return _pack(records, shards // self._group_size)

    def deliver(
        self, parcels: DataFrame, kernel: Callable[[Batches], Batches], schema: str
    ) -> DataFrame:
        """Shuffle packed batches and stream each shard's records through one call of ``kernel``."""
        if (group_size := self._group_size) > 1:
            intermediate_id = (
                col("address") * group_size + spark_partition_id() % group_size
            )
            shuffled = parcels.withColumn("relay", intermediate_id).repartitionById(
                group_size * group_size, "relay"
            )
            parcels = map_blocks(
                shuffled, _repack, PACKED_BATCH_SCHEMA, _REPACK_BLOCK_BYTES
            )

        def process_shard(batches: Batches) -> Batches:
            return kernel(records for batch in batches for records in _unpack(batch))

        return map_partitions(
            parcels.repartitionById(self.count, "address"), process_shard, schema
        )


def _pack(records: pa.RecordBatch, partition_ids: np.ndarray) -> pa.RecordBatch:
    downcast_ids = partition_ids.astype(
        np.min_scalar_type(partition_ids.max(initial=0))
    )
    order = np.argsort(downcast_ids, kind="stable")
    records = records.take(order)
    partition_ids = partition_ids[order]
    bounds = run_bounds(partition_ids)
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    payloads = []
    for start, end in pairwise(bounds.tolist()):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, records.schema, options=options) as writer:
            writer.write_batch(records.slice(start, end - start))
        payloads.append(sink.getvalue().to_pybytes())
    return pa.record_batch(
        {
            "address": partition_ids[bounds[:-1]],
            "records": pa.array(payloads, pa.binary()),
        }
    )


def _unpack(parcels: pa.RecordBatch) -> list[pa.RecordBatch]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return [
        pa.ipc.open_stream(payload, options=options).read_next_batch()
        for payload in parcels["records"].to_pylist()
    ]


def _repack(parcels: pa.RecordBatch) -> Batches:
    records = pa.concat_batches(_unpack(parcels))
    yield _pack(records.drop_columns("shard"), records["shard"].to_numpy())
