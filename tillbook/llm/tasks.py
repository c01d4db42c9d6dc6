"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded blocks of rows."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tillbook.llm.arrays import run_bounds
from tillbook.runtime import spool

Value = TypeVar("Value")
Batches = Iterable[pa.RecordBatch]
Kernel = Callable[[pa.RecordBatch], Batches]

MEGABYTE = 1 << 20
BLOCK_BYTES = 2 * MEGABYTE

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def split_into_blocks(
    batches: Batches, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into non-empty blocks of about ``block_bytes``, never splitting a row."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        n_rows = max(1, len(batch) * block_bytes // max(2 * batch.nbytes, 1))
        for start in range(0, len(batch), n_rows):
            buffer.append(batch.slice(start, n_rows))
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= block_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def map_partitions(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Stream each partition through ``func`` as Arrow batches."""
    _limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def map_blocks(
    rows: DataFrame, kernel: Kernel, schema: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Apply ``kernel`` to each block and return the rows it yields."""

    def process_blocks(batches: Batches) -> Batches:
        for block in split_into_blocks(batches, block_bytes):
            yield from kernel(block)

    return map_partitions(rows, process_blocks, schema)


def map_groups(
    rows: DataFrame,
    key: str,
    kernel: Kernel,
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Like :func:`map_blocks`, but rows with the same integer key are contiguous in one block.

    A block holds many groups, so small groups are cheap. The caller must exclude oversized groups.
    """

    def process_groups(batches: Batches) -> Batches:
        carryover = []
        for block in split_into_blocks(batches, block_bytes):
            block = pa.concat_batches([*carryover, block])
            last_group_start = run_bounds(block[key].to_numpy())[-2]
            carryover = [block.slice(last_group_start)]
            if last_group_start:
                yield from kernel(block.slice(0, last_group_start))
        for block in carryover:
            yield from kernel(block)

    return map_partitions(
        rows.repartition(key).sortWithinPartitions(key), process_groups, schema
    )


def with_computed(
    rows: DataFrame,
    name: str,
    data_type: str,
    function: Callable[..., pa.Array],
    *inputs: Column | str,
) -> DataFrame:
    """Add or replace a column using an Arrow UDF, evaluated once however often it is referenced."""
    _limit_arrow_batch_size(rows.sparkSession)

    def compute_column(*arrays: pa.Array) -> pa.Array:
        return function(*arrays)

    return rows.withColumn(
        name, arrow_udf(compute_column, data_type).asNondeterministic()(*inputs)
    )


def materialize_and_release_shuffles(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and have Spark clean up the shuffle files used to compute it.

    A job's peak disk usage is then that of its largest step rather than the sum of all steps.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return spool(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def broadcast_with_code(spark: SparkSession, value: Value) -> Broadcast[Value]:
    """Broadcast a size-bounded object and its code using cloudpickle. Read it only inside tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches well below Spark's 64 MB default, unless the session sets its own limit."""
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, str(BLOCK_BYTES))
