"""Assign records to weighted shards by rendezvous hashing.

Each (key, shard) pair is hashed to an exponentially distributed score with the shard's weight as
its rate, and the lowest score wins (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker,
2005). Shards therefore receive records in proportion to their weights. Scores are independent of
the other shards, so adding or removing a shard only moves records to or from that shard.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    expr,
    lit,
    ln,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from tillbook.operators.ordering import with_preceding_sums

Weights = Mapping[int, float]


def equal_weights(n_shards: int) -> Weights:
    """Return equal weights for ``n_shards`` shards, numbered from 0."""
    return dict.fromkeys(range(n_shards), 1.0)


def shard_for_key(key: Column | str, weights: Weights) -> Column:
    """Return the shard that a key belongs to, given a mapping of shard ids to weights.

    Keys are hashed as strings, so widening an id's type moves no records. Null is a valid key.
    A shard of weight 0 gets no records, and ties are broken by the lower shard id.
    """
    if not any(weights.values()) or not all(
        0 <= weight < math.inf for weight in weights.values()
    ):
        raise ValueError(
            "Weights must be finite and not negative, and one must be positive."
        )
    shard_structs = (
        f"({shard} AS shard, {float(w)}D AS weight)"
        for shard, w in weights.items()
        if w
    )
    key_text = (col(key) if isinstance(key, str) else key).cast("string")

    def score_shard(candidate: Column) -> Column:
        top_bits = shiftrightunsigned(xxhash64(key_text, candidate["shard"]), 12)
        score = -ln((top_bits + 0.5) / 2.0**52) / candidate["weight"]
        return struct(score.alias("wait"), candidate["shard"].alias("shard"))

    return array_min(
        transform(expr(f"array({', '.join(shard_structs)})"), score_shard)
    )["shard"]


def assign_shards(
    records: DataFrame,
    weights: Weights,
    key: str = "doc_id",
    then_by: Sequence[str] = (),
) -> DataFrame:
    """Add each record's ``shard`` and ``slot``, its zero-based row number within the shard.

    Slots are ordered by the key, nulls first, and then by the ``then_by`` columns. Records with
    equal keys, including duplicate rows, share a shard and get consecutive slots. Other columns do
    not affect the assignment, so texts may be null, empty or long. Existing ``shard`` or ``slot``
    columns are replaced, and an empty table stays empty. Row numbering is distributed across many
    tasks, however large a shard is.
    """
    sort_key = struct(
        *(col(name).alias(f"by_{n}") for n, name in enumerate([key, *then_by]))
    )
    packed = records.select(
        shard_for_key(key, weights).alias("shard"),
        sort_key.alias("order"),
        struct("*").alias("record"),
    )
    numbered = with_preceding_sums(packed, {"slot": lit(1)}, ["order"], ["shard"])
    record = (
        col("record").withField("shard", col("shard")).withField("slot", col("slot"))
    )
    return numbered.select(record.alias("record")).select("record.*")


def find_moved_records(
    records: DataFrame, old_weights: Weights, new_weights: Weights, key: str = "doc_id"
) -> DataFrame:
    """Return the records that change shard under new weights, with ``from_shard`` and ``shard``."""
    shard_columns = {
        "from_shard": shard_for_key(key, old_weights),
        "shard": shard_for_key(key, new_weights),
    }
    return records.withColumns(shard_columns).filter("from_shard != shard")


def write_shards(
    records: DataFrame, weights: Weights, output_dir: str, key: str = "doc_id"
) -> None:
    """Write :func:`assign_shards` output to a new directory, as Parquet partitioned by shard."""
    sharded = assign_shards(records, weights, key).sortWithinPartitions("shard", "slot")
    sharded.write.partitionBy("shard").parquet(output_dir)
