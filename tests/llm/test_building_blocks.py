"""Test the word tokenization, batching and shard routing utilities used by the operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import split_words
from tillbook.llm.parcels import PACKED_BATCH_SCHEMA, ShardRouter
from tillbook.llm.tasks import (
    split_into_blocks,
    map_blocks,
    map_groups,
    materialize_and_release_shuffles,
)
from tillbook.llm.words import TokenizedBlock


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("ab \t\n\x00\x1cé ", max_size=60), max_size=6))
def test_splits_words_on_ascii_whitespace(texts):
    words = TokenizedBlock(pa.array(texts, pa.string()))
    expected = [word.encode() for text in texts for word in split_words(text)]
    assert words.array().to_pylist() == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes.tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_blocks_preserve_rows_in_order_and_stay_near_target_size():
    numbers = pa.record_batch({"n": np.arange(10_000)})
    batches = [numbers[:3], numbers[3:3], numbers[3:9000], numbers[9000:]]
    blocks = list(split_into_blocks(batches, 4000))
    assert pa.concat_batches(blocks) == numbers
    assert all(4000 <= block.nbytes <= 6000 for block in blocks[:-1])


def test_map_groups_never_splits_a_group_across_blocks(spark):
    def count_by_key(block):
        yield pa.record_batch(block["key"].value_counts().flatten(), ["key", "size"])

    df = spark.range(3000).selectExpr("bigint(sqrt(id)) AS key")
    counts_df = map_groups(
        df, "key", count_by_key, "key long, size long", block_bytes=200
    )
    assert sorted(counts_df.collect()) == sorted(df.groupBy("key").count().collect())


@pytest.mark.parametrize("fan_out", [3, 100])
def test_routes_batches_to_shards_directly_or_via_relay(spark, fan_out):
    router = ShardRouter(7, fan_out)

    def pack_block(block):
        yield router.pack(
            block, block["id"].to_numpy().astype(np.uint64) << np.uint64(32)
        )

    def collect_shard_ids(batches):
        yield pa.record_batch(
            {"ids": [sorted(pa.Table.from_batches(batches)["id"].to_pylist())]}
        )

    packed_df = map_blocks(spark.range(500), pack_block, PACKED_BATCH_SCHEMA)
    shard_ids_df = router.deliver(packed_df, collect_shard_ids, "ids array<long>")
    assert sorted(row.ids for row in shard_ids_df.collect()) == [
        [*range(n, 500, 7)] for n in range(7)
    ]


def test_materialize_restores_session_config(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    assert materialize_and_release_shuffles(spark.range(9).repartition(2)).count() == 9
    assert spark.conf.get(config_key) == "false"
