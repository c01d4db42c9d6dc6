"""Maximum inner product search with an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised with its own codebook, and the two codes identify its *cell*. A
query's distance to a cell is the sum of its distances to the two centroids, so a heap can enumerate
the cells nearest first. The entries of the probed cells are then reranked on the original vectors.

Entries are stored in shards of adjacent cells, and a large cell is split across many shards. A
query is routed only to the shards whose cells it probes, and hot shards are replicated, so every
task has a bounded number of entries and of queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from tillbook.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_bounds,
)
from tillbook.llm.tasks import (
    MEGABYTE,
    Batches,
    map_blocks,
    materialize_and_release_shuffles,
    broadcast_with_code,
)
from tillbook.operators.joins import lookup_join

SAMPLE_SIZE = 20_000
TARGET_RECALL = 0.96
N_TUNING_QUERIES = 200
ENTRIES_PER_SHARD = 8192
QUERIES_PER_TASK = 4096

_ENTRIES_PER_CELL = 16
_MAX_CENTROIDS = 1024
_KMEANS_ITERATIONS = 12
_QUERY_BATCH_SIZE = 512
_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, cell int, score double"
_QUERY_BLOCK_BYTES = MEGABYTE // 64
# Well above the relative rounding error of a matrix product.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Quantiser:
    """A product quantiser with one codebook for each half of a vector."""

    codebooks: Sequence[np.ndarray]

    @property
    def n_cells(self) -> int:
        return math.prod(map(len, self.codebooks))

    def cells(self, vectors: pa.ListArray) -> np.ndarray:
        """Return the cell id of each vector."""
        first_codes, second_codes = map(
            _nearest_centroids, self._halves(vectors), self.codebooks
        )
        return (first_codes * len(self.codebooks[1]) + second_codes).astype(np.int32)

    def walks(self, queries: pa.ListArray) -> Iterator[Iterator[int]]:
        """Return each query's probe sequence: all cells, by descending inner product."""
        halves = zip(self._halves(queries), self.codebooks)
        return map(pairs_by_sum, *(-half @ codebook.T for half, codebook in halves))

    def _halves(self, vectors: pa.ListArray) -> list[np.ndarray]:
        widths = [codebook.shape[1] for codebook in self.codebooks]
        return np.hsplit(_to_matrix(vectors, sum(widths)), widths[:1])


def pairs_by_sum(first: np.ndarray, second: np.ndarray) -> Iterator[int]:
    """Lazily yield all ``i * len(second) + j`` in ascending order of ``first[i] + second[j]``."""
    rows = np.argsort(first, kind="stable")
    columns = np.argsort(second, kind="stable")
    first_sorted = first[rows].tolist()
    second_sorted = second[columns].tolist()
    rows = (rows * len(second)).tolist()
    columns = columns.tolist()
    heap = [(first_sorted[0] + second_sorted[0], 0, 0)]
    while heap:
        _, i, j = heappop(heap)
        yield rows[i] + columns[j]
        if j + 1 < len(second_sorted):
            heappush(heap, (first_sorted[i] + second_sorted[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(first_sorted):
            heappush(heap, (first_sorted[i + 1] + second_sorted[0], i + 1, 0))


@dataclass(frozen=True)
class MultiIndex:
    """Materialised ``entries`` with cell ids, and the ``sizes`` of all cells (at most 2**20)."""

    quantiser: Quantiser
    entries: DataFrame
    sizes: np.ndarray
    entries_per_shard: int
    queries_per_task: int

    def search(self, queries: DataFrame, k: int, depth: int | None = None) -> DataFrame:
        """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id``, ``score``.

        A query probes cells until it has covered ``depth`` entries, which by default is estimated
        by :meth:`depth_for_recall`. The score is the inner product in double precision, and ties
        are broken by the smaller id. The entry with the query's own id is excluded. If there are
        fewer than ``k`` others, all are returned. Queries are validated like the vectors in
        :func:`build_multi_index`, and without queries or entries the result is empty.
        """
        depth = self.depth_for_recall(queries, k) if depth is None else depth
        neighbours = self._search(_filter_valid_vectors(queries), k, depth)
        return neighbours.select("query_id", "rank", "vec_id", "score")

    def depth_for_recall(
        self,
        queries: DataFrame,
        k: int,
        recall: float = TARGET_RECALL,
        n_tuning_queries: int = N_TUNING_QUERIES,
    ) -> int:
        """Estimate the probe depth needed to reach ``recall`` from a sample of the queries.

        Ground truth for the ``n_tuning_queries`` sampled queries comes from an exhaustive search.
        """
        sample = _sample_by_hash(_filter_valid_vectors(queries), n_tuning_queries)
        n_entries = int(self.sizes.sum())
        ground_truth = self._search(
            queries.sparkSession.createDataFrame(sample), k, n_entries
        ).toArrow()
        query_ids = ground_truth["query_id"].to_numpy()
        cells = ground_truth["cell"].to_numpy()
        probe_sequences = self.quantiser.walks(sample["vector"].combine_chunks())
        cell_sizes, depths = self.sizes.tolist(), []
        for query_id, probe_sequence in zip(
            sample["vec_id"].to_pylist(), probe_sequences
        ):
            depths += _min_probe_depths(
                cells[query_ids == query_id].tolist(), probe_sequence, cell_sizes
            )
        return (
            int(np.quantile(depths, recall, method="higher")) if depths else n_entries
        )

    def _search(self, queries: DataFrame, k: int, depth: int) -> DataFrame:
        probes = materialize_and_release_shuffles(
            self._visits(queries, max(depth, k + 1))
        )
        n_replicas = ceil(count("*") / self.queries_per_task)
        replica_counts = probes.groupBy("shard").agg(n_replicas.alias("n_copies"))
        salted_queries = lookup_join(probes, replica_counts, "shard").selectExpr(
            "shard",
            "pmod(xxhash64(vec_id), n_copies) AS copy",
            "vec_id",
            "vector",
            "cells",
        )
        replicated_entries = lookup_join(
            self._sharded_entries(), replica_counts, "shard"
        ).selectExpr(
            "shard",
            "explode(sequence(0L, n_copies - 1)) AS copy",
            "vec_id",
            "vector",
            "cell",
        )
        cogrouped = salted_queries.groupBy("shard", "copy").cogroup(
            replicated_entries.groupBy("shard", "copy")
        )
        candidates = cogrouped.applyInArrow(
            lambda left, right: _rerank(left, right, k), _NEIGHBOURS_SCHEMA
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        ranked = candidates.withColumn("rank", row_number().over(rank_window))
        return ranked.filter(col("rank") <= k)

    def _sharded_entries(self) -> DataFrame:
        """Assign entries to shards by range over their cell's offset plus a hashed position."""
        sizes_broadcast = broadcast_with_code(self.entries.sparkSession, self.sizes)
        per_shard = self.entries_per_shard

        def assign_shard(block: pa.RecordBatch) -> Batches:
            sizes = sizes_broadcast.value
            cells = block["cell"].to_numpy()
            positions = (
                lengths_to_offsets(sizes)[cells]
                + block["lot"].to_numpy() % sizes[cells]
            )
            yield block.drop_columns("lot").append_column(
                "shard", pa.array(positions // per_shard)
            )

        hashed = self.entries.withColumn("lot", xxhash64("vec_id"))
        return map_blocks(
            hashed, assign_shard, f"{self.entries.schema.toDDL()}, shard long"
        )

    def _visits(self, queries: DataFrame, depth: int) -> DataFrame:
        """Return one row per query and probed shard, with the cells to probe in that shard."""
        index_broadcast = broadcast_with_code(
            queries.sparkSession, (self.quantiser, self.sizes.tolist(), self.sizes)
        )
        per_shard = self.entries_per_shard

        def route_queries(block: pa.RecordBatch) -> Batches:
            quantiser, size_list, sizes = index_broadcast.value
            probes = [
                _select_probe_cells(sequence, size_list, depth)
                for sequence in quantiser.walks(block["vector"])
            ]
            cells = np.concatenate(probes)
            offsets = lengths_to_offsets(sizes)
            first_shards = offsets[cells] // per_shard
            n_shards = (offsets[cells + 1] - 1) // per_shard - first_shards + 1
            query_indices = np.repeat(
                lengths_to_parent_indices(np.array([len(probed) for probed in probes])),
                n_shards,
            )
            shards = concat_ranges(first_shards, n_shards)
            order = np.lexsort((shards, query_indices))
            bounds = run_bounds(query_indices[order], shards[order])
            first_indices = order[bounds[:-1]]
            rows = block.take(query_indices[first_indices]).append_column(
                "shard", pa.array(shards[first_indices])
            )
            yield rows.append_column(
                "cells", to_list_array(bounds, np.repeat(cells, n_shards)[order])
            )

        # Cell selection costs far more than a query's size suggests, so avoid partition coalescing.
        n_partitions = int(
            queries.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        schema = f"{queries.schema.toDDL()}, shard long, cells array<int>"
        return map_blocks(
            queries.repartition(n_partitions, "vec_id"),
            route_queries,
            schema,
            _QUERY_BLOCK_BYTES,
        )


def build_multi_index(
    vectors: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    entries_per_shard: int = ENTRIES_PER_SHARD,
    queries_per_task: int = QUERIES_PER_TASK,
) -> MultiIndex:
    """Index every ``vec_id`` and ``embedding``, with codebooks fitted on ``sample_size`` of them.

    Rows are dropped if the id or vector is null, or if the vector is empty, zero or has a null or
    non-finite component. Rows are deduplicated by id, keeping the minimum vector in array order.
    Vectors of different lengths are padded with zeros. Other columns are ignored, and an empty
    table gives an empty index.
    """
    valid_vectors = materialize_and_release_shuffles(_filter_valid_vectors(vectors))
    n_vectors, width = valid_vectors.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 0)"
    ).first()
    sample = _to_matrix(
        _sample_by_hash(valid_vectors, sample_size)["vector"].combine_chunks(), width
    )
    n_centroids = min(math.isqrt(n_vectors // _ENTRIES_PER_CELL), _MAX_CENTROIDS)
    quantiser = Quantiser(
        [_k_means(half, n_centroids) for half in np.hsplit(sample, [width // 2])]
    )
    quantiser_broadcast = broadcast_with_code(vectors.sparkSession, quantiser)

    def quantise(block: pa.RecordBatch) -> Batches:
        yield block.append_column(
            "cell", pa.array(quantiser_broadcast.value.cells(block["vector"]))
        )

    entries = materialize_and_release_shuffles(
        map_blocks(valid_vectors, quantise, f"{valid_vectors.schema.toDDL()}, cell int")
    )
    cell_counts = entries.groupBy("cell").count().toArrow()
    sizes = np.zeros(quantiser.n_cells, np.int64)
    sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    per_core = n_vectors // vectors.sparkSession.sparkContext.defaultParallelism + 1
    return MultiIndex(
        quantiser, entries, sizes, min(entries_per_shard, per_core), queries_per_task
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return (
        vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding AS vector")
        .filter("vec_id IS NOT NULL AND exists(vector, x -> x != 0)")
        .filter("forall(vector, x -> abs(x) < double('Infinity'))")
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _sample_by_hash(vectors: DataFrame, size: int) -> pa.Table:
    """Sample up to ``size`` rows by hash, prefiltering to limit what each partition sends."""
    n_buckets = 1 << 52
    bucket = pmod(xxhash64("vec_id", lit("sample")), lit(n_buckets))
    fraction = (2 * size + 100) / max(vectors.count(), 1)
    return (
        vectors.filter(bucket < fraction * n_buckets)
        .orderBy(bucket)
        .limit(size)
        .toArrow()
    )


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded or truncated to ``width``."""
    lengths = vectors.value_lengths().to_numpy()
    padded = np.zeros((len(vectors), lengths.max(initial=width)))
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return padded[:, :width]


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(points @ centroids.T - (centroids**2).sum(axis=1) / 2, axis=1)


def _k_means(points: np.ndarray, n_centroids: int) -> np.ndarray:
    """Run Lloyd's algorithm, initialised with the first distinct points of a shuffled sample."""
    if n_centroids < 2:
        return np.zeros((1, points.shape[1]))
    centroids = points[
        np.sort(np.unique(points, axis=0, return_index=True)[1])[:n_centroids]
    ]
    for _ in range(_KMEANS_ITERATIONS):
        nearest = _nearest_centroids(points, centroids)
        sums = np.column_stack(
            [np.bincount(nearest, axis, len(centroids)) for axis in points.T]
        )
        sizes = np.bincount(nearest, minlength=len(centroids))[:, None]
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids


def _select_probe_cells(
    probe_sequence: Iterator[int], cell_sizes: list[int], depth: int
) -> np.ndarray:
    """Take non-empty cells from a probe sequence until they cover ``depth`` entries."""
    cells = []
    for cell in probe_sequence:
        if size := cell_sizes[cell]:
            cells.append(cell)
            if (depth := depth - size) <= 0:
                break
    return np.array(cells, np.int32)


def _min_probe_depths(
    cells: list[int], probe_sequence: Iterator[int], cell_sizes: list[int]
) -> list[int]:
    """Return the minimum depth at which the probe sequence reaches each of ``cells``."""
    depths, remaining, depth = {}, set(cells), 1
    while remaining:
        if (cell := next(probe_sequence)) in remaining:
            remaining.remove(cell)
            depths[cell] = depth
        depth += cell_sizes[cell]
    return [depths[cell] for cell in cells]


def _rerank(query_table: pa.Table, entry_table: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` among the entries of the cells that it probes in a shard."""
    entry_table, starts = entry_table.sort_by("cell"), range(
        0, max(len(query_table), 1), _QUERY_BATCH_SIZE
    )
    return pa.concat_tables(
        _select_top_k(query_table.slice(n, _QUERY_BATCH_SIZE), entry_table, k)
        for n in starts
    )


def _select_top_k(query_table: pa.Table, entry_table: pa.Table, k: int) -> pa.Table:
    query_ids = query_table["vec_id"].to_numpy()
    vec_ids = entry_table["vec_id"].to_numpy()
    cells = entry_table["cell"].to_numpy()
    vectors = entry_table["vector"].combine_chunks()
    entries = _to_matrix(vectors, vectors.value_lengths().to_numpy().max(initial=0))
    queries = _to_matrix(query_table["vector"].combine_chunks(), entries.shape[1])

    probes = query_table["cells"].combine_chunks()
    order = np.argsort(probes.flatten().to_numpy())
    probed_cells = probes.flatten().to_numpy()[order]
    query_indices = lengths_to_parent_indices(probes.value_lengths().to_numpy())[order]
    approx_scores = np.full((len(queries), max(len(entries), k)), -np.inf)
    for start, end in pairwise(run_bounds(probed_cells).tolist()):
        cell_slice = slice(
            *np.searchsorted(cells, [probed_cells[start], probed_cells[start] + 1])
        )
        approx_scores[query_indices[start:end], cell_slice] = (
            queries[query_indices[start:end]] @ entries[cell_slice].T
        )
    approx_scores[np.intersect1d(query_ids, vec_ids, return_indices=True)[1:]] = -np.inf

    # A matrix product can round equal vectors differently, so rescore in a fixed summation order.
    tolerance = (
        _ROUNDING_TOLERANCE
        * np.abs(queries).sum(axis=1)
        * np.abs(entries).max(initial=0)
    )
    threshold = np.partition(approx_scores, -k, axis=1)[:, -k] - tolerance
    rows, columns = np.nonzero(
        (approx_scores >= threshold[:, None]) & (approx_scores > -np.inf)
    )
    scores = np.zeros(len(rows))
    for query_components, entry_components in zip(queries.T, entries.T):
        scores += query_components[rows] * entry_components[columns]
    order = np.lexsort((vec_ids[columns], -scores, rows))
    top_k = order[concat_ranges(0, np.diff(run_bounds(rows))) < k]
    rows, columns = rows[top_k], columns[top_k]
    arrays = [query_ids[rows], vec_ids[columns], cells[columns], scores[top_k]]
    return pa.table(arrays, ["query_id", "vec_id", "cell", "score"])
