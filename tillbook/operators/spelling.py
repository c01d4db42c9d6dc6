"""Fuzzy matching to the nearest known string within edit distance 2, without a cross join.

Each known string is split into six segments. Two edits affect at most two of them, so the other
four also appear in the misspelling, shifted by any insertions or deletions. Both sides therefore
generate a *signature* (blocking key) for every pair of omitted segments, and only strings that
share a signature are compared.

Many strings can share a signature, such as serial numbers with a long common prefix. They differ
only in the omitted segments, so that remainder (the ``rest`` column) is split recursively until no
bucket is oversized. No match is missed.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, levenshtein, lower, struct

from tillbook.operators.joins import lookup_join, union_all
from tillbook.runtime import materialize, spool

MAX_BUCKET_SIZE = 64

_MAX_EDIT_DISTANCE = 2
_NUM_SEGMENTS = 6
_SEGMENT_PAIRS = list(combinations(range(_NUM_SEGMENTS), 2))

# A gap holds the indices of two omitted segments, followed by the length change of each.
Gap = tuple[int, int, int, int]
_UNEDITED_GAPS: list[Gap] = [(*pair, 0, 0) for pair in _SEGMENT_PAIRS]
_EDITED_GAPS: list[Gap] = [
    *(
        (*pair, *deltas)
        for pair in _SEGMENT_PAIRS
        for deltas in product((-1, 0, 1), repeat=2)
    ),
    *((0, 1, delta, 0) for delta in (-2, 2)),
    *((0, second, 0, delta) for second in range(1, _NUM_SEGMENTS) for delta in (-2, 2)),
]


def find_nearest_spellings(
    queries: DataFrame, vocabulary: DataFrame, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return the nearest ``suggestion`` and its ``distance`` for each query string (``typed``).

    Both inputs are single-column DataFrames. Distance is the Levenshtein distance of the lowercased
    strings. Ties resolve to the first vocabulary string in binary sort order and set ``is_tied``.
    Queries with no match within two edits are omitted. Signature buckets with more than
    ``max_bucket_size`` vocabulary strings are split further; this does not affect the result.
    """
    distance = levenshtein(lower("typed"), lower("suggestion"), _MAX_EDIT_DISTANCE)
    return (
        _generate_candidates(
            queries.toDF("text"), vocabulary.toDF("text"), max_bucket_size
        )
        .withColumn("distance", distance)
        .filter("distance >= 0")
        .groupBy("typed")
        .agg(
            F.min(struct("distance", "suggestion")).alias("first"),
            F.max(struct(-col("distance"), "suggestion")).alias("last"),
        )
        .selectExpr(
            "typed",
            "first.suggestion",
            "first.distance",
            "first.suggestion != last.suggestion AS is_tied",
        )
    )


def _generate_candidates(
    queries: DataFrame, vocabulary: DataFrame, max_bucket_size: int
) -> DataFrame:
    query_signatures, vocab_signatures = (
        df.selectExpr("text", "0L AS signature", "lower(text) AS rest")
        for df in (queries, vocabulary)
    )
    candidate_pairs = []
    while True:
        query_signatures, vocab_signatures = _compute_signatures(
            query_signatures, _EDITED_GAPS
        ), _compute_signatures(vocab_signatures, _UNEDITED_GAPS)
        bucket_sizes = (
            vocab_signatures.filter(length("rest") > _MAX_EDIT_DISTANCE)
            .groupBy("signature")
            .count()
        )
        oversized_buckets = spool(bucket_sizes.filter(col("count") > max_bucket_size))
        small_bucket_rows = lookup_join(
            vocab_signatures, oversized_buckets, "signature", "left_anti"
        )
        # Force a sort-merge join: the optimizer misses the signature fan-out and might broadcast.
        suggestions = small_bucket_rows.selectExpr(
            "signature", "text AS suggestion"
        ).hint("merge")
        candidate_pairs.append(
            lookup_join(
                query_signatures.withColumnRenamed("text", "typed"),
                suggestions,
                "signature",
            )
        )
        if oversized_buckets.isEmpty():
            return union_all(candidate_pairs)
        query_signatures, vocab_signatures = (
            materialize(
                lookup_join(df, oversized_buckets, "signature", "left_semi").distinct()
            )
            for df in (query_signatures, vocab_signatures)
        )


def _compute_signatures(df: DataFrame, gaps: Sequence[Gap]) -> DataFrame:
    """For each gap, hash all but two segments of ``rest`` into the signature.

    Segment boundaries are derived from the string's length before the gap's edits.
    """
    gap_structs = ", ".join(f"struct{gap}" for gap in gaps)
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism, "text")
        .selectExpr(
            "*", f"inline(array({gap_structs})) AS (one, two, one_grew, two_grew)"
        )
        .selectExpr("*", "length(rest) - one_grew - two_grew AS size")
        .selectExpr(
            "*",
            f"int(one * size div {_NUM_SEGMENTS}) AS head_end",
            f"int((one + 1) * size div {_NUM_SEGMENTS}) + one_grew AS middle_start",
            f"int(two * size div {_NUM_SEGMENTS}) + one_grew AS middle_end",
            f"int((two + 1) * size div {_NUM_SEGMENTS}) + one_grew + two_grew AS tail_start",
        )
        .filter("size >= 0 AND head_end <= middle_start AND middle_end <= tail_start")
        .selectExpr(
            "text",
            """xxhash64(
                signature, size, one, two,
                substr(rest, 1, head_end),
                substr(rest, middle_start + 1, middle_end - middle_start),
                substr(rest, tail_start + 1)
            ) AS signature""",
            """concat(
                substr(rest, head_end + 1, middle_start - head_end),
                substr(rest, middle_end + 1, tail_start - middle_end)
            ) AS rest""",
        )
    )
