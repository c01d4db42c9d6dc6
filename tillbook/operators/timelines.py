"""Sessionization and interval joins for events timestamped by the ``micros`` column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, count_if, explode, lit

from tillbook.functions.numbers import floor_div, total_amount
from tillbook.operators.joins import lookup_join
from tillbook.runtime import materialize


def extend_sessions(
    sessions: DataFrame | None, events: DataFrame, key: str, gap_micros: int
) -> tuple[DataFrame, DataFrame]:
    """Merge events with an ``amount`` into sessions, split by inactivity over ``gap_micros``.

    Returns the new or extended sessions, and the rows of ``sessions`` that they replace.

    Events in the same time bucket of length ``gap_micros`` always share a session, so they are
    pre-aggregated. This limits even a hot key to one row per time bucket.
    """
    partial_sessions = (
        events.groupBy(key, floor_div(col("micros"), gap_micros).alias("slot"))
        .agg(
            F.min("micros").alias("first_micros"),
            F.max("micros").alias("last_micros"),
            count("*").alias("n_lines"),
            total_amount("amount").alias("amount"),
            lit(True).alias("is_new"),
        )
        .drop("slot")
    )
    if sessions is None:
        new_sessions = _merge_sessions(
            _with_session_number(partial_sessions, key, gap_micros), key
        )
        return new_sessions, new_sessions.limit(0)

    matching_sessions = sessions.join(
        partial_sessions.select(key).distinct(), key, "left_semi"
    )
    numbered_partials = _with_session_number(
        partial_sessions.unionByName(
            matching_sessions.withColumn("is_new", lit(False))
        ),
        key,
        gap_micros,
    )
    has_new_events = bool_or("is_new").over(Window.partitionBy(key, "session"))
    changed_partials = materialize(
        numbered_partials.withColumn("grows", has_new_events).filter("grows")
    )
    return _merge_sessions(changed_partials, key), changed_partials.filter(
        "NOT is_new"
    ).select(sessions.columns)


def _with_session_number(
    partial_sessions: DataFrame, key: str, gap_micros: int
) -> DataFrame:
    start_window = Window.partitionBy(key).orderBy("first_micros")
    previous_max_end = F.max("last_micros").over(
        start_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_partials = partial_sessions.withColumn(
        "starts_session", col("first_micros") - previous_max_end > gap_micros
    )
    return flagged_partials.withColumn(
        "session", count_if("starts_session").over(start_window)
    )


def _merge_sessions(partial_sessions: DataFrame, key: str) -> DataFrame:
    sessions = partial_sessions.groupBy(key, "session").agg(
        F.min("first_micros").alias("first_micros"),
        F.max("last_micros").alias("last_micros"),
        F.sum("n_lines").alias("n_lines"),
        total_amount("amount").alias("amount"),
    )
    return sessions.drop("session")


def join_events_within_window(
    earlier_events: DataFrame,
    later_events: DataFrame,
    keys: Sequence[str],
    window_micros: int,
) -> DataFrame:
    """Join events on ``keys`` where the later one has a ``delay`` from 0 to ``window_micros``.

    The join key also includes a time bucket of that length, so events of a frequently recurring
    key are only compared within the same or an adjacent bucket.
    """
    time_bucket = floor_div(col("micros"), window_micros)
    bucketed_later_events = later_events.withColumn(
        "slot", explode(array(time_bucket - 1, time_bucket))
    )
    pairs = lookup_join(
        earlier_events.withColumn("slot", time_bucket),
        bucketed_later_events.withColumnRenamed("micros", "later_micros"),
        [*keys, "slot"],
    )
    delay = col("later_micros") - col("micros")
    return pairs.withColumn("delay", delay).filter(delay.between(0, window_micros))
