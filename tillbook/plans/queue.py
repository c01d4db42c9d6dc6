"""Views of the queue: the staging lines that are paid and not yet processed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    lit,
    min_by,
    when,
)

from tillbook.functions.dates import AS_OF, utc_date
from tillbook.functions.handles import normalize_handle
from tillbook.functions.numbers import line_amount, total_amount
from tillbook.functions.statuses import queue_state
from tillbook.operators.joins import lookup_join
from tillbook.operators.links import PAGE_SIZE, collect_id_lists, collect_id_pages
from tillbook.operators.ordering import with_row_number
from tillbook.operators.staging import (
    REFERENCE_COLUMN,
    clean_lines,
    split_valid_invalid,
    strip_keys,
    get_promotable_lines,
)
from tillbook.operators.status import compute_status_counts
from tillbook.runtime import materialize, new_run_dir
from tillbook.sources.documents import write_listing
from tillbook.sources.store import open_tables, write_tables

QUEUE_COLUMNS = (
    "id",
    "customer_name",
    "insta_handle",
    REFERENCE_COLUMN,
    "variant_id",
    "quantity",
    "unit_price",
    "error_note",
)
QUEUE_SORT_COLUMNS = (REFERENCE_COLUMN, "id")


def order_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw queued lines with their queue position and state.

    ``queue_position`` starts at 1, ordered by untrimmed payment reference and then id. ``state`` is
    ``Failed`` if the line has an error note, otherwise ``Pending``.
    """
    queue = get_promotable_lines(open_tables(spark, data_dir)["order_entry"]).select(
        *QUEUE_COLUMNS, queue_state(col("error_note")).alias("state")
    )
    return with_row_number(queue, "queue_position", QUEUE_SORT_COLUMNS)


def status_document(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the status counts and the full queue as JSON, and return the counts.

    ``index.json`` in ``output_dir`` is ``{"counts": {...}, "queue": [...]}``. The queue can be
    large, so it is paginated: ``queue`` lists the page files in order, each a JSON array of lines.
    """
    tables = open_tables(spark, data_dir)
    counts = compute_status_counts(tables).toArrow()
    write_listing(
        {"counts": counts.to_pylist()[0]},
        "queue",
        get_promotable_lines(tables["order_entry"]).select(*QUEUE_COLUMNS),
        QUEUE_SORT_COLUMNS,
        output_dir or new_run_dir(spark, "status"),
    )
    return spark.createDataFrame(counts)


def clean_entries(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Clean the queue as a dry run, writing the tables ``valid_lines`` and ``rejected_lines``.

    Returns every queued line after cleaning, with ``error`` set if it fails validation.
    """
    lines = get_promotable_lines(open_tables(spark, data_dir)["order_entry"])
    cleaned_lines = materialize(clean_lines(lines).drop("problem"))
    valid_lines, rejected_lines = split_valid_invalid(cleaned_lines)
    target_dir = output_dir or new_run_dir(spark, "cleaned")
    write_tables(
        spark,
        {"valid_lines": valid_lines, "rejected_lines": rejected_lines},
        target_dir,
    )
    return cleaned_lines


def order_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group queued lines into orders, flagging those with conflicting handles or dates.

    An order takes its handle and date from its first line, so conflicts would otherwise go
    unnoticed. For references with too many lines to fit in one row, use :func:`order_group_pages`.
    """
    lines = strip_keys(
        get_promotable_lines(open_tables(spark, data_dir)["order_entry"])
    )
    return collect_id_lists(lines, [REFERENCE_COLUMN], "id", "line_ids").join(
        _summarize_orders(lines), REFERENCE_COLUMN
    )


def order_group_pages(
    spark: SparkSession, data_dir: str, *, page_size: int = PAGE_SIZE
) -> DataFrame:
    """List the same orders as :func:`order_groups`, with line ids paginated by ``page_size``."""
    lines = strip_keys(
        get_promotable_lines(open_tables(spark, data_dir)["order_entry"])
    )
    pages = collect_id_pages(lines, [REFERENCE_COLUMN], "id", "line_ids", page_size)
    return lookup_join(pages, _summarize_orders(lines), REFERENCE_COLUMN)


def queue_ageing(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate queued line counts and amounts by last failure reason and age band.

    ``reason`` is derived from the line's error note, or is ``pending`` if there is none. Age is the
    number of days from the UTC creation date to ``as_of``.
    """
    lines = strip_keys(
        get_promotable_lines(open_tables(spark, data_dir)["order_entry"])
    )
    error_note = col("error_note")
    reason = (
        when(error_note.isNull(), "pending")
        .when(error_note.startswith("insta_handle:"), "bad_handle")
        .when(error_note.contains("insufficient stock"), "short_stock")
        .when(error_note.contains("not found in product_variants"), "unknown_variant")
        .otherwise("other")
    )
    age_days = datediff(lit(as_of), utc_date("created_at"))
    age_band = (
        when(age_days <= 7, "0-7")
        .when(age_days <= 30, "8-30")
        .when(age_days <= 90, "31-90")
        .otherwise("91+")
    )
    return lines.groupBy(reason.alias("reason"), age_band.alias("age_band")).agg(
        count("*").alias("n_lines"),
        count_distinct(REFERENCE_COLUMN).alias("n_references"),
        total_amount(line_amount()).alias("amount"),
    )


def _summarize_orders(lines: DataFrame) -> DataFrame:
    return (
        lines.withColumn("handle", normalize_handle("insta_handle"))
        .groupBy(REFERENCE_COLUMN)
        .agg(
            total_amount(line_amount()).alias("amount"),
            min_by("handle", "id").alias("insta_handle"),
            min_by("order_date", "id").alias("order_date"),
            (F.min("handle") != F.max("handle")).alias("handles_differ"),
            (F.min("order_date") != F.max("order_date")).alias("dates_differ"),
        )
    )
