"""Select and clean manually entered order lines.

Each cleaning function returns the line's fields plus two columns that are null for valid lines:
``problem``, a short error code, and ``error``, the message shown to staff. Additional columns
listed in ``carried`` are passed through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, when

from tillbook.functions.handles import (
    is_valid_ascii_handle,
    is_valid_handle,
    normalize_ascii_handle,
    normalize_handle,
)
from tillbook.functions.statuses import IS_UNPROCESSED, is_awaiting_promotion
from tillbook.functions.text import strip
from tillbook.operators.joins import lookup_join
from tillbook.operators.ordering import with_row_number
from tillbook.runtime import materialize

REFERENCE_COLUMN = "paypal_reference"
MAX_TOP_K_ROWS = 100_000

LINE_FIELDS = (
    "customer_name",
    "insta_handle",
    "order_date",
    REFERENCE_COLUMN,
    "variant_id",
    "quantity",
    "unit_price",
)

# Error messages for staging lines with an empty or invalid handle.
EMPTY_HANDLE_NOTE = "insta_handle: must not be empty"
INVALID_HANDLE_NOTE = "insta_handle: invalid characters in '%s'"


def get_unprocessed_lines(entries: DataFrame) -> DataFrame:
    """Return the staging lines not yet promoted to order items, regardless of status."""
    return entries.filter(IS_UNPROCESSED)


def get_promotable_lines(entries: DataFrame) -> DataFrame:
    """Return the staging lines eligible for the next promotion run."""
    return entries.filter(is_awaiting_promotion())


def strip_keys(lines: DataFrame) -> DataFrame:
    """Trim the payment reference and variant code, which serve as grouping and join keys."""
    return lines.withColumns(
        {name: strip(name) for name in (REFERENCE_COLUMN, "variant_id")}
    )


def limit_orders(
    lines: DataFrame, limit: int | None, max_top_k_rows: int = MAX_TOP_K_ROWS
) -> DataFrame:
    """Return all lines of the first ``limit`` payment references, so that no order is split.

    Spark collects a top-k in a single task, so limits above ``max_top_k_rows`` filter on a row
    number instead.
    """
    if limit is None:
        return lines
    if limit < 0:
        raise ValueError(f"limit must not be negative, got {limit}")
    references = lines.select(REFERENCE_COLUMN).distinct()
    if limit <= max_top_k_rows:
        selected_references = references.orderBy(REFERENCE_COLUMN).limit(limit)
    else:
        selected_references = with_row_number(
            references, "place", [REFERENCE_COLUMN]
        ).filter(col("place") <= limit)
    return materialize(
        lookup_join(lines, selected_references, REFERENCE_COLUMN, "left_semi")
    )


def clean_lines(lines: DataFrame, *carried: str) -> DataFrame:
    """Trim all text fields and validate handles by the Unicode rule, where a lone ``@`` is invalid.

    Invalid handles are set to null. Dates, quantities and prices are already typed and validated
    in the staging table.
    """
    handle = col("handle")
    is_valid = col("is_good")
    error = when(strip("insta_handle") == "", EMPTY_HANDLE_NOTE).otherwise(
        format_string(INVALID_HANDLE_NOTE, handle)
    )
    return (
        strip_keys(lines)
        .withColumn("handle", normalize_handle("insta_handle"))
        .withColumn("is_good", is_valid_handle(handle))
        .withColumns(
            {
                "customer_name": strip("customer_name"),
                "insta_handle": when(is_valid, handle),
                "problem": when(~is_valid, "bad_handle"),
                "error": when(~is_valid, error),
            }
        )
        .select("id", *LINE_FIELDS, "problem", "error", *carried)
    )


def clean_handles_only(lines: DataFrame, *carried: str) -> DataFrame:
    """Normalize and validate handles by the ASCII rule, where a lone ``@`` counts as empty.

    Other text fields are left unchanged.
    """
    handle = col("insta_handle")
    problem = col("problem")
    error_code = when(handle == "", "empty_handle").when(
        ~is_valid_ascii_handle(handle), "invalid_handle"
    )
    error = when(handle == "", EMPTY_HANDLE_NOTE).when(
        problem.isNotNull(), format_string(INVALID_HANDLE_NOTE, handle)
    )
    return (
        lines.withColumn("insta_handle", normalize_ascii_handle(handle))
        .withColumn("problem", error_code)
        .select("id", *LINE_FIELDS, "problem", error.alias("error"), *carried)
    )


def split_valid_invalid(cleaned_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split cleaned lines into valid and invalid DataFrames."""
    return cleaned_lines.filter("error IS NULL"), cleaned_lines.filter(
        "error IS NOT NULL"
    )
