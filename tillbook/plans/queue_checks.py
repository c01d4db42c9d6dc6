"""Data quality checks for the staging table, and repairs for unambiguous data entry errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    struct,
    unix_micros,
    when,
)

from tillbook.functions.dates import MICROS_PER_SECOND
from tillbook.functions.numbers import line_amount, coalesce_zero, total_amount
from tillbook.functions.statuses import normalize_status
from tillbook.functions.text import strip
from tillbook.operators.joins import lookup_join, union_all
from tillbook.operators.ordering import lower_median, with_previous_non_null
from tillbook.operators.sales import (
    get_order_items,
    get_orders_by_status,
    get_variants,
    with_product_id,
)
from tillbook.operators.spelling import find_nearest_spellings
from tillbook.operators.staging import (
    REFERENCE_COLUMN,
    strip_keys,
    get_unprocessed_lines,
    get_promotable_lines,
)
from tillbook.plans.promotion import build_unprocessed_replacement
from tillbook.runtime import materialize, spool
from tillbook.schema import AMOUNT_TYPE, ORDER_ENTRY, ORDER_STATUSES, PAID, Tables
from tillbook.sources.store import Changes, open_store, open_tables

REPAIR_LOG_TABLE = "queue_repairs"

_DUPLICATE_KEY_COLUMNS = [REFERENCE_COLUMN, "code", "quantity", "unit_price"]


def stranded_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unprocessed lines that promotion skips because their status is invalid.

    ``clean_status`` is the normalized status, if only case or whitespace is wrong.
    ``would_promote`` indicates whether the corrected line would enter the queue.
    """
    lines = get_unprocessed_lines(open_tables(spark, data_dir)["order_entry"])
    normalized_status = normalize_status("status")
    return lines.filter(~col("status").isin(*ORDER_STATUSES)).select(
        "id",
        "status",
        normalized_status.alias("clean_status"),
        normalized_status.eqNullSafe(PAID).alias("would_promote"),
        line_amount().cast(AMOUNT_TYPE).alias("amount"),
    )


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find queued lines whose payment reference already has an order.

    ``verdict`` is ``already_promoted`` if the lines exactly match that order's items, for example
    when their processed flag was lost, and ``different_lines`` otherwise.
    """
    tables = open_tables(spark, data_dir)
    lines = _get_normalized_queue(tables)
    orders = materialize(_find_orders_by_payment(lines, tables))
    tagged_dfs = [
        lookup_join(lines, orders, REFERENCE_COLUMN, "left_semi").selectExpr(
            *_DUPLICATE_KEY_COLUMNS, "1 AS line"
        ),
        _get_items_with_variant_codes(orders, tables).selectExpr(
            *_DUPLICATE_KEY_COLUMNS, "1 AS item"
        ),
    ]
    comparison = (
        union_all(tagged_dfs, fill_missing=True)
        .groupBy(_DUPLICATE_KEY_COLUMNS)
        .agg(count("line").alias("lines"), count("item").alias("items"))
        .groupBy(REFERENCE_COLUMN)
        .agg(
            F.sum("lines").alias("n_lines"),
            F.sum("items").alias("n_items"),
            expr(
                "if(every(lines = items), 'already_promoted', 'different_lines') AS verdict"
            ),
        )
    )
    return orders.selectExpr(REFERENCE_COLUMN, "order_number AS order_id").join(
        comparison, REFERENCE_COLUMN
    )


def reconcile_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the units and amounts of processed staging lines against order items.

    Returns one row per mismatched payment reference and variant code. ``finding`` is ``no_order``,
    ``not_stored``, ``not_staged`` or ``differs``.
    """
    tables = open_tables(spark, data_dir)
    lines = _normalize_line_keys(tables["order_entry"].filter("processed"))
    orders = materialize(_find_orders_by_payment(lines, tables))
    sources = {"staged": lines, "stored": _get_items_with_variant_codes(orders, tables)}
    prefixed_dfs = (
        df.select(
            REFERENCE_COLUMN,
            "code",
            col("quantity").alias(f"{source}_units"),
            line_amount().alias(f"{source}_amount"),
        )
        for source, df in sources.items()
    )
    mismatches = (
        union_all(prefixed_dfs, fill_missing=True)
        .groupBy(REFERENCE_COLUMN, "code")
        .agg(
            *(
                coalesce_zero(F.sum(f"{source}_units")).alias(f"{source}_units")
                for source in sources
            ),
            *(
                total_amount(f"{source}_amount").alias(f"{source}_amount")
                for source in sources
            ),
        )
        .filter("staged_units != stored_units OR staged_amount != stored_amount")
    )
    finding = (
        when(isnull("order_key"), "no_order")
        .when(col("stored_units") == 0, "not_stored")
        .when(col("staged_units") == 0, "not_staged")
        .otherwise("differs")
    )
    return lookup_join(mismatches, orders, REFERENCE_COLUMN, "left").select(
        *mismatches.columns, finding.alias("finding")
    )


def double_entries(
    spark: SparkSession, data_dir: str, *, within_seconds: int = 60
) -> DataFrame:
    """Flag queued lines that duplicate a recently entered line, to avoid selling them twice.

    Lines match on payment reference, variant code, quantity and unit price. A line is returned if
    it was created at most ``within_seconds`` after the previous matching line, ``previous_id``.
    """
    lines = _get_normalized_queue(open_tables(spark, data_dir)).select(
        "id", *_DUPLICATE_KEY_COLUMNS, unix_micros("created_at").alias("micros")
    )
    lines_with_previous = with_previous_non_null(
        lines,
        {"previous": struct("id", "micros")},
        ["micros", "id"],
        _DUPLICATE_KEY_COLUMNS,
    )
    return lines_with_previous.selectExpr(
        "id",
        "previous.id AS previous_id",
        REFERENCE_COLUMN,
        "micros - previous.micros AS gap_micros",
    ).filter(col("gap_micros") <= within_seconds * MICROS_PER_SECOND)


def unknown_variant_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unknown variant codes in the queue with the closest valid code within edit distance 2.

    Matching is case-insensitive, and ties go to the first code in binary sort order. If there is no
    match, ``suggestion`` and ``distance`` are null.
    """
    tables = open_tables(spark, data_dir)
    suggestions = _suggest_variant_codes(_get_normalized_queue(tables), tables)
    return suggestions.selectExpr(
        "typed AS typed_code", "n_lines", "suggestion", "distance"
    )


def repair_queue(
    spark: SparkSession,
    data_dir: str,
    *,
    max_edits: int = 1,
    store_dir: str | None = None,
) -> DataFrame:
    """Correct unambiguous errors in the statuses and variant codes of unprocessed lines.

    A status is corrected if only its case or whitespace is wrong. An unknown code is replaced if it
    has a unique closest valid code within ``max_edits`` edits (at most 2). Returns the corrections,
    which are also appended to the ``queue_repairs`` table.
    """
    store = open_store(spark, store_dir, data_dir)
    changes = build_repair_changes(store, max_edits)
    store.commit(changes)
    return changes.append[REPAIR_LOG_TABLE]


def build_repair_changes(tables: Tables, max_edits: int = 1) -> Changes:
    """Build the changes for :func:`repair_queue`: the corrected lines and the repair log rows."""
    lines = get_unprocessed_lines(tables["order_entry"]).withColumn(
        "code", strip("variant_id")
    )
    unambiguous_matches = (
        _suggest_variant_codes(lines, tables)
        .filter(~col("is_tied") & (col("distance") <= max_edits))
        .selectExpr("typed AS code", "suggestion")
    )
    corrections = {
        "status": coalesce(normalize_status("status"), "status"),
        "variant_id": coalesce("suggestion", "variant_id"),
    }
    repaired_lines = lookup_join(
        lines, spool(unambiguous_matches), "code", "left"
    ).withColumns({"before": struct(*corrections), **corrections})
    stack_args = ", ".join(f"'{name}', before.{name}, {name}" for name in corrections)
    repair_log = materialize(
        repaired_lines.selectExpr(
            "id",
            f"stack({len(corrections)}, {stack_args}) AS (column_name, typed, repaired)",
        ).filter("typed != repaired")
    )
    staging_changes = build_unprocessed_replacement(
        repaired_lines.select(ORDER_ENTRY.columns)
    )
    return staging_changes | Changes(append={REPAIR_LOG_TABLE: repair_log})


def price_outliers(spark: SparkSession, data_dir: str, *, factor: int = 2) -> DataFrame:
    """Flag queued lines priced more than ``factor`` times above or below their product's median.

    Uses the exact lower median of the unit price across all the product's order items.
    """
    tables = open_tables(spark, data_dir)
    product_medians = lower_median(
        with_product_id(get_order_items(tables), tables),
        "unit_price",
        "product_id",
        "median_price",
    )
    medians_by_code = (
        get_variants(tables)
        .select("code", "product_id")
        .join(product_medians, "product_id")
    )
    price = col("unit_price")
    median = col("median_price")
    direction = when(price * factor < median, "low").when(
        price > median * factor, "high"
    )
    return (
        lookup_join(_get_normalized_queue(tables), medians_by_code, "code")
        .select(
            "id",
            "product_id",
            "unit_price",
            "median_price",
            direction.alias("direction"),
        )
        .filter("direction IS NOT NULL")
    )


def _normalize_line_keys(lines: DataFrame) -> DataFrame:
    return strip_keys(lines).withColumnRenamed("variant_id", "code")


def _get_normalized_queue(tables: Tables) -> DataFrame:
    return _normalize_line_keys(get_promotable_lines(tables["order_entry"]))


def _suggest_variant_codes(lines: DataFrame, tables: Tables) -> DataFrame:
    valid_codes = get_variants(tables).select("code")
    code_counts = lines.groupBy("code").count()
    unknown_codes = materialize(
        code_counts.join(valid_codes, "code", "left_anti").toDF("typed", "n_lines")
    )
    return unknown_codes.join(
        find_nearest_spellings(unknown_codes.select("typed"), valid_codes),
        "typed",
        "left",
    )


def _find_orders_by_payment(lines: DataFrame, tables: Tables) -> DataFrame:
    orders = get_orders_by_status(tables, ORDER_STATUSES).select(
        "order_key", "order_number", REFERENCE_COLUMN
    )
    return orders.join(lines.select(REFERENCE_COLUMN).distinct(), REFERENCE_COLUMN)


def _get_items_with_variant_codes(orders: DataFrame, tables: Tables) -> DataFrame:
    variant_codes = get_variants(tables).select("variant_key", "code")
    return lookup_join(
        lookup_join(get_order_items(tables), orders, "order_key"),
        variant_codes,
        "variant_key",
    )
