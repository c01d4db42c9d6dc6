"""Bulk load, upsert, reset, compaction and publishing jobs for the ten store tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from tillbook.functions.choices import lookup_by_key
from tillbook.operators import constraints
from tillbook.operators.dumps import (
    LOAD_TIME,
    get_field_table_conditions,
    fill_omitted_from_stored,
    stack_dump,
    stack_tables,
    unstack,
    assign_missing_ids,
    with_omitted_fields,
)
from tillbook.operators.joins import lookup_join, union_all
from tillbook.operators.json_lines import UNREADABLE
from tillbook.operators.status import compute_table_sizes, compute_table_totals
from tillbook.runtime import (
    JobError,
    map_concurrently,
    new_run_dir,
    run_concurrently,
    spool,
)
from tillbook.schema import TABLE_NAMES, Tables
from tillbook.sources.exports import read_export
from tillbook.sources.store import (
    Changes,
    create_store,
    open_store,
    open_tables,
    write_tables,
)

# The tables that each access role may read.
_CATALOG_TABLES = ("product_categories", "products", "product_variants")
VISIBLE_TABLES = {
    "anon": _CATALOG_TABLES,
    "authenticated": (*_CATALOG_TABLES, "customers", "shop_orders", "order_items"),
    "service_role": TABLE_NAMES,
}


def load_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = LOAD_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Bulk-load the export's dump sheets into a new store, filling in defaults and missing ids.

    Constraints are not enforced, and only malformed lines go to the ``quarantine`` table. Returns
    each loaded line's ``id`` and its values for the columns that have defaults.
    """
    store = create_store(spark, output_dir)
    parse_error = when(~col("is_readable"), UNREADABLE)
    dump_df = assign_missing_ids(
        _materialize_dump(spark, data_dir, now, fault=parse_error)
    )
    valid_df = dump_df.filter("fault IS NULL")
    store.commit(_build_load_changes(valid_df, dump_df))
    default_fields = get_field_table_conditions(lambda field: field.default is not None)
    return valid_df.select(
        "line_id", "table_name", "id", *dict.fromkeys(f.name for f in default_fields)
    )


def load_with_constraints(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = LOAD_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the dump sheets into a new store, enforcing all constraints.

    Invalid rows and their dependent rows go to the ``quarantine`` table. Returns each line's
    ``outcome``: ``loaded``, ``unreadable``, ``required``, ``check``, ``duplicate`` or ``orphan``.
    """
    store = create_store(spark, output_dir)
    dump_df = _materialize_dump(
        spark, data_dir, now, fault=constraints.row_level_violation()
    )
    with_ids_df, conflicts_df = run_concurrently(
        spark,
        lambda: assign_missing_ids(dump_df),
        lambda: constraints.find_constraint_conflicts(dump_df.filter("fault IS NULL")),
    )
    valid_df = with_ids_df.filter("fault IS NULL").join(
        conflicts_df, "line_id", "left_anti"
    )
    checked_df = _with_conflicts(dump_df, conflicts_df)
    store.commit(_build_load_changes(valid_df, checked_df))
    return checked_df.selectExpr(
        "line_id", "table_name", "coalesce(fault, 'loaded') AS outcome"
    )


def merge_dump(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = LOAD_TIME,
    store_dir: str | None = None,
) -> DataFrame:
    """Upsert manually edited dump sheets, such as new products, prices or split rules, into a store.

    Every line must specify an id. If the id exists, only the fields present on the line are
    updated; otherwise the row is inserted with defaults for the omitted fields. The merged rows are
    validated as in :func:`load_with_constraints`, so all constraints are preserved, and only the
    first line per id is considered. Accepted lines have the ``outcome`` ``updated`` or
    ``inserted``. The merge is idempotent: reapplying the same lines leaves their rows unchanged.
    """
    store = open_store(spark, store_dir, data_dir)
    existing_df = stack_tables(store)
    edits_df = spool(
        with_omitted_fields(stack_dump(read_export(spark, data_dir), now=now)).drop(
            "body"
        )
    )
    merge_keys = ["table_name", "id"]
    first_lines_df = spool(
        edits_df.groupBy(merge_keys).agg(F.min("line_id").alias("first_line_id"))
    )
    merged_df = fill_omitted_from_stored(
        lookup_join(edits_df, first_lines_df, merge_keys, "left"),
        existing_df.join(first_lines_df, merge_keys, "left_semi"),
    )
    violation = coalesce(
        when(col("omits_id"), "required"),
        constraints.row_level_violation(),
        when(col("line_id") > col("first_line_id"), "duplicate"),
    )
    staged_df = spool(merged_df.withColumn("fault", violation), "table_name")
    checked_df = _with_conflicts(
        staged_df,
        constraints.find_constraint_conflicts(
            staged_df.filter("fault IS NULL"), existing_df
        ),
    )
    store.commit(_build_merge_changes(store, checked_df.filter("fault IS NULL")))
    outcome_expr = "coalesce(fault, if(is_stored, 'updated', 'inserted')) AS outcome"
    return checked_df.selectExpr("line_id", "table_name", outcome_expr)


def reset_tables(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Overwrite a store with a copy of the ten baseline tables in ``data_dir``.

    The reset is one atomic commit, so an interrupted run changes nothing and is safe to retry. The
    store's streams restart from the beginning afterwards. Returns each table's ``row_count``,
    ``min_id`` and the ``next_id`` that an insert would be assigned.
    """
    baseline = open_tables(spark, data_dir)
    replacements = {name: baseline[name] for name in TABLE_NAMES}
    return compute_table_sizes(
        open_store(spark, store_dir).emptied().commit(Changes(replacements)),
        TABLE_NAMES,
    )


def compact_store(spark: SparkSession, *, store_dir: str) -> DataFrame:
    """Compact each table of a store into one folder of evenly sized files, preserving all rows.

    This keeps reads fast after many appends. The new version references no older folder, so the
    seed and earlier versions' folders can be archived once all downstream streams have caught up.
    """
    store = open_store(spark, store_dir)
    if not store.version:
        raise JobError(f"{store.folder.uri} is not a store.")
    rebalanced_tables = {name: df.hint("rebalance") for name, df in store.items()}
    compacted_store = store.commit(Changes(replace=rebalanced_tables))
    counts_df = compute_table_totals(
        compacted_store, {name: (name, lit(1)) for name in compacted_store}
    )
    return counts_df.unpivot([], counts_df.columns, "table_name", "row_count")


def publish_for_roles(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish an extract of the ten tables per access role, leaving restricted tables empty.

    Each extract is a full copy in a plain folder, so folder permissions control access. Returns the
    size of every published table, read back from the output.
    """
    tables = open_tables(spark, data_dir)
    output_root = output_dir or new_run_dir(spark, "extracts")

    def publish_extract(role: str) -> DataFrame:
        visible_names = VISIBLE_TABLES[role]
        role_tables = {
            name: tables[name].filter(lit(name in visible_names))
            for name in TABLE_NAMES
        }
        extract = write_tables(spark, role_tables, f"{output_root}/{role}")
        column_counts = {name: len(extract[name].columns) for name in TABLE_NAMES}
        return compute_table_sizes(extract, TABLE_NAMES).select(
            lit(role).alias("role_name"),
            "table_name",
            col("table_name").isin(*visible_names).alias("visible"),
            "row_count",
            lookup_by_key(col("table_name"), column_counts).alias("column_count"),
        )

    return union_all(map_concurrently(spark, publish_extract, VISIBLE_TABLES))


def _materialize_dump(
    spark: SparkSession, data_dir: str, now: datetime, fault: Column
) -> DataFrame:
    """Parse the dump once and partition it by table, so each table scans only its own rows."""
    dump_df = stack_dump(read_export(spark, data_dir), now=now)
    return spool(dump_df.withColumn("fault", fault).drop("fields"), "table_name")


def _build_load_changes(valid_df: DataFrame, checked_df: DataFrame) -> Changes:
    quarantine_df = checked_df.filter("fault IS NOT NULL").selectExpr(
        "line_id", "table_name", "body", "fault AS reason"
    )
    return Changes(replace={**unstack(valid_df), "quarantine": quarantine_df})


def _with_conflicts(df: DataFrame, conflicts_df: DataFrame) -> DataFrame:
    joined_df = df.join(conflicts_df.toDF("line_id", "conflict"), "line_id", "left")
    return joined_df.withColumn("fault", coalesce("fault", "conflict"))


def _build_merge_changes(tables: Tables, edits_df: DataFrame) -> Changes:
    """Build changes that append to insert-only tables and rewrite only tables with updates."""
    upserts = unstack(edits_df)
    inserts = unstack(edits_df.filter("NOT is_stored"))
    affected_tables = edits_df.groupBy("table_name").agg(bool_or("is_stored")).collect()
    updated_names = [name for name, has_updates in affected_tables if has_updates]
    return Changes(
        replace={
            name: tables[name]
            .join(upserts[name], "id", "left_anti")
            .unionByName(upserts[name])
            for name in updated_names
        },
        arrived={name: inserts[name] for name in updated_names},
        append={
            name: upserts[name]
            for name, has_updates in affected_tables
            if not has_updates
        },
    )
