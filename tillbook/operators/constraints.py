"""Validate rows in the :mod:`.dumps` stacked format against :mod:`tillbook.schema` constraints.

Every check covers all ten tables at once and reports ``line_id``, ``table_name`` and
``column_name``. As in SQL, nulls satisfy check, unique and foreign key constraints.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from tillbook.functions.choices import lookup_by_key
from tillbook.operators.dumps import get_field_table_conditions, stacked_column_name
from tillbook.operators.joins import lookup_join, union_all
from tillbook.operators.json_lines import UNREADABLE
from tillbook.runtime import spool
from tillbook.schema import STORED_TABLES, Field, Table

_LOCATION_COLUMNS = ("line_id", "table_name", "column_name")
_VALUE_KEY_COLUMNS = ["table_name", "column_name", "value"]

# For each field, the SQL condition under which a row violates its constraint.
_NOT_NULL_VIOLATION_SQL = {
    field: f"{table_condition} AND {stacked_column_name(field)} IS NULL"
    + (" AND NOT omits_id" if field.name == "id" else "")
    for field, table_condition in get_field_table_conditions(
        lambda field: not field.nullable
    ).items()
}
_CHECK_VIOLATION_SQL = {
    field: f"{table_condition} AND NOT ({field.check})"
    for field, table_condition in get_field_table_conditions(
        lambda field: field.check
    ).items()
}
_FOREIGN_KEYS = get_field_table_conditions(lambda field: field.parent)


def find_missing_values(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return NOT NULL violations, including the ``extra_columns`` of each violating row."""
    return _find_violations(df, _NOT_NULL_VIOLATION_SQL, *extra_columns)


def is_used_in_checks(field: Field) -> bool:
    """Return whether :func:`find_check_violations` reads the field's column."""
    return any(
        field.name in checked_field.check.split()
        for checked_field in _CHECK_VIOLATION_SQL
    )


def find_check_violations(df: DataFrame) -> DataFrame:
    """Return CHECK violations: out-of-range values, out-of-order dates and invalid statuses."""
    return _find_violations(df, _CHECK_VIOLATION_SQL)


def row_level_violation() -> Column:
    """Return the row-level violation type: ``unreadable``, ``required``, ``check`` or null."""
    return (
        when(~col("is_readable"), UNREADABLE)
        .when(_violates_any_rule(_NOT_NULL_VIOLATION_SQL), "required")
        .when(_violates_any_rule(_CHECK_VIOLATION_SQL), "check")
    )


def find_unique_violations(df: DataFrame) -> DataFrame:
    """Return all duplicates in unique columns, with count ``n_sharing`` and ``first_line_id``."""
    values_df = _cells(
        df, get_field_table_conditions(lambda field: field.unique), "string"
    )
    duplicates_df = (
        values_df.groupBy(_VALUE_KEY_COLUMNS)
        .agg(count("*").alias("n_sharing"), F.min("line_id").alias("first_line_id"))
        .filter("n_sharing > 1")
    )
    return lookup_join(values_df, duplicates_df, _VALUE_KEY_COLUMNS).select(
        *_LOCATION_COLUMNS, "n_sharing", "first_line_id"
    )


def find_foreign_key_violations(child_df: DataFrame, parent_df: DataFrame) -> DataFrame:
    """Return foreign keys in ``child_df`` whose value, ``missing_id``, is not in ``parent_df``."""
    parent_table = lookup_by_key(
        col("column_name"), {key.name: key.parent for key in _FOREIGN_KEYS}
    )
    foreign_keys_df = _cells(child_df, _FOREIGN_KEYS, "bigint").withColumn(
        "parent", parent_table
    )
    parent_ids_df = (
        parent_df.filter(col("table_name").isin([key.parent for key in _FOREIGN_KEYS]))
        .selectExpr("table_name AS parent", "id AS value")
        .distinct()
    )
    unmatched_df = lookup_join(
        foreign_keys_df, parent_ids_df, ["parent", "value"], "left_anti"
    )
    return unmatched_df.selectExpr(*_LOCATION_COLUMNS, "value AS missing_id")


def find_constraint_conflicts(
    valid_df: DataFrame, stored_df: DataFrame | None = None
) -> DataFrame:
    """Return ``line_id`` and ``fault`` of the rows to reject so the rest satisfy all constraints.

    A row is a ``duplicate`` if an earlier line, or a ``stored_df`` row with a different id, has one
    of its unique values. Otherwise it is an ``orphan`` if its parent is neither stored nor
    accepted, so rejections cascade from a product to its variants and their items. ``valid_df`` is
    scanned repeatedly and should be partitioned by ``table_name``.
    """
    duplicates_df = (
        find_unique_violations(valid_df)
        .filter("line_id > first_line_id")
        .select("line_id")
    )
    if stored_df is not None:
        duplicates_df = duplicates_df.union(
            _find_stored_unique_conflicts(valid_df, stored_df)
        )
    rejected_dfs = [_label_violations("duplicate", duplicates_df)]
    for tables in _group_tables_by_dependency_level()[1:]:
        remaining_df = valid_df.join(union_all(rejected_dfs), "line_id", "left_anti")
        reference_df = (
            remaining_df
            if stored_df is None
            else union_all([remaining_df, stored_df], fill_missing=True)
        )
        parent_tables = [
            key.parent for table in tables for key in table.fields if key.parent
        ]
        orphans_df = find_foreign_key_violations(
            remaining_df.filter(
                col("table_name").isin([table.name for table in tables])
            ),
            reference_df.filter(col("table_name").isin(parent_tables)),
        )
        rejected_dfs.append(_label_violations("orphan", orphans_df))
    return union_all(rejected_dfs)


def _find_stored_unique_conflicts(df: DataFrame, stored_df: DataFrame) -> DataFrame:
    unique_fields = get_field_table_conditions(
        lambda field: field.unique and field.name != "id"
    )
    stored_values_df = _cells(stored_df, unique_fields, "string").select(
        *_VALUE_KEY_COLUMNS, col("id").alias("owner")
    )
    matched_df = lookup_join(
        _cells(df, unique_fields, "string"), stored_values_df, _VALUE_KEY_COLUMNS
    )
    return matched_df.filter("id != owner").select("line_id")


def _find_violations(
    df: DataFrame, rules: Mapping[Field, str], *extra_columns: str
) -> DataFrame:
    violated_columns_sql = ", ".join(
        f"if({rule}, '{field.name}', NULL)" for field, rule in rules.items()
    )
    invalid_df = df.filter(col("is_readable") & _violates_any_rule(rules))
    return invalid_df.selectExpr(
        "line_id",
        "table_name",
        f"explode(array_compact(array({violated_columns_sql}))) AS column_name",
        *extra_columns,
    )


def _violates_any_rule(rules: Mapping[Field, str]) -> Column:
    return expr(" OR ".join(rules.values()))


def _cells(df: DataFrame, fields: Mapping[Field, str], sql_type: str) -> DataFrame:
    """Unpivot the given fields into one row per non-null ``value``."""
    stack_args = ", ".join(
        f"'{field.name}', if({table_condition}, {sql_type}({stacked_column_name(field)}), NULL)"
        for field, table_condition in fields.items()
    )
    stack_sql = f"stack({len(fields)}, {stack_args}) AS (column_name, value)"
    return df.selectExpr("line_id", "table_name", "id", stack_sql).filter(
        "value IS NOT NULL"
    )


def _label_violations(violation_type: str, violations_df: DataFrame) -> DataFrame:
    return spool(
        violations_df.select("line_id", lit(violation_type).alias("fault")).distinct()
    )


def _group_tables_by_dependency_level() -> list[list[Table]]:
    """Group the tables in topological order, so a table's parents are all in earlier groups."""
    depths: dict[str, int] = {}
    for table in STORED_TABLES:
        parent_depths = [depths[field.parent] for field in table.fields if field.parent]
        depths[table.name] = max(parent_depths, default=-1) + 1
    return [
        [table for table in STORED_TABLES if depths[table.name] == level]
        for level in range(max(depths.values()) + 1)
    ]
