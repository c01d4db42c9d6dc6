"""Parse the export's dump sheets: hand-edited copies of the ten tables, one JSON object per row.

A value is valid if it has the JSON type that its column expects and is within the column's range.
Decimals are first rounded half-up to their scale. Invalid values are read as null.

The rows of all tables are *stacked* (unioned) in one DataFrame, so a single scan covers them all.
It has ``line_id``, ``table_name`` and the columns of every table, null where the row's table does
not have the column.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, struct, when

from tillbook.functions.cells import ISO_DATE_PATTERN, ISO_TIME_PATTERN
from tillbook.functions.choices import lookup_by_key
from tillbook.functions.dates import AS_OF, utc_midnight
from tillbook.functions.numbers import coalesce_zero
from tillbook.operators.joins import lookup_join, union_all
from tillbook.operators.json_lines import with_parsed_fields
from tillbook.operators.ordering import with_row_number
from tillbook.schema import (
    PRODUCT_VARIANTS,
    STORED_TABLES,
    InsertTimeDefault,
    Field,
    Tables,
)

FieldPredicate = Callable[[Field], object]

LOAD_TIME = utc_midnight(AS_OF)

_UTC_OFFSET_REGEX = "(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)"
_DATETIME_REGEXES = {
    "date": ISO_DATE_PATTERN,
    "timestamp": f"{ISO_DATE_PATTERN}[T ]{ISO_TIME_PATTERN}{_UTC_OFFSET_REGEX}",
}
_JSON_TYPE_PREDICATES = {
    "bigint": "= 'BIGINT'",
    "int": "= 'BIGINT'",
    "decimal": "RLIKE '^(BIGINT|DECIMAL|DOUBLE)'",
    "boolean": "= 'BOOLEAN'",
    "string": "= 'STRING'",
}


def stacked_column_name(field: Field) -> str:
    """Return a field's stacked column name, keeping variant ids separate from variant codes."""
    return "variant_key" if field.parent == PRODUCT_VARIANTS.name else field.name


def get_field_table_conditions(predicate: FieldPredicate) -> dict[Field, str]:
    """Map each distinct matching field to a SQL condition selecting the tables that have it."""
    tables_by_field = defaultdict(list)
    for table in STORED_TABLES:
        for field in filter(predicate, table.fields):
            tables_by_field[field].append(f"'{table.name}'")
    return {
        field: f"table_name IN ({', '.join(names)})"
        for field, names in tables_by_field.items()
    }


def stack_dump(
    export_df: DataFrame,
    predicate: FieldPredicate = lambda field: True,
    now: datetime | None = LOAD_TIME,
) -> DataFrame:
    """Stack the dump columns matching ``predicate``, with ``body``, ``fields`` and ``is_readable``.

    A missing field gets its default as of ``now``, or no default if ``now`` is None. Explicit nulls
    are preserved. ``omits_id`` flags lines without an id field.
    """
    table_conditions = get_field_table_conditions(predicate)
    cases_by_column = defaultdict(list)
    for field, table_condition in table_conditions.items():
        variant_sql = f"cells.{field.name}"
        value_sql = _safe_cast_sql(variant_sql, field.type)
        if now is not None and field.default is not None:
            value_sql = f"if({variant_sql} IS NULL AND cells IS NOT NULL, {_default_value_sql(field, now)}, {value_sql})"
        cases_by_column[stacked_column_name(field)].append(
            f"WHEN {table_condition} THEN {value_sql}"
        )
    columns_sql = ", ".join(
        f"CASE {' '.join(cases)} END AS {name}"
        for name, cases in cases_by_column.items()
    )
    dump_df = export_df.filter(
        col("sheet").isin([table.name for table in STORED_TABLES])
    )
    field_names = sorted({"id", *(field.name for field in table_conditions)})
    return with_parsed_fields(
        dump_df.withColumnRenamed("sheet", "table_name"), field_names
    ).selectExpr(
        "*",
        "fields IS NOT NULL AS is_readable",
        "fields IS NOT NULL AND fields.id IS NULL AS omits_id",
        # As plain columns, these expressions would generate a method over the JVM's size limit.
        f"inline(transform(array(fields), cells -> struct({columns_sql})))",
    )


def stack_tables(tables: Tables) -> DataFrame:
    """Union the ten stored tables in the :func:`stack_dump` format, using ``id`` as ``line_id``."""
    table_dfs = (
        tables[table.name].selectExpr(
            "id AS line_id",
            f"'{table.name}' AS table_name",
            "true AS is_readable",
            "false AS omits_id",
            *(
                f"{field.name} AS {stacked_column_name(field)}"
                for field in table.fields
            ),
        )
        for table in STORED_TABLES
    )
    return union_all(table_dfs, fill_missing=True)


def unstack(stacked_df: DataFrame) -> Tables:
    """Split ``stacked_df``, which should be partitioned by ``table_name``, into the ten tables."""
    return {
        table.name: stacked_df.filter(col("table_name") == table.name).selectExpr(
            *(f"{stacked_column_name(field)} AS {field.name}" for field in table.fields)
        )
        for table in STORED_TABLES
    }


def with_omitted_fields(dump_df: DataFrame) -> DataFrame:
    """Replace ``fields`` in a full stacked dump with ``omits``, a struct of missing-field flags."""
    field_names = dict.fromkeys(
        field.name for field in get_field_table_conditions(lambda field: True)
    )
    omitted_flags = struct(
        *(isnull(f"fields.{name}").alias(name) for name in field_names)
    )
    return dump_df.withColumn("omits", omitted_flags).drop("fields")


def fill_omitted_from_stored(edits_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Fill each edit's omitted fields from its stored row, if any, and add ``is_stored``."""
    existing_df = stored_df.select("table_name", "id", struct("*").alias("old"))
    is_stored = isnotnull("old")
    filled_columns = {
        stacked_column_name(field): when(
            is_stored & col(f"omits.{field.name}"),
            col(f"old.{stacked_column_name(field)}"),
        ).otherwise(col(stacked_column_name(field)))
        for field in get_field_table_conditions(lambda field: field.name != "id")
    }
    joined_df = lookup_join(edits_df, existing_df, ["table_name", "id"], "left")
    return joined_df.withColumns({**filled_columns, "is_stored": is_stored}).drop(
        "old", "omits"
    )


def assign_missing_ids(df: DataFrame) -> DataFrame:
    """Assign sequential ids after each table's maximum to lines that omit ``id``, in file order."""
    table_stats_df = df.groupBy("table_name").agg(
        coalesce_zero(F.max("id")), count_if("omits_id")
    )
    # Number the rows globally, then offset them to each table's next id.
    offsets = {table.name: 0 for table in STORED_TABLES}
    n_preceding = 0
    for table_name, max_id, n_omitted in sorted(table_stats_df.collect()):
        offsets[table_name] = max_id - n_preceding
        n_preceding += n_omitted
    numbered_df = with_row_number(
        df.filter("omits_id"), "id", ["table_name", "line_id"]
    )
    assigned_df = numbered_df.withColumn(
        "id", col("id") + lookup_by_key(col("table_name"), offsets)
    )
    return df.filter("NOT omits_id").unionByName(assigned_df)


def _safe_cast_sql(variant_sql: str, sql_type: str) -> str:
    """Build SQL that casts a variant to ``sql_type``, returning null for invalid values."""
    if sql_type not in _DATETIME_REGEXES:
        type_predicate = _JSON_TYPE_PREDICATES[sql_type.partition("(")[0]]
        return f"if(schema_of_variant({variant_sql}) {type_predicate}, try_cast({variant_sql} AS {sql_type}), NULL)"
    text_sql = rf"regexp_extract(try_cast({variant_sql} AS string), r'\A{_DATETIME_REGEXES[sql_type]}\z', 0)"
    if sql_type == "timestamp":
        # Spark only parses a UTC offset if the time includes seconds.
        text_sql = f"regexp_replace({text_sql}, '(?<=[T ]..:..)(?!:)', ':00')"
    return f"try_cast({text_sql} AS {sql_type})"


def _default_value_sql(field: Field, now: datetime) -> str:
    if now.tzinfo is None:
        raise ValueError("The load time needs a time zone.")
    now_utc = now.astimezone(timezone.utc)
    time_defaults = {
        InsertTimeDefault.NOW: now_utc.isoformat(),
        InsertTimeDefault.TODAY: now_utc.date().isoformat(),
    }
    return f"CAST('{time_defaults.get(field.default, field.default)}' AS {field.type})"
