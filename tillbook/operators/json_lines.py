"""Parse, profile and edit JSON lines whose fields can be of any type."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    from_json,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substr,
    to_json,
    when,
)

from tillbook.functions.cells import JSON_TYPES, variant_to_cell, get_variant_kind
from tillbook.functions.choices import lookup_by_key

UNREADABLE = "unreadable"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
# Spark's parser ignores trailing content after the first JSON value. To detect it, wrap the body in
# an array whose second element must be a sentinel: an object containing the body's hash.
_BODY_WITH_SENTINEL_SQL = (
    """concat('{"list":[', body, ',{"_seal":', xxhash64(body), '}]}')"""
)
_IS_SINGLE_VALUE_SQL = """
    parsed.broken IS NULL AND try_cast(get(parsed.list, 1)['_seal'] AS bigint) = xxhash64(body)
"""
_STRING_REGEX = r'"(?:[^"\\]++|\\.)*+"'
_COMMA_DELIMITED_REGEX = rf'(?:[^,"]++|{_STRING_REGEX})++'
# Fast path: a single regex matches members whose values are nested at most two levels deep.
_FLAT_VALUE_REGEX = rf'[\[{{](?:[^"\[\]{{}}]++|{_STRING_REGEX})*+[\]}}]'
_NESTED_VALUE_REGEX = (
    rf'[\[{{](?:[^"\[\]{{}}]++|{_STRING_REGEX}|{_FLAT_VALUE_REGEX})*+[\]}}]'
)
_SHALLOW_MEMBER_REGEX = rf'(?:[^,"\[\]{{}}]++|{_STRING_REGEX}|{_NESTED_VALUE_REGEX})++'


def with_parsed_fields(
    lines_df: DataFrame, field_names: Iterable[str] | None = None
) -> DataFrame:
    """Parse ``body`` into ``fields``, a map of variants, or null unless it is one JSON object.

    If ``field_names`` is given, ``fields`` is a struct of only those fields, which is faster.
    """
    if field_names is None:
        element_type = "map<string, variant>"
    else:
        element_type = f"struct<{', '.join(f'{name}: variant' for name in [*field_names, '_seal'])}>"
    schema = f"list array<{element_type}>, broken string"
    parsed = from_json(expr(_BODY_WITH_SENTINEL_SQL), schema, _STRICT_JSON_OPTIONS)
    # explode() keeps the optimizer from inlining the JSON parsing into every downstream filter.
    fields_sql = (
        f"explode(array(if({_IS_SINGLE_VALUE_SQL}, parsed.list[0], NULL))) AS fields"
    )
    return lines_df.withColumn("parsed", parsed).selectExpr(
        *lines_df.columns, fields_sql
    )


def is_json_object() -> Column:
    """Return whether a line's body is a single JSON object."""
    return col("fields").isNotNull()


def field(name: str) -> Column:
    """Return a field as a variant, or SQL null if the field is missing."""
    return col("fields")[name]


def get_cell(name: str) -> Column:
    """Return one of a line's ``fields`` as a cell, a struct of ``kind`` and ``text``."""
    return variant_to_cell(field(name))


def get_number_cell(name: str) -> Column:
    """Like :func:`get_cell`, but preserve the original digits of numbers parsed as doubles."""
    member = get(
        F.filter(
            _extract_members(), lambda text: text.rlike(_member_name_regex([name]))
        ),
        0,
    )
    raw_text = regexp_extract(member, r"([^\s:]++)\s*+\z", 1)
    kind = get_cell(name)["kind"]
    text = get_cell(name)["text"]
    exact_text = when(kind == "DOUBLE", raw_text).otherwise(text)
    return struct(kind.alias("kind"), exact_text.alias("text"))


def set_json_fields(values: Mapping[str, Column]) -> Column:
    """Set fields at the end of a valid JSON ``body``, preserving the exact text of all others."""
    unchanged_members = F.filter(
        _extract_members(), lambda member: ~member.rlike(_member_name_regex(values))
    )
    updates_json = to_json(
        struct(*(value.alias(name) for name, value in values.items()))
    )
    return concat(
        lit("{"), concat_ws(",", unchanged_members, substr(updates_json, lit(2)))
    )


def _extract_members() -> Column:
    """Extract the raw text of each top-level ``"name": value`` member of a valid JSON ``body``."""
    inner_text = regexp_extract("body", r"(?s)\{(.*)\}", 1)

    def append_token(acc: Column, token: Column) -> Column:
        """Append a comma-delimited token, starting a new member only if brackets are balanced."""
        brackets = regexp_replace(token, rf'{_STRING_REGEX}|[^"\[\]{{}}]++', "")
        depth = (
            acc["depth"] + length(brackets) - 2 * regexp_count(brackets, lit(r"[\]}]"))
        )
        # Valid JSON never contains a raw NUL character, so it is a safe member separator.
        separator = when(acc["depth"] == 0, "\0").otherwise(",")
        return struct(
            concat(acc["text"], separator, token).alias("text"), depth.alias("depth")
        )

    tokens = regexp_extract_all(inner_text, lit(_COMMA_DELIMITED_REGEX), 0)
    initial = struct(lit("").alias("text"), lit(0).alias("depth"))
    nested_members = array_remove(
        split(aggregate(tokens, initial, append_token)["text"], r"\x00\s*"), ""
    )
    shallow_members = regexp_extract_all(
        inner_text, lit(rf"\s*+({_SHALLOW_MEMBER_REGEX})"), 1
    )
    return when(
        inner_text.rlike(rf"\A(?:{_SHALLOW_MEMBER_REGEX}|,)*+\z"), shallow_members
    ).otherwise(nested_members)


def _member_name_regex(names: Iterable[str]) -> str:
    """Build a regex for members with these names, even if Unicode-escaped in the JSON.

    The names must not contain regex metacharacters.
    """
    name_patterns = (
        "".join(rf"(?:{c}|\\u(?i:{ord(c):04x}))" for c in name) for name in names
    )
    return rf'\A"(?:{"|".join(name_patterns)})"'


def profile_fields(lines_df: DataFrame) -> DataFrame:
    """Count lines by sheet, top-level field and JSON type."""
    values_df = with_parsed_fields(lines_df).select(
        "sheet",
        "line_id",
        expr(
            "explode(coalesce(fields, map('', CAST(NULL AS variant)))) AS (field, value)"
        ),
    )
    json_type = coalesce(
        lookup_by_key(get_variant_kind(col("value")), JSON_TYPES), lit(UNREADABLE)
    )
    return values_df.groupBy("sheet", "field", json_type.alias("json_type")).agg(
        count("*").alias("n_lines"), F.min("line_id").alias("first_line_id")
    )
