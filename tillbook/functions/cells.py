"""Parsing and validation of loosely typed values exported from spreadsheet-like stores.

A *cell* is a struct of ``kind`` and ``text``. ``kind`` is Spark's base type name for the JSON
value, or null for a missing field. ``text`` is the content of a string, null for a JSON null, and
the JSON text of any other value. These functions never raise on invalid values.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    struct,
    substring_index,
    try_variant_get,
    upper,
    when,
)

from tillbook.functions.text import has_markup, is_unsafe, strip
from tillbook.schema import PRICE_TYPE

JSON_TYPES = {
    "STRING": "string",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "object",
    "VOID": "null",
}
NUMBER_KINDS = tuple(
    kind for kind, json_type in JSON_TYPES.items() if json_type == "number"
)

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
ISO_DATE_PATTERN = _YEAR_PATTERN + "-[0-9]{2}-[0-9]{2}"
HOUR_MINUTE_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
ISO_TIME_PATTERN = HOUR_MINUTE_PATTERN + "(?::[0-5][0-9](?:[.][0-9]+)?)?"
_DATE_PATTERNS = {
    "datetime": f"{ISO_DATE_PATTERN}[T ]{ISO_TIME_PATTERN}(?:Z|[+-]{HOUR_MINUTE_PATTERN})?",
    "date": _YEAR_PATTERN + "-[0-9]{1,2}-[0-9]{1,2}",
    "compact": _YEAR_PATTERN + "[0-9]{4}",
}


class ValidationResult(NamedTuple):
    """A typed value, or a null value with an error code in ``problem``."""

    value: Column
    problem: Column


class ParseResult(NamedTuple):
    """A parsed value and its source format, or null and ``invalid`` if no format matches."""

    value: Column
    form: Column


def get_variant_kind(value: Column) -> Column:
    """Return a variant's base type name, without precision, element types or fields."""
    return substring_index(substring_index(schema_of_variant(value), "<", 1), "(", 1)


def variant_to_cell(value: Column) -> Column:
    """Convert a variant to a cell struct."""
    return struct(
        get_variant_kind(value).alias("kind"), value.try_cast("string").alias("text")
    )


def extract_string(cell: Column) -> Column:
    """Return the cell's content if it is a string, otherwise null."""
    return when(cell["kind"] == "STRING", cell["text"])


def extract_number_text(cell: Column) -> Column:
    """Return the cell's JSON text if it is a number, otherwise null."""
    return when(cell["kind"].isin(*NUMBER_KINDS), cell["text"])


def screen_text(cell: Column) -> ValidationResult:
    """Trim text, or reject it as ``not_text``, ``unsafe`` or ``markup``. Null is valid."""
    text = cell["text"]
    error_code = (
        when(~cell["kind"].isin("STRING", "VOID"), "not_text")
        .when(is_unsafe(text), "unsafe")
        .when(has_markup(text), "markup")
    )
    return ValidationResult(when(error_code.isNull(), strip(text)), error_code)


def parse_quantity(cell: Column) -> ValidationResult:
    """Parse a positive 32-bit integer, or reject the cell as ``not_integer`` or ``not_positive``.

    The number 3.7 is truncated to 3, but the string ``"3.7"`` is rejected as ``not_integer``.
    """
    number_text = extract_number_text(cell)
    quantity = coalesce(
        when(upper(number_text).contains("E"), _extract_integer_part(number_text))
        .otherwise(substring_index(number_text, ".", 1))
        .try_cast("int"),
        regexp_extract(strip(extract_string(cell)), _INTEGER_PATTERN, 0).try_cast(
            "int"
        ),
    )
    error_code = when(quantity.isNull(), "not_integer").when(
        quantity < 1, "not_positive"
    )
    return ValidationResult(when(quantity >= 1, quantity), error_code)


def _extract_integer_part(number_text: Column) -> Column:
    """Return the integer part of a number in scientific notation, or null if over ten digits."""
    mantissa, exponent = (
        substring_index(upper(number_text), "E", count) for count in (1, -1)
    )
    digits = regexp_replace(mantissa, r"\A[-0.]+|\.", "")
    n_decimals = length(regexp_extract(mantissa, r"\.(.*)", 1))
    n_int_digits = length(digits) - n_decimals + exponent.try_cast("double")
    sign = when(number_text.startswith("-"), "-").otherwise("")
    int_part = concat(
        sign, left(concat(digits, lit("0" * 10)), n_int_digits.try_cast("int"))
    )
    return when((digits == "") | (n_int_digits <= 0), "0").when(
        n_int_digits <= 10, int_part
    )


def parse_price(cell: Column) -> ValidationResult:
    """Parse a price, or reject the cell as ``not_number`` or ``negative``.

    Prices are rounded to cents, half away from zero. The sign is checked after rounding, so -0.004
    becomes 0.00.
    """
    price_text = regexp_extract(strip(cell["text"]), _DECIMAL_PATTERN, 0)
    # Check the magnitude as a double first to avoid decimal arithmetic on values like 1e-999999999.
    magnitude = F.abs(price_text.try_cast("double"))
    price = when(magnitude < 1e-3, lit(0).cast(PRICE_TYPE)).when(
        magnitude < 1e9, price_text.try_cast(PRICE_TYPE)
    )
    error_code = when(price.isNull(), "not_number").when(price < 0, "negative")
    return ValidationResult(when(price >= 0, price), error_code)


def parse_date(cell: Column) -> ParseResult:
    """Parse a calendar date in ``date``, ``compact`` or ``datetime`` format.

    Only the date part is read, so UTC offsets and the session time zone cannot shift the date.
    """
    text = extract_string(cell)
    format_name = coalesce(
        *(
            when(text.rlike(rf"\A{pattern}\z"), name)
            for name, pattern in _DATE_PATTERNS.items()
        )
    )
    date_part = regexp_extract(text, r"\A[0-9-]+", 0)
    parsed_date = regexp_replace(
        date_part, r"\A(\d{4})(\d\d)(\d\d)\z", "$1-$2-$3"
    ).try_cast("date")
    return ParseResult(
        when(format_name.isNotNull(), parsed_date),
        coalesce(when(parsed_date.isNotNull(), format_name), lit("invalid")),
    )


def unwrap_link(value: Column) -> ParseResult:
    """Extract the trimmed display text from a variant that links to another row.

    A link is a string (``text``), a list of strings (``text_list``) or a list of objects with a
    ``display_value`` (``record_list``), which defaults to an empty string if missing. Only the
    first element of a list is used.
    """
    first_element = try_variant_get(value, "$[0]", "variant")
    display_value = try_variant_get(value, "$[0].display_value", "variant")
    innermost = coalesce(display_value, first_element, value)
    kind = get_variant_kind(innermost)
    is_display_missing = (
        first_element.isNotNull() & display_value.isNull() & (kind == "OBJECT")
    )
    text = when(kind == "STRING", strip(innermost.cast("string"))).when(
        is_display_missing, ""
    )
    format_name = (
        when(text.isNull(), "invalid")
        .when(display_value.isNotNull() | is_display_missing, "record_list")
        .when(first_element.isNotNull(), "text_list")
        .otherwise("text")
    )
    return ParseResult(text, format_name)
