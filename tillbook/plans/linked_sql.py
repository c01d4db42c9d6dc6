"""DuckDB SQL equivalents of the jobs in :mod:`.linked`."""

from tillbook.plans.common_sql import (
    SHOP_STATE,
    normalize_handle_sql,
    is_valid_handle_sql,
    allocate_orders_ctes,
    strip,
)

# DuckDB's parser also accepts NaN, Infinity and trailing commas, which are not valid JSON.
_BODY_WITHOUT_STRINGS = r"""regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g')"""
DOCUMENTS = rf"""
documents AS MATERIALIZED (
    SELECT line_id, sheet,
           CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{{')
                 AND NOT regexp_matches({_BODY_WITHOUT_STRINGS}, '(?i)nan|inf|,\s*[\]}}]')
                THEN body END AS doc
    FROM export_lines
)"""

NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def json_string_sql(path: str) -> str:
    """Return SQL that extracts the string at ``path`` in ``doc``, or null for other JSON types."""
    return f"if(json_type(doc, '$.{path}') = 'VARCHAR', json_extract_string(doc, '$.{path}'), NULL)"


def _json_number_sql(field: str) -> str:
    return f"if(json_type(doc, '$.{field}') IN {NUMBER_TYPES}, (doc ->> '$.{field}'), NULL)"


def _text_validation_sql(field: str) -> str:
    sql_keyword_regex = (
        r"(^|[^\pL\pN_])(?i:drop|select|insert|update|delete|union)($|[^\pL\pN_])"
    )
    return rf"""CASE
        WHEN json_type(doc, '$.{field}') NOT IN ('VARCHAR', 'NULL') THEN 'not_text'
        WHEN regexp_matches({json_string_sql(field)}, '--|[;''"]|{sql_keyword_regex}') THEN 'unsafe'
        WHEN regexp_matches({json_string_sql(field)}, '<[^\n]*>') THEN 'markup' END"""


_HOUR_MINUTE_REGEX = r"([01]\d|2[0-3]):[0-5]\d"
_LINK_TEXTS = ", ".join(
    json_string_sql(f"variant_id{path}") for path in ("", "[0]", "[0].display_value")
)

_PARSED = rf"""{DOCUMENTS},
cells AS (
    SELECT line_id, doc, {json_string_sql("order_date")} AS date_text,
           coalesce(
               try_cast(trunc(try_cast({_json_number_sql("quantity")} AS DOUBLE)) AS INT),
               try_cast(regexp_extract({strip(json_string_sql("quantity"))}, '^[+-]?\d+$') AS INT)
           ) AS whole,
           try_cast(regexp_extract(
               coalesce({_json_number_sql("unit_price")}, {strip(json_string_sql("unit_price"))}),
               '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DECIMAL(10, 2)) AS price,
           CASE WHEN {json_string_sql("variant_id")} IS NOT NULL THEN 'text'
                WHEN {json_string_sql("variant_id[0]")} IS NOT NULL THEN 'text_list'
                WHEN json_type(doc, '$.variant_id[0]') = 'OBJECT'
                 AND coalesce(json_type(doc, '$.variant_id[0].display_value'), 'VARCHAR')
                     = 'VARCHAR'
                THEN 'record_list' ELSE 'invalid' END AS shape,
           CASE WHEN date_text LIKE '0000%' THEN NULL
                WHEN regexp_full_match(date_text, '\d{{4}}-\d\d?-\d\d?') THEN 'date'
                WHEN regexp_full_match(date_text, '\d{{8}}') THEN 'compact'
                WHEN regexp_full_match(
                    date_text, '\d{{4}}-\d\d-\d\d[T ]{_HOUR_MINUTE_REGEX}(:[0-5]\d(\.\d+)?)?(Z|[+-]{_HOUR_MINUTE_REGEX})?')
                THEN 'datetime' END AS written_as
    FROM documents WHERE sheet = 'linked_entry' AND doc IS NOT NULL
),
parsed AS MATERIALIZED (
    SELECT *,
           CASE WHEN written_as = 'compact' THEN try_strptime(date_text, '%Y%m%d')::DATE
                WHEN written_as IS NOT NULL THEN try_cast(date_text[:10] AS DATE) END AS order_date,
           if(shape = 'invalid', NULL, {strip(f"coalesce({_LINK_TEXTS}, '')")}) AS code,
           {_text_validation_sql("customer_name")} AS name_problem,
           {_text_validation_sql("insta_handle")} AS handle_problem,
           {_text_validation_sql("paypal_reference")} AS ref_problem
    FROM cells
)"""

_CLEANED = f"""{_PARSED},
cleaned AS MATERIALIZED (
    SELECT line_id AS id, {strip(json_string_sql("customer_name"))} AS name,
           {normalize_handle_sql(json_string_sql("insta_handle"))} AS handle, order_date,
           {strip(json_string_sql("paypal_reference"))} AS ref, code, whole AS quantity, price,
           CASE WHEN name_problem IS NOT NULL THEN 'customer_name'
                WHEN handle_problem IS NOT NULL OR {is_valid_handle_sql("handle")} IS NOT TRUE
                    THEN 'insta_handle'
                WHEN order_date IS NULL THEN 'order_date'
                WHEN ref_problem IS NOT NULL OR ref IS NULL THEN 'paypal_reference'
                WHEN code IS NULL THEN 'variant_id'
                WHEN (whole > 0) IS NOT TRUE THEN 'quantity'
                WHEN (price >= 0) IS NOT TRUE THEN 'unit_price' END AS failed_field
    FROM parsed
    WHERE {json_string_sql("status")} = 'paid' AND {_json_number_sql("processed")}::DOUBLE IS DISTINCT FROM 1
),
good AS (FROM cleaned WHERE failed_field IS NULL)"""

SCAN_LINKED_EXPORT = f"""
WITH {DOCUMENTS},
fields AS (
    SELECT sheet, line_id, entry.key AS field,
           CASE WHEN entry.type IN {NUMBER_TYPES} THEN 'number'
                WHEN entry.type = 'VARCHAR' THEN 'string' ELSE lower(entry.type) END AS json_type
    FROM documents, json_each(doc) entry
    UNION ALL
    SELECT sheet, line_id, '', 'unreadable' FROM documents WHERE doc IS NULL
)
SELECT sheet, field, json_type, count(*) AS n_lines, min(line_id) AS first_line_id
FROM fields GROUP BY ALL
"""

SCREEN_LINKED_TEXT = f"""
WITH {_PARSED}
UNPIVOT (
    SELECT line_id, name_problem AS customer_name, handle_problem AS insta_handle,
           ref_problem AS paypal_reference
    FROM parsed
) ON customer_name, insta_handle, paypal_reference INTO NAME field VALUE problem
"""

PARSE_LINKED_NUMBERS = f"""
WITH {_PARSED}
SELECT line_id, if(whole > 0, whole, NULL) AS quantity,
       CASE WHEN whole IS NULL THEN 'not_integer' WHEN whole < 1 THEN 'not_positive' END
           AS quantity_error,
       if(price >= 0, price, NULL) AS unit_price,
       CASE WHEN price IS NULL THEN 'not_number' WHEN price < 0 THEN 'negative' END AS price_error
FROM parsed
"""

PARSE_LINKED_DATES = f"""
WITH {_PARSED}
SELECT line_id, order_date, if(order_date IS NULL, 'invalid', written_as) AS layout FROM parsed
"""

UNWRAP_LINKED_VARIANTS = f"""
WITH {_PARSED}
SELECT line_id, shape, code, id AS variant_key
FROM parsed LEFT JOIN product_variants ON variant_id = code
"""

CLEAN_LINKED_ENTRIES = f"""
WITH {_CLEANED}
SELECT id AS line_id, g.name AS customer_name, g.handle AS insta_handle, g.order_date,
       g.ref AS paypal_reference, g.code AS variant_id, g.quantity, g.price AS unit_price,
       cleaned.failed_field
FROM cleaned LEFT JOIN good g USING (id)
"""

PROMOTE_LINKED_ORDERS = f"""
WITH RECURSIVE {_CLEANED}, {SHOP_STATE}, {allocate_orders_ctes("run", "good")},
accepted AS (
    SELECT ref, arg_min(handle, id) AS insta_handle, arg_min(order_date, id) AS order_date,
           (SELECT coalesce(max(order_id), 0) FROM shop_orders)
               + row_number() OVER (ORDER BY ref) AS order_id
    FROM run_sold GROUP BY ref
)
SELECT id AS line_id, coalesce(outcome, 'invalid') AS outcome, order_id, insta_handle, a.order_date
FROM cleaned LEFT JOIN good USING (id)
LEFT JOIN run ON run.ref = good.ref
LEFT JOIN accepted a ON a.ref = good.ref
"""
