"""DuckDB SQL equivalents of the plans in :mod:`.promotion`."""

from tillbook.plans.common_sql import (
    IS_PROMOTABLE,
    LAST_ORDER_NUMBER,
    SHOP_STATE,
    TRIMMED,
    normalize_ascii_handle_sql,
    is_valid_ascii_handle_sql,
    is_valid_handle_sql,
    allocate_orders_ctes,
    strip,
)

VALID_LINES_CTES = f"""{TRIMMED}, {SHOP_STATE},
good AS MATERIALIZED (FROM trimmed WHERE {IS_PROMOTABLE} AND {is_valid_handle_sql("handle")})"""

PROMOTION_RUN_CTES = f"""{VALID_LINES_CTES}, {allocate_orders_ctes("run", "good")},
accepted AS (
    SELECT ref, handle, order_date, {strip("customer_name")} AS customer_name,
           row_number() OVER (ORDER BY ref) AS place, {LAST_ORDER_NUMBER} + place AS order_id
    FROM run_sold WHERE id IN (SELECT min(id) FROM run_sold GROUP BY ref)
),
new_customers AS (
    SELECT handle AS insta_handle, first(customer_name ORDER BY ref) AS customer_name,
           (SELECT coalesce(max(id), 0) FROM customers) + min(place) AS id
    FROM accepted WHERE handle NOT IN (SELECT insta_handle FROM customers) GROUP BY handle
)"""


def build_first_line_run_ctes(entries_table: str, limit: int | None) -> str:
    """Build the CTEs for a run with first-line rules; ``results`` has one row per selected order."""
    return f"""{SHOP_STATE},
queue AS (SELECT *, paypal_reference AS ref, variant_id AS code FROM {entries_table} WHERE {IS_PROMOTABLE}),
heads AS MATERIALIZED (
    SELECT ref, count(*) AS n_lines, arg_min(order_date, id) AS first_date,
           arg_min({normalize_ascii_handle_sql("insta_handle")}, id) AS handle
    FROM queue GROUP BY ref ORDER BY ref LIMIT {"ALL" if limit is None else limit}
),
good AS MATERIALIZED (FROM queue JOIN heads USING (ref) WHERE {is_valid_ascii_handle_sql("handle")}),
{allocate_orders_ctes("run", "good")},
results AS (
    SELECT * REPLACE (coalesce(outcome, if(handle = '', 'empty_handle', 'invalid_handle'))
                      AS outcome)
    FROM heads LEFT JOIN run USING (ref)
)"""


def error_note(shortage_format: str) -> str:
    """Build the SQL expression for a rejected order's error note.

    ``shortage_format`` is a printf template for the available and requested quantities.
    """
    return f"""CASE outcome
        WHEN 'empty_handle' THEN 'insta_handle: must not be empty'
        WHEN 'invalid_handle' THEN printf('insta_handle: invalid characters in ''%s''', handle)
        WHEN 'duplicate_payment' THEN printf('paypal_reference ''%s'' already has an order', ref)
        WHEN 'unknown_variant' THEN printf('variant_id ''%s'' not found in product_variants', code)
        WHEN 'short_stock'
            THEN printf('variant ''%s'': insufficient stock ({shortage_format})',
                        code, units_left, quantity)
    END"""


PROMOTE_ORDERS = f"""
WITH RECURSIVE {PROMOTION_RUN_CTES}
SELECT t.id, t.ref AS paypal_reference, coalesce(run.outcome, 'bad_handle') AS outcome,
       a.order_id, a.handle AS insta_handle
FROM (FROM trimmed WHERE {IS_PROMOTABLE}) t
LEFT JOIN good ON good.id = t.id
LEFT JOIN run ON run.ref = good.ref
LEFT JOIN accepted a ON a.ref = good.ref
"""

PROMOTE_ORDERS_BOUNDED = f"""
WITH RECURSIVE {build_first_line_run_ctes("order_entry", 2000)}
SELECT ref AS paypal_reference, handle AS insta_handle, n_lines, outcome,
       if(outcome = 'accepted',
          {LAST_ORDER_NUMBER} + row_number() OVER (PARTITION BY outcome ORDER BY ref),
          NULL) AS order_id
FROM results
"""

PROMOTION_RUN_SUMMARY = f"""
WITH RECURSIVE {build_first_line_run_ctes("order_entry", 200)}
SELECT count(*) - count(error) AS processed, count(error) AS failed,
       coalesce(list({{ref: ref, error: error}} ORDER BY ref) FILTER (error IS NOT NULL), [])
           AS errors,
       if(count(*) = 0, 'No unprocessed entries found.', NULL) AS message
FROM (SELECT ref, {error_note("have %d, need %d")} AS error FROM results)
"""

PROMOTE_ORDERS_RESTART = f"""
WITH RECURSIVE {PROMOTION_RUN_CTES}
SELECT stage,
       (SELECT count(*) FROM customers) + ran * (SELECT count(*) FROM new_customers) AS n_customers,
       (SELECT count(*) FROM shop_orders) + ran * (SELECT count(*) FROM accepted) AS n_orders,
       (SELECT count(*) FROM order_items) + ran * (SELECT count(*) FROM run_sold) AS n_items,
       if(ran = 0, (SELECT coalesce(sum(units), 0) FROM stock),
                   (SELECT coalesce(sum(units), 0) FROM run_stock))::BIGINT AS stock_units,
       (SELECT count(*) FROM order_entry WHERE processed)
           + ran * (SELECT count(*) FROM run_sold) AS processed_lines
FROM (VALUES ('before', 0), ('restarted', 1), ('rerun', 1)) stages(stage, ran)
"""
