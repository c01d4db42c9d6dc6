"""DuckDB SQL equivalents of the plans in :mod:`.queue`."""

from tillbook.plans.common_sql import (
    IS_PROMOTABLE,
    TRIMMED,
    is_valid_handle_sql,
    strip,
    utc_date_sql,
)

ORDER_QUEUE = f"""
SELECT * EXCLUDE (order_date, status, processed, created_at),
       if(error_note IS NULL, 'Pending', 'Failed') AS state,
       row_number() OVER (ORDER BY paypal_reference, id) AS queue_position
FROM order_entry WHERE {IS_PROMOTABLE}
"""

STATUS_DOCUMENT = f"""
SELECT count(*) FILTER ({IS_PROMOTABLE} AND error_note IS NULL) AS order_entry_pending,
       count(error_note) FILTER (NOT processed) AS order_entry_failed,
       (SELECT count(*) FROM customers) AS customers,
       (SELECT count(*) FROM shop_orders) AS orders,
       (SELECT count(*) FROM order_items) AS order_items,
       count(*) FILTER ({IS_PROMOTABLE}) AS queue_length
FROM order_entry
"""

CLEAN_ENTRIES = f"""
WITH {TRIMMED}
SELECT id, {strip("customer_name")} AS customer_name,
       if({is_valid_handle_sql("handle")}, handle, NULL) AS insta_handle,
       order_date, ref AS paypal_reference, code AS variant_id, quantity, unit_price,
       CASE WHEN {strip("trimmed.insta_handle")} = '' THEN 'insta_handle: must not be empty'
            WHEN NOT {is_valid_handle_sql("handle")}
                THEN printf('insta_handle: invalid characters in ''%s''', handle) END AS error
FROM trimmed WHERE {IS_PROMOTABLE}
"""

ORDER_GROUPS = f"""
WITH {TRIMMED}
SELECT ref AS paypal_reference, list(id ORDER BY id) AS line_ids, sum(amount) AS amount,
       arg_min(handle, id) AS insta_handle, arg_min(t.order_date, id) AS order_date,
       count(DISTINCT handle) > 1 AS handles_differ,
       count(DISTINCT t.order_date) > 1 AS dates_differ
FROM trimmed t WHERE {IS_PROMOTABLE} GROUP BY ref
"""

QUEUE_AGEING = f"""
WITH {TRIMMED}
SELECT CASE WHEN error_note IS NULL THEN 'pending'
            WHEN starts_with(error_note, 'insta_handle:') THEN 'bad_handle'
            WHEN contains(error_note, 'insufficient stock') THEN 'short_stock'
            WHEN contains(error_note, 'not found in product_variants') THEN 'unknown_variant'
            ELSE 'other' END AS reason,
       CASE WHEN age > 90 THEN '91+' WHEN age > 30 THEN '31-90'
            WHEN age > 7 THEN '8-30' ELSE '0-7' END AS age_band,
       count(*) AS n_lines, count(DISTINCT ref) AS n_references, sum(amount) AS amount
FROM (SELECT *, DATE '2026-01-01' - {utc_date_sql("created_at")} AS age FROM trimmed)
WHERE {IS_PROMOTABLE} GROUP BY ALL
"""

ORDER_GROUP_PAGES = f"""
SELECT paypal_reference, page, line_ids[page * 1000 + 1:(page + 1) * 1000] AS line_ids,
       * EXCLUDE (paypal_reference, page, line_ids)
FROM (SELECT *, unnest(range((len(line_ids) + 999) // 1000)) AS page FROM ({ORDER_GROUPS}))
"""
