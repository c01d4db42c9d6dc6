"""DuckDB SQL reference queries for :mod:`.customers`."""

from tillbook.plans.common_sql import (
    LINE_AMOUNT,
    SALES,
    TRIMMED,
    normalize_ascii_handle_sql,
    normalize_handle_sql,
    is_valid_ascii_handle_sql,
    is_valid_handle_sql,
)

RESOLVE_CUSTOMERS = f"""
WITH spellings AS (
    SELECT insta_handle AS typed_handle, count(*) AS n_lines,
           {normalize_handle_sql("insta_handle")} AS wide, {normalize_ascii_handle_sql("insta_handle")} AS narrow
    FROM order_entry GROUP BY insta_handle
)
SELECT typed_handle, n_lines, if({is_valid_handle_sql("wide")}, wide, NULL) AS unicode_handle,
       if({is_valid_ascii_handle_sql("narrow")}, narrow, NULL) AS ascii_handle, id AS customer_id
FROM spellings LEFT JOIN customers ON insta_handle = if({is_valid_handle_sql("wide")}, wide, NULL)
"""

MERGE_DUPLICATE_CUSTOMERS = f"""
WITH counted AS (
    SELECT id AS member, customer_name AS name, {normalize_handle_sql("insta_handle")} AS handle,
           (SELECT count(*) FROM shop_orders WHERE customer_id = c.id) AS n
    FROM customers c
)
SELECT min(member) AS id, first(name ORDER BY member) AS customer_name, handle AS insta_handle,
       list(member ORDER BY member)[2:] AS merged_ids, sum(n)::BIGINT AS n_orders
FROM counted GROUP BY handle
"""

RELATED_HANDLES = f"""
WITH RECURSIVE {TRIMMED},
uses AS MATERIALIZED (SELECT DISTINCT ref, handle FROM trimmed WHERE {is_valid_handle_sql("handle")}),
links AS MATERIALIZED (
    SELECT DISTINCT a.handle AS here, b.handle AS there FROM uses a JOIN uses b USING (ref)
    WHERE ref IN (SELECT ref FROM uses WHERE ref <> '' GROUP BY ref HAVING count(*) <= 5)
),
reach(handle, here) AS (
    SELECT handle, handle FROM uses
    UNION
    SELECT handle, there FROM reach JOIN links USING (here)
)
SELECT handle AS insta_handle, min(here) AS cluster_handle, count(*) AS cluster_size
FROM reach GROUP BY handle
"""

UNCOLLECTED_ORDERS = f"""
WITH {SALES},
contents AS (
    SELECT order_key, list({{code: code, units: units}} ORDER BY code) AS goods, sum(paid) AS amount
    FROM (
        SELECT order_key, code, sum(quantity)::BIGINT AS units, sum(revenue) AS paid
        FROM sales GROUP BY ALL
    )
    GROUP BY order_key
)
SELECT order_id, insta_handle, (DATE '2026-01-01' - order_date)::INT AS days_waiting,
       coalesce(goods, []) AS goods, coalesce(amount, 0) AS amount
FROM shop_orders o JOIN customers c ON c.id = customer_id LEFT JOIN contents ON order_key = o.id
WHERE status = 'paid' AND days_waiting > 14
"""

CUSTOMER_COHORTS = f"""
WITH bought AS (
    SELECT customer_id, order_date,
           date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE
               AS cohort_month,
           (SELECT sum({LINE_AMOUNT}) FROM order_items i WHERE i.order_id = o.id) AS amount
    FROM shop_orders o WHERE status IN ('paid', 'picked_up')
),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM bought GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, coalesce(sum(amount), 0) AS revenue
FROM bought JOIN sizes USING (cohort_month) GROUP BY ALL
"""

_LINKS = """
links(link, parent_id, child_id) AS (
    SELECT 'customer_orders', p.id, c.id
    FROM customers p LEFT JOIN shop_orders c ON c.customer_id = p.id
    UNION ALL
    SELECT 'order_items', p.id, c.id FROM shop_orders p LEFT JOIN order_items c ON c.order_id = p.id
    UNION ALL
    SELECT 'variant_items', p.id, c.id
    FROM product_variants p LEFT JOIN order_items c ON c.variant_id = p.id
)"""

LINK_RECORDS = f"""
WITH {_LINKS}
SELECT link, parent_id,
       coalesce(list(child_id ORDER BY child_id) FILTER (child_id IS NOT NULL), []) AS child_ids,
       count(child_id) AS n_children
FROM links GROUP BY link, parent_id
"""

LINK_PAGES = f"""
WITH {_LINKS}
SELECT link, parent_id, page, list(child_id ORDER BY child_id) AS child_ids
FROM (
    SELECT *,
           (row_number() OVER (PARTITION BY link, parent_id ORDER BY child_id) - 1) // 1000 AS page
    FROM links WHERE child_id IS NOT NULL
)
GROUP BY link, parent_id, page
"""
