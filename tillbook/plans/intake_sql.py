"""DuckDB SQL reference queries for :mod:`.intake`."""

from tillbook.plans.common_sql import VALIDATED_REQUESTS, SALES, utc_date_sql
from tillbook.plans.promotion_sql import build_first_line_run_ctes

_APPENDED = f"""{VALIDATED_REQUESTS},
appended AS (
    SELECT * REPLACE (coalesce(order_date, {utc_date_sql("submitted_at")}) AS order_date),
           (SELECT coalesce(max(id), 0) FROM order_entry)
               + row_number() OVER (ORDER BY request_id) AS id,
           'paid' AS status, false AS processed
    FROM requests WHERE problem IS NULL
)"""

APPEND_ORDER_ENTRIES = f"""
WITH {_APPENDED}
SELECT request_id, a.id AS entry_id, a.order_date,
       CASE r.problem
           WHEN 'no_handle' THEN 'insta_handle is required'
           WHEN 'no_reference' THEN 'paypal_reference is required'
           WHEN 'no_variant' THEN 'variant_id is required'
           WHEN 'bad_quantity' THEN 'quantity must be greater than 0'
           WHEN 'bad_price' THEN 'unit_price cannot be negative'
           WHEN 'unknown_variant' THEN printf('variant_id ''%s'' does not exist', r.variant_id)
       END AS error
FROM requests r LEFT JOIN appended a USING (request_id)
"""

INTAKE_WITH_CAPACITY = f"""
WITH {VALIDATED_REQUESTS},
counted AS (
    SELECT *, n_stored + n_stored // 10 AS cap,
           count(*) FILTER (problem IS NULL)
               OVER (ORDER BY request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS n_valid
    FROM requests, (SELECT count(*) AS n_stored FROM order_entry)
)
SELECT request_id, least(n_stored + n_valid, cap) AS rows_before,
       CASE WHEN rows_before >= cap THEN 'cap_reached'
            WHEN problem IS NULL THEN 'admitted' ELSE 'invalid' END AS outcome
FROM counted
"""

AUTOFILL_PRICES = """
SELECT DISTINCT request_id, base_price,
       coalesce(r.unit_price, base_price, 0)::DECIMAL(10, 2) AS unit_price,
       CASE WHEN r.unit_price IS NOT NULL THEN 'request'
            WHEN base_price IS NOT NULL THEN 'catalog' ELSE 'none' END AS price_source,
       (r.unit_price <> base_price) IS TRUE AS overridden
FROM intake_requests r
LEFT JOIN product_variants v USING (variant_id)
LEFT JOIN products p ON p.id = v.product_id
"""

INTAKE_TO_REVENUE = f"""
WITH RECURSIVE {_APPENDED}, {SALES},
entries AS (FROM order_entry UNION ALL BY NAME FROM appended),
{build_first_line_run_ctes("entries", None)},
paid AS (
    SELECT month, revenue, cost FROM sales WHERE status = 'paid'
    UNION ALL
    SELECT date_trunc('month', first_date)::DATE, quantity::DECIMAL(20, 0) * unit_price,
           quantity::DECIMAL(20, 0) * procurement_price
    FROM run_sold JOIN product_variants v ON v.variant_id = code
    JOIN products p ON p.id = product_id
)
SELECT month, sum(revenue) AS revenue, sum(cost) AS cost, sum(paid.revenue - paid.cost) AS profit
FROM paid GROUP BY month ORDER BY month
"""
