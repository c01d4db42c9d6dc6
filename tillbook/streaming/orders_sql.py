"""DuckDB SQL equivalents of the final results of :mod:`.orders`."""

from tillbook.plans.common_sql import (
    VALIDATED_REQUESTS,
    IS_PROMOTABLE,
    LAST_ORDER_NUMBER,
    SALES,
    SHOP_STATE,
    is_valid_handle_sql,
    allocate_orders_ctes,
    trimmed_cte,
    utc_date_sql,
)
from tillbook.plans.promotion_sql import VALID_LINES_CTES

STREAM_INTAKE = f"""
WITH {VALIDATED_REQUESTS}
SELECT {utc_date_sql("submitted_at")} AS day, coalesce(problem, 'accepted') AS outcome,
       count(*) AS n_requests, min(request_id) AS first_request_id
FROM requests GROUP BY ALL
"""

PROMOTE_INCREMENTALLY = f"""
WITH RECURSIVE {VALID_LINES_CTES},
by_november AS (FROM good WHERE {utc_date_sql("created_at")} < DATE '2025-11-01'),
by_december AS (FROM good WHERE {utc_date_sql("created_at")} < DATE '2025-12-01'),
{allocate_orders_ctes("run_1", "by_november")},
{allocate_orders_ctes("run_2", "by_december", "run_1_stock", "run_1_ordered")},
{allocate_orders_ctes("run_3", "good", "run_2_stock", "run_2_ordered")}
SELECT ref AS paypal_reference, run, count(*) AS n_lines,
       {LAST_ORDER_NUMBER} + row_number() OVER (ORDER BY run, ref) AS order_id
FROM (
    SELECT ref, 1 AS run FROM run_1_sold
    UNION ALL SELECT ref, 2 FROM run_2_sold
    UNION ALL SELECT ref, 3 FROM run_3_sold
)
GROUP BY ref, run
"""

STREAM_FORMS_TO_REVENUE = f"""
WITH RECURSIVE {VALIDATED_REQUESTS}, {SALES}, {SHOP_STATE},
prices AS (
    SELECT variant_id AS code, base_price, procurement_price
    FROM product_variants JOIN products ON products.id = product_id
),
entries AS (
    FROM order_entry
    UNION ALL BY NAME
    SELECT (SELECT coalesce(max(id), 0) FROM order_entry)
               + row_number() OVER (ORDER BY batch, request_id) AS id,
           insta_handle, coalesce(order_date, day) AS order_date, paypal_reference, variant_id,
           quantity, coalesce(unit_price, base_price) AS unit_price,
           'paid' AS status, false AS processed, batch
    FROM (
        SELECT *, {utc_date_sql("submitted_at")} AS day,
               1 + (day >= DATE '2025-11-01')::INT + (day >= DATE '2025-12-01')::INT AS batch
        FROM requests
    )
    JOIN prices ON code = variant_id
    WHERE problem IS NULL OR (problem = 'bad_price' AND unit_price IS NULL)
), {trimmed_cte("entries")},
good AS MATERIALIZED (FROM trimmed WHERE {IS_PROMOTABLE} AND {is_valid_handle_sql("handle")}),
by_november AS (FROM good WHERE (batch > 1) IS NOT TRUE),
by_december AS (FROM good WHERE (batch > 2) IS NOT TRUE),
{allocate_orders_ctes("run_1", "by_november")},
{allocate_orders_ctes("run_2", "by_december", "run_1_stock", "run_1_ordered")},
{allocate_orders_ctes("run_3", "good", "run_2_stock", "run_2_ordered")},
items AS (
    SELECT month, status, revenue, cost FROM sales
    UNION ALL
    SELECT date_trunc('month', arg_min(order_date, id) OVER (PARTITION BY ref))::DATE, 'paid',
           amount, quantity::DECIMAL(20, 0) * procurement_price
    FROM (FROM run_1_sold UNION ALL FROM run_2_sold UNION ALL FROM run_3_sold)
    JOIN prices USING (code)
)
SELECT month, status, count(*) AS n_items, sum(revenue) AS revenue, sum(cost) AS cost,
       sum(items.revenue - items.cost) AS profit
FROM items GROUP BY month, status
"""
