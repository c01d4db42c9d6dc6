"""DuckDB SQL equivalents of the plans in :mod:`.promotion_previews`."""

from tillbook.plans.common_sql import LAST_ORDER_NUMBER, allocate_orders_ctes
from tillbook.plans.promotion_sql import (
    VALID_LINES_CTES,
    PROMOTION_RUN_CTES,
    error_note,
)

UPSERT_CUSTOMERS = f"""
WITH RECURSIVE {PROMOTION_RUN_CTES}
SELECT insta_handle, id, customer_name, false AS is_new FROM customers
UNION ALL
SELECT insta_handle, id, customer_name, true FROM new_customers
"""

INSERT_ORDERS = f"""
WITH RECURSIVE {PROMOTION_RUN_CTES}
SELECT ref AS paypal_reference, (SELECT coalesce(max(id), 0) FROM shop_orders) + place AS id,
       order_id, c.id AS customer_id, c.insta_handle, order_date, 'paid' AS status
FROM accepted
JOIN (FROM customers UNION ALL BY NAME FROM new_customers) c ON c.insta_handle = handle
"""

INSERT_ORDER_ITEMS = f"""
WITH RECURSIVE {PROMOTION_RUN_CTES}
SELECT s.id AS entry_id,
       (SELECT coalesce(max(id), 0) FROM order_items)
           + row_number() OVER (ORDER BY ref, s.id) AS id,
       ref AS paypal_reference, v.id AS variant_id, quantity, unit_price
FROM run_sold s JOIN product_variants v ON v.variant_id = s.code
"""

DECREMENT_STOCK = f"""
WITH RECURSIVE {PROMOTION_RUN_CTES}
SELECT code AS variant_id, stock.units::INT AS opening_stock,
       stock.units - run_stock.units AS units_taken, run_stock.units::INT AS current_stock
FROM stock JOIN run_stock USING (code)
"""

EXPLAIN_REJECTIONS = f"""
WITH RECURSIVE {PROMOTION_RUN_CTES}
SELECT ref AS paypal_reference, {error_note("current: %d, requested: %d")} AS error
FROM (SELECT *, '' AS handle FROM run) WHERE outcome <> 'accepted'
"""

BLOCKED_REVENUE = f"""
WITH RECURSIVE {PROMOTION_RUN_CTES}
SELECT run.code, outcome, count(DISTINCT ref) AS n_orders, sum(amount) AS amount
FROM run JOIN good USING (ref) WHERE outcome IN ('short_stock', 'unknown_variant') GROUP BY ALL
"""

RETRY_AFTER_RESTOCK = f"""
WITH RECURSIVE {PROMOTION_RUN_CTES},
restocked AS MATERIALIZED (
    SELECT code, units + coalesce((
        SELECT quantity_added FROM restock_log r WHERE r.variant_id = v.id
        ORDER BY restocked_at DESC, r.id DESC LIMIT 1), 0) AS units
    FROM run_stock JOIN product_variants v ON v.variant_id = code
),
{allocate_orders_ctes("retry", "good", "restocked", "run_ordered")}
SELECT ref AS paypal_reference,
       CASE 'accepted' WHEN run.outcome THEN 1 WHEN retry.outcome THEN 2 END AS accepted_in,
       if(accepted_in IS NULL, NULL,
          {LAST_ORDER_NUMBER} + row_number() OVER (ORDER BY accepted_in NULLS LAST, ref))
           AS order_id
FROM run JOIN retry USING (ref)
"""

COMPARE_SERVING_ORDERS = f"""
WITH RECURSIVE {PROMOTION_RUN_CTES},
turns AS MATERIALIZED (
    SELECT ref, min(created_at) AS first_typed_at,
           row_number() OVER (ORDER BY first_typed_at, ref) AS arrival
    FROM good GROUP BY ref
),
arrived AS (SELECT id, arrival AS ref, code, quantity FROM good JOIN turns USING (ref)),
arrived_twice AS (SELECT arrival FROM turns WHERE ref IN (FROM ordered)),
{allocate_orders_ctes("fair", "arrived", ordered="arrived_twice")}
SELECT turns.ref AS paypal_reference, first_typed_at,
       if(fair.outcome = 'accepted', 'would_be_accepted', 'would_be_rejected') AS change
FROM turns JOIN run USING (ref) JOIN fair ON fair.ref = arrival
WHERE (run.outcome = 'accepted') <> (fair.outcome = 'accepted')
"""

RESTOCK_NEEDS = f"""
WITH {VALID_LINES_CTES}
SELECT v.variant_id, current_stock, sum(quantity)::BIGINT AS units_wanted,
       count(DISTINCT ref) AS n_orders, units_wanted - current_stock AS shortfall,
       (shortfall * procurement_price)::DECIMAL(38, 2) AS restock_cost
FROM good JOIN product_variants v ON v.variant_id = code JOIN products p ON p.id = v.product_id
WHERE ref NOT IN (FROM ordered)
  AND ref NOT IN (SELECT ref FROM good WHERE code NOT IN (SELECT code FROM stock))
GROUP BY v.variant_id, current_stock, procurement_price
HAVING shortfall > 0
"""
