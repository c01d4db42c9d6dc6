"""DuckDB SQL equivalents of the jobs in :mod:`.upkeep`."""

from tillbook.plans.common_sql import SHOP_STATE, lower, allocate_orders_ctes, strip

_STATUSES = "['pending', 'paid', 'picked_up']"
_NORMALIZED_STATUS = lower(strip("status"))
_EMPTY_REFS_CTE = "nobody AS (SELECT 0::BIGINT AS ref LIMIT 0)"

ADVANCE_ORDERS = f"""
WITH RECURSIVE {SHOP_STATE}, {_EMPTY_REFS_CTE},
asked AS (
    SELECT order_id, max(step) AS step, min(change_id) FILTER (step > 1) AS ref
    FROM (FROM status_changes SELECT *, list_position({_STATUSES}, {_NORMALIZED_STATUS}) AS step)
    GROUP BY order_id
),
paying AS MATERIALIZED (
    SELECT i.id, ref, v.variant_id AS code, quantity
    FROM asked JOIN shop_orders o USING (order_id)
    JOIN order_items i ON i.order_id = o.id JOIN product_variants v ON v.id = i.variant_id
    WHERE status = 'pending' AND step > 1
),
{allocate_orders_ctes("run", "paying", ordered="nobody")},
judged AS (
    SELECT order_id, status, step,
           CASE WHEN status IS NULL THEN 'unknown_order'
                WHEN step IS NULL THEN 'unknown_status'
                WHEN run.outcome = 'short_stock' THEN 'short_stock'
                WHEN step > list_position({_STATUSES}, status) THEN 'advanced'
                ELSE 'unchanged' END AS outcome
    FROM asked LEFT JOIN shop_orders USING (order_id) LEFT JOIN run USING (ref)
)
SELECT order_id, status AS status_before,
       if(outcome = 'advanced', {_STATUSES}[step], status) AS status_after, outcome
FROM judged
"""

RECEIVE_DELIVERIES = f"""
WITH RECURSIVE {_EMPTY_REFS_CTE},
room AS (
    SELECT variant_id AS code, 2147483647::BIGINT - current_stock AS units FROM product_variants
),
slips AS (
    SELECT DISTINCT delivery_id AS id, delivery_id AS ref, {strip("variant_id")} AS code,
           quantity_added AS quantity
    FROM deliveries
),
sound AS MATERIALIZED (FROM slips WHERE quantity > 0 AND code IN (SELECT code FROM room)),
{allocate_orders_ctes("run", "sound", "room", "nobody")},
judged AS (
    SELECT id AS delivery_id,
           CASE WHEN (slips.quantity > 0) IS NOT TRUE THEN 'bad_quantity'
                WHEN run.outcome IS NULL THEN 'unknown_variant'
                WHEN run.outcome = 'accepted' THEN 'booked' ELSE 'stock_overflow' END AS outcome
    FROM slips LEFT JOIN run USING (ref)
)
SELECT *, if(outcome = 'booked', (SELECT coalesce(max(id), 0) FROM restock_log)
    + row_number() OVER (PARTITION BY outcome ORDER BY delivery_id), NULL) AS restock_id
FROM judged
"""
