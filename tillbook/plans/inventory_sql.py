"""DuckDB SQL reference queries for :mod:`.inventory`."""

from tillbook.plans.common_sql import SALES

_LEDGER = f"""{SALES},
ledger AS (
    SELECT variant_id, day, sum(received)::BIGINT AS units_received,
           sum(gone)::BIGINT AS units_sold,
           (sum(units_received - units_sold) OVER (PARTITION BY variant_id ORDER BY day))::BIGINT
               AS balance
    FROM (
        SELECT variant_id, restocked_at AS day, quantity_added AS received, 0 AS gone
        FROM restock_log
        UNION ALL
        SELECT variant_key, order_date, 0, quantity FROM sold
    )
    GROUP BY variant_id, day
)"""

STOCK_LEDGER = f"WITH {_LEDGER} FROM ledger"

STOCKOUT_SPELLS = f"""
WITH {_LEDGER}
SELECT variant_id, min(day) AS first_day, back_on - 1 AS last_day, min(balance) AS lowest_balance
FROM (
    SELECT *, min(day) FILTER (balance > 0) OVER (PARTITION BY variant_id ORDER BY day DESC)
        AS back_on
    FROM ledger
)
WHERE balance <= 0 GROUP BY variant_id, back_on
"""

MATCH_RESTOCK_LOTS = f"""
WITH {SALES},
items AS (
    SELECT *, sum(quantity) OVER (PARTITION BY variant_key ORDER BY order_date, item_id) AS up_to
    FROM sold
),
lots AS (
    SELECT *, sum(quantity_added) OVER (PARTITION BY variant_id ORDER BY restocked_at, id) AS up_to
    FROM restock_log
),
matched AS (
    SELECT item_id, l.id AS restock_id,
           (least(i.up_to, l.up_to)
            - greatest(i.up_to - quantity, l.up_to - quantity_added))::BIGINT AS units,
           (order_date - restocked_at)::INT AS shelf_days
    FROM items i JOIN lots l ON l.variant_id = variant_key WHERE units > 0
)
FROM matched
UNION ALL
SELECT item_id, NULL, (quantity - coalesce(sum(units), 0))::BIGINT AS unmatched, NULL
FROM items LEFT JOIN matched USING (item_id) GROUP BY item_id, quantity HAVING unmatched > 0
"""

DUPLICATE_DELIVERIES = """
SELECT r.id, min(r.id) OVER (PARTITION BY v.id, restocked_at, quantity_added) AS first_id,
       v.variant_id, restocked_at, quantity_added,
       (quantity_added::BIGINT * procurement_price)::DECIMAL(38, 2) AS value
FROM restock_log r, product_variants v, products p
WHERE v.id = r.variant_id AND p.id = v.product_id
QUALIFY r.id > first_id
"""

RECONCILE_STOCK = f"""
WITH {_LEDGER},
totals AS (
    SELECT v.variant_id, current_stock, procurement_price,
           coalesce(sum(units_received), 0)::BIGINT AS units_received,
           coalesce(sum(units_sold), 0)::BIGINT AS units_sold
    FROM product_variants v JOIN products p ON p.id = product_id
    LEFT JOIN ledger ON ledger.variant_id = v.id GROUP BY ALL
)
SELECT * EXCLUDE (procurement_price), current_stock - units_received + units_sold AS difference,
       (difference * procurement_price)::DECIMAL(38, 2) AS difference_value
FROM totals
"""

STOCK_AGEING = """
WITH variants AS (
    SELECT v.id AS variant_key, variant_id AS code, current_stock, procurement_price
    FROM product_variants v JOIN products p ON p.id = product_id
),
lots AS (
    SELECT variant_key, id AS restock_id, (DATE '2026-01-01' - restocked_at)::INT AS age_days,
           quantity_added - greatest(0, sum(quantity_added) OVER newest - current_stock) AS units
    FROM restock_log JOIN variants ON variant_key = variant_id
    WINDOW newest AS (PARTITION BY variant_key ORDER BY restocked_at DESC, id DESC)
    UNION ALL
    SELECT variant_key, NULL, NULL, current_stock - coalesce(sum(quantity_added), 0)
    FROM variants LEFT JOIN restock_log ON variant_key = variant_id
    GROUP BY variant_key, current_stock
)
SELECT code AS variant_id, restock_id, units::BIGINT AS units, age_days,
       (units::BIGINT * procurement_price)::DECIMAL(38, 2) AS value
FROM lots JOIN variants USING (variant_key) WHERE units > 0
"""

STOCK_COVER = f"""
WITH {SALES}
SELECT variant_id, current_stock,
       sum(if(order_date >= DATE '2026-01-01' - 28, quantity, 0))::BIGINT AS recent_units,
       current_stock::BIGINT * 28 // nullif(recent_units, 0) AS days_of_cover,
       greatest(recent_units - current_stock, 0) AS reorder_units, max(order_date) AS last_sold
FROM product_variants LEFT JOIN sold ON variant_key = id AND order_date < DATE '2026-01-01'
GROUP BY variant_id, current_stock
"""
