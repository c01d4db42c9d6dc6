"""DuckDB SQL equivalents of the plans in :mod:`.queue_checks`.

Suggestions for unknown variant codes are omitted because DuckDB measures edit distance in bytes.
"""

from tillbook.plans.common_sql import (
    IS_PROMOTABLE,
    LINE_AMOUNT,
    SALES,
    TRIMMED,
    lower,
    strip,
)

STRANDED_STATUSES = f"""
SELECT id, status, if(meant IN ('pending', 'paid', 'picked_up'), meant, NULL) AS clean_status,
       meant = 'paid' AS would_promote, ({LINE_AMOUNT})::DECIMAL(38, 2) AS amount
FROM (SELECT *, {lower(strip("status"))} AS meant FROM order_entry)
WHERE NOT processed AND status NOT IN ('pending', 'paid', 'picked_up')
"""

DUPLICATE_PAYMENTS = f"""
WITH {TRIMMED}, {SALES},
typed AS (
    SELECT ref, list_sort(list((code, quantity, unit_price))) AS lines
    FROM trimmed WHERE {IS_PROMOTABLE} GROUP BY ref
),
stored AS (SELECT ref, list_sort(list((code, quantity, unit_price))) AS items
           FROM sales GROUP BY ref)
SELECT o.paypal_reference, o.order_id, len(lines) AS n_lines, coalesce(len(items), 0) AS n_items,
       if(lines = items, 'already_promoted', 'different_lines') AS verdict
FROM typed LEFT JOIN stored USING (ref) JOIN shop_orders o ON o.paypal_reference = ref
"""

RECONCILE_STAGING = f"""
WITH {TRIMMED}, {SALES},
staged AS (
    SELECT ref, code, sum(quantity)::BIGINT AS units, sum(amount) AS amount
    FROM trimmed WHERE processed GROUP BY ALL
),
stored AS (
    SELECT ref, code, sum(quantity)::BIGINT AS units, sum(revenue) AS amount
    FROM sales WHERE ref IN (SELECT ref FROM staged) GROUP BY ALL
)
SELECT ref AS paypal_reference, code,
       coalesce(staged.units, 0) AS staged_units, coalesce(stored.units, 0) AS stored_units,
       coalesce(staged.amount, 0) AS staged_amount, coalesce(stored.amount, 0) AS stored_amount,
       CASE WHEN NOT EXISTS (FROM shop_orders o WHERE o.paypal_reference = ref) THEN 'no_order'
            WHEN stored.units IS NULL THEN 'not_stored'
            WHEN staged.units IS NULL THEN 'not_staged' ELSE 'differs' END AS finding
FROM staged FULL JOIN stored USING (ref, code)
WHERE staged_units <> stored_units OR staged_amount <> stored_amount
"""

DOUBLE_ENTRIES = f"""
WITH {TRIMMED}
SELECT id, lag(id) OVER alike AS previous_id, ref AS paypal_reference,
       epoch_us(created_at) - lag(epoch_us(created_at)) OVER alike AS gap_micros
FROM trimmed WHERE {IS_PROMOTABLE}
WINDOW alike AS (PARTITION BY ref, code, quantity, unit_price ORDER BY created_at, id)
QUALIFY gap_micros <= 60000000
"""

PRICE_OUTLIERS = f"""
WITH {TRIMMED}, {SALES},
medians AS (
    SELECT product_id, list_sort(list(unit_price))[(count(*) + 1) // 2] AS median_price
    FROM sales GROUP BY product_id
)
SELECT t.id, product_id, unit_price, median_price,
       if(unit_price < median_price, 'low', 'high') AS direction
FROM trimmed t JOIN product_variants v ON v.variant_id = code JOIN medians USING (product_id)
WHERE {IS_PROMOTABLE} AND (2 * unit_price < median_price OR unit_price > 2 * median_price)
"""
