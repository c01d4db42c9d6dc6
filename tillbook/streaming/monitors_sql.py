"""DuckDB SQL equivalents of the final results of :mod:`.monitors`."""

from tillbook.plans.common_sql import IS_PROMOTABLE, TRIMMED, strip

STREAM_ORDER_SESSIONS = f"""
WITH {TRIMMED},
gaps AS (
    SELECT *, epoch_us(created_at)
        - lag(epoch_us(created_at)) OVER (PARTITION BY ref ORDER BY created_at) AS gap
    FROM trimmed
),
numbered AS (
    SELECT *,
           count(*) FILTER (gap > 1800000000) OVER (PARTITION BY ref ORDER BY created_at) AS spell
    FROM gaps
)
SELECT ref AS paypal_reference, min(created_at) AS first_at, max(created_at) AS last_at,
       count(*) AS n_lines, sum(amount) AS amount
FROM numbered GROUP BY ref, spell
"""


def _build_stock_level_sql(stock_expr: str) -> str:
    return f"""CASE WHEN {stock_expr} < 0 THEN 'oversold' WHEN {stock_expr} = 0 THEN 'out'
                    WHEN {stock_expr} <= 3 THEN 'low' ELSE 'ok' END"""


STREAM_STOCK_ALERTS = f"""
WITH {TRIMMED},
demand AS (
    SELECT code, t.id, quantity,
           current_stock - sum(quantity) OVER (PARTITION BY code ORDER BY created_at, t.id) AS rest
    FROM trimmed t JOIN product_variants v ON v.variant_id = code WHERE {IS_PROMOTABLE}
)
SELECT code AS variant_id, {_build_stock_level_sql("rest")} AS stock_level, id AS entry_id,
       rest::BIGINT AS stock_left
FROM demand WHERE stock_level <> {_build_stock_level_sql("rest + quantity")}
"""

STREAM_RESUBMISSIONS = f"""
WITH {TRIMMED}
SELECT DISTINCT request_id, id AS entry_id,
       (epoch_us(submitted_at) - epoch_us(created_at)) // 1000000 AS delay_seconds
FROM intake_requests r JOIN trimmed t
    ON ref = {strip("r.paypal_reference")} AND code = {strip("r.variant_id")}
   AND t.quantity = r.quantity
WHERE ref <> '' AND epoch_us(submitted_at) - epoch_us(created_at) BETWEEN 0 AND 86400000000
"""
