"""DuckDB SQL equivalents of the final results of :mod:`.totals`."""

from tillbook.plans.common_sql import (
    LINE_AMOUNT,
    SALES,
    TRIMMED,
    lower,
    strip,
    utc_date_sql,
)

STREAM_MONTHLY_REVENUE = f"""
WITH {SALES}
SELECT month, status, count(*) AS n_items,
       sum(revenue) AS revenue, sum(cost) AS cost, sum(profit) AS profit
FROM sales GROUP BY month, status
"""

STREAM_ROLLING_DEMAND = f"""
WITH {TRIMMED}
SELECT to_timestamp((epoch_us(created_at) // 21600000000 - steps_back) * 21600) AS window_start,
       category_id, count(*) AS n_lines, sum(quantity)::BIGINT AS units, sum(amount) AS amount
FROM (SELECT *, unnest(range(4)) AS steps_back FROM trimmed WHERE status = 'paid')
LEFT JOIN product_variants v ON v.variant_id = code
LEFT JOIN products p ON p.id = product_id
GROUP BY ALL
"""

STREAM_DAILY_TAKINGS = f"""
SELECT day, if(meant IN ('pending', 'paid', 'picked_up'), meant, NULL) AS status,
       count(*) AS n_lines, sum(quantity)::BIGINT AS units, sum({LINE_AMOUNT}) AS amount
FROM (SELECT *, {utc_date_sql("created_at")} AS day, {lower(strip("status"))} AS meant FROM order_entry)
GROUP BY 1, 2
"""
