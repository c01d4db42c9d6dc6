"""DuckDB SQL equivalents of the jobs in :mod:`.revenue`."""

from tillbook.plans.common_sql import SALES

MONTHLY_REVENUE = f"""
WITH {SALES}
SELECT month, sum(revenue) AS revenue, sum(cost) AS cost, sum(profit) AS profit
FROM collected GROUP BY month ORDER BY month
"""

MONTHLY_REVENUE_PAID = f"""
WITH {SALES}
SELECT *, (row_number() OVER (ORDER BY month))::INT AS list_position
FROM (
    SELECT strftime(order_date, '%b %Y') AS month,
           sum(revenue) AS revenue, sum(cost) AS cost, sum(profit) AS profit
    FROM sales WHERE status = 'paid' GROUP BY 1
)
"""

LINE_ECONOMICS = f"""
WITH {SALES}
SELECT item_id, order_number, order_date, status, customer_id, product_id,
       revenue::DECIMAL(38, 2) AS revenue, cost::DECIMAL(38, 2) AS cost,
       profit::DECIMAL(38, 2) AS profit
FROM sales
"""

REVENUE_ROLLUP = f"""
WITH {SALES}
SELECT month, c.name AS category, count(DISTINCT order_key) AS n_orders,
       sum(quantity)::BIGINT AS units, sum(revenue) AS revenue,
       sum(if(unit_price < base_price, quantity::DECIMAL(20, 0) * base_price - revenue, 0))
           AS discount,
       sum(profit) AS profit
FROM collected JOIN product_categories c ON c.id = category_id
GROUP BY CUBE (month, c.name) HAVING count(*) > 0
"""

PROFIT_BRIDGE = f"""
WITH {SALES},
both_years AS (
    SELECT month, category_id, product_id, sum(n) AS units, sum(gain) AS earned,
           sum(old_n) AS old_units, sum(old_gain) AS old_earned,
           ((old_earned * 100)::HUGEINT // old_units * (units - old_units))::DECIMAL(30, 0) * 0.01
               AS by_volume
    FROM (
        SELECT month, category_id, product_id, quantity AS n, profit AS gain FROM collected
        UNION ALL BY NAME
        SELECT (month + INTERVAL 1 YEAR)::DATE AS month, category_id, product_id,
               quantity AS old_n, profit AS old_gain
        FROM collected
    )
    GROUP BY month, category_id, product_id
)
SELECT month, category_id,
       if(month >= min(month) OVER () + INTERVAL 1 YEAR, coalesce(sum(old_earned), 0), NULL)
           AS profit_year_before,
       if(profit_year_before IS NULL, NULL, sum(if(old_units IS NULL, earned, 0))) AS new_products,
       if(profit_year_before IS NULL, NULL, sum(if(units IS NULL, -old_earned, 0)))
           AS dropped_products,
       if(profit_year_before IS NULL, NULL, coalesce(sum(by_volume), 0)) AS volume,
       coalesce(sum(earned), 0) - profit_year_before - new_products - dropped_products - volume
           AS price,
       coalesce(sum(earned), 0) AS profit
FROM both_years WHERE month <= (SELECT max(month) FROM collected) GROUP BY month, category_id
"""
