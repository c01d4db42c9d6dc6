"""DuckDB SQL equivalents of the jobs in :mod:`.products`."""

from tillbook.plans.common_sql import SALES

TOP_PRODUCTS = f"""
WITH {SALES},
profits AS (SELECT month, category_id, product_id, sum(profit) AS profit
            FROM collected GROUP BY ALL)
SELECT p.month, p.category_id,
       (row_number() OVER (PARTITION BY p.month, p.category_id
                           ORDER BY p.profit DESC, p.product_id))::INT AS place,
       p.product_id, p.profit, earlier.profit AS profit_year_before
FROM profits p LEFT JOIN profits earlier
    ON earlier.product_id = p.product_id AND earlier.month + INTERVAL 1 YEAR = p.month
QUALIFY place <= 3
"""

PRODUCT_ABC_CLASSES = f"""
WITH {SALES},
figures AS (
    SELECT id AS product_id,
           (SELECT coalesce(sum(revenue), 0) FROM collected c WHERE c.product_id = p.id) AS revenue,
           (SELECT coalesce(sum(current_stock), 0)::BIGINT FROM product_variants v
            WHERE v.product_id = p.id) * procurement_price AS stock_value
    FROM products p
)
SELECT product_id, revenue, row_number() OVER best AS place,
       sum(revenue) OVER best - revenue AS revenue_before,
       CASE WHEN revenue_before < 0.8 * sum(revenue) OVER () THEN 'A'
            WHEN revenue_before < 0.95 * sum(revenue) OVER () THEN 'B' ELSE 'C' END AS abc_class,
       stock_value::DECIMAL(38, 2) AS stock_value
FROM figures WINDOW best AS (ORDER BY revenue DESC, product_id)
"""

SIZE_MIX = f"""
WITH {SALES}
SELECT product_id,
       sum(if(size = 'XS', quantity, 0))::BIGINT AS units_xs,
       sum(if(size = 'S', quantity, 0))::BIGINT AS units_s,
       sum(if(size = 'M', quantity, 0))::BIGINT AS units_m,
       sum(if(size = 'L', quantity, 0))::BIGINT AS units_l,
       sum(if(size = 'XL', quantity, 0))::BIGINT AS units_xl,
       sum(if(size = 'XXL', quantity, 0))::BIGINT AS units_xxl,
       sum(if(size <> '', 0, quantity))::BIGINT AS units_unsized,
       sum(if(size NOT IN ('', 'XS', 'S', 'M', 'L', 'XL', 'XXL'), quantity, 0))::BIGINT
           AS units_other,
       sum(quantity)::BIGINT AS units_total
FROM sold GROUP BY product_id
"""

PRICE_HISTORY = f"""
WITH {SALES},
days AS (
    SELECT product_id, order_date AS valid_from, unit_price FROM sold
    GROUP BY product_id, order_date, unit_price
    QUALIFY row_number()
        OVER (PARTITION BY product_id, order_date ORDER BY count(*) DESC, unit_price DESC) = 1
),
changes AS (
    FROM days
    QUALIFY unit_price IS DISTINCT FROM lag(unit_price)
        OVER (PARTITION BY product_id ORDER BY valid_from)
),
periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) - 1 AS valid_to
    FROM changes
)
SELECT product_id, valid_from, valid_to, periods.unit_price, sum(quantity)::BIGINT AS units
FROM periods JOIN sold USING (product_id)
WHERE order_date BETWEEN valid_from AND coalesce(valid_to, 'infinity') GROUP BY ALL
"""

PRICE_RESPONSE = f"""
WITH {SALES},
points AS (
    SELECT category_id, ln((unit_price * 100)::BIGINT / (base_price * 100)::BIGINT) AS x,
           ln(quantity) AS y
    FROM sold WHERE base_price > 0 AND unit_price BETWEEN base_price * 0.5 AND base_price * 2
)
SELECT category_id, count(*) AS n_lines,
       if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
       if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept
FROM points GROUP BY category_id
"""

FREQUENT_BASKETS = f"""
WITH RECURSIVE {SALES},
contents AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY product_id) / count(DISTINCT order_key) OVER () AS share
    FROM (SELECT DISTINCT order_key, product_id FROM sold)
),
held(order_key, product_ids, by_chance) AS (
    SELECT order_key, [product_id], share FROM contents
    UNION ALL
    SELECT order_key, product_ids || [product_id] AS larger, by_chance * share
    FROM held JOIN contents USING (order_key)
    WHERE product_id > product_ids[-1] AND len(product_ids) < 4
    QUALIFY count(*) OVER (PARTITION BY larger) >= 10
)
SELECT product_ids, count(*) AS n_orders,
       n_orders / (SELECT count(DISTINCT order_key) FROM contents) / any_value(by_chance) AS lift
FROM held WHERE len(product_ids) > 1 GROUP BY product_ids
"""
