"""DuckDB SQL reference queries for :mod:`.catalog`."""

_VARIANTS = """
variants AS (
    SELECT v.*, p.name, p.base_price, rank() OVER (ORDER BY p.name, size NULLS LAST) AS sort_rank
    FROM product_variants v JOIN products p ON p.id = product_id
)"""

CURRENT_STOCK_OVERVIEW = f"""
WITH {_VARIANTS}
SELECT variant_id, name AS product_name, size, current_stock,
       CASE WHEN current_stock = 0 THEN 'out' WHEN current_stock <= 3 THEN 'low' ELSE 'ok' END
           AS stock_level,
       sort_rank
FROM variants
"""

PRODUCT_CATALOG = """
SELECT p.id, p.name, c.name AS category, base_price, procurement_price,
       rank() OVER (ORDER BY p.name) AS sort_rank
FROM products p JOIN product_categories c ON c.id = category_id
"""

VARIANT_OPTIONS = f"""
WITH {_VARIANTS}
SELECT variant_id, name || if(size <> '', ' — ' || size, '') || ' (' || variant_id || ')' AS label,
       current_stock, base_price, sort_rank
FROM variants
"""

NESTED_CATALOG_EXPORT = """
SELECT variant_id, size, current_stock,
       {name: p.name, description: description, base_price: base_price, category: {name: c.name}}
           AS product
FROM product_variants JOIN products p ON p.id = product_id
JOIN product_categories c ON c.id = category_id
"""
