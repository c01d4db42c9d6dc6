"""DuckDB SQL reference queries for :mod:`.audits`."""

from collections.abc import Iterator

from tillbook.plans.linked_sql import DOCUMENTS, NUMBER_TYPES
from tillbook.schema import STORED_TABLES, Field, Table

_SCHEMA_VALUES_SQL = ",\n".join(
    f"('{table.name}', '{field.name}', '{field.type}', {field.nullable}, {field.unique}, "
    f"'{field.parent or ''}', {field.default is not None})"
    for table in STORED_TABLES
    for field in table.fields
)

TYPED_CELLS = rf"""{DOCUMENTS},
declared(table_name, column_name, type, nullable, is_unique, parent, has_default) AS (
    VALUES {_SCHEMA_VALUES_SQL}
),
raw AS (
    SELECT line_id, declared.*, json_type(doc, '$.' || column_name) AS kind,
           json_extract_string(doc, '$.' || column_name) AS text
    FROM documents JOIN declared ON table_name = sheet WHERE doc IS NOT NULL
),
typed AS MATERIALIZED (
    SELECT *, CASE
        WHEN type = 'bigint' AND kind LIKE '%BIGINT' THEN try_cast(text AS BIGINT)::VARCHAR
        WHEN type = 'int' AND kind LIKE '%BIGINT' THEN try_cast(text AS INT)::VARCHAR
        WHEN type = 'decimal(10,2)' AND kind IN {NUMBER_TYPES}
            THEN try_cast(text AS DECIMAL(10, 2))::VARCHAR
        WHEN type = 'decimal(5,4)' AND kind IN {NUMBER_TYPES}
            THEN try_cast(text AS DECIMAL(5, 4))::VARCHAR
        WHEN (type, kind) IN (('boolean', 'BOOLEAN'), ('string', 'VARCHAR')) THEN text
        WHEN type = 'date' AND regexp_full_match(text, '\d{{4}}-\d\d-\d\d')
            THEN try_cast(text AS DATE)::VARCHAR
        WHEN type = 'timestamp' AND regexp_matches(text, '^\d{{4}}-.*:.*(Z|[+-]\d\d(:?\d\d)?)$')
            THEN try_cast(text AS TIMESTAMPTZ)::VARCHAR
        END AS value
    FROM raw
)"""

CELL_VIOLATIONS = """
missing AS (
    SELECT line_id, table_name, column_name,
           CASE WHEN kind IS NULL THEN 'absent' WHEN kind = 'NULL' THEN 'null' ELSE 'unfit' END
               AS cause
    FROM cells
    WHERE value IS NULL AND NOT nullable
      AND NOT (kind IS NULL AND (has_default OR column_name = 'id'))
),
out_of_range AS (
    SELECT line_id, table_name, column_name FROM cells c
    WHERE CASE
        WHEN column_name LIKE '%price' OR column_name = 'current_stock' THEN value::DOUBLE < 0
        WHEN column_name LIKE 'quantity%' THEN value::INT <= 0
        WHEN column_name = 'ratio' THEN value::DOUBLE <= 0 OR value::DOUBLE > 1
        WHEN column_name = 'effective_to' THEN value <= (
            SELECT value FROM cells WHERE line_id = c.line_id AND column_name = 'effective_from')
        WHEN column_name = 'status' AND table_name = 'shop_orders'
            THEN value NOT IN ('pending', 'paid', 'picked_up') END
)"""

DUMP_CELLS = f"{TYPED_CELLS}, cells AS (FROM typed), {CELL_VIOLATIONS}"

AUDIT_REQUIRED = f"WITH {DUMP_CELLS} FROM missing"

AUDIT_DOMAINS = f"WITH {DUMP_CELLS} FROM out_of_range"

AUDIT_UNIQUE = f"""
WITH {DUMP_CELLS}
SELECT line_id, table_name, column_name, count(*) OVER same AS n_sharing,
       min(line_id) OVER same AS first_line_id
FROM cells WHERE is_unique AND value IS NOT NULL
WINDOW same AS (PARTITION BY table_name, column_name, value)
QUALIFY n_sharing > 1
"""

AUDIT_FOREIGN_KEYS = f"""
WITH {DUMP_CELLS}
SELECT line_id, table_name, column_name, value::BIGINT AS missing_id
FROM cells c
WHERE parent <> '' AND value IS NOT NULL AND NOT EXISTS (
    FROM cells WHERE table_name = c.parent AND column_name = 'id' AND value = c.value)
"""

COMPARE_STOCK_COPIES = f"""
WITH {DUMP_CELLS},
exported AS (
    SELECT line_id, max(value) FILTER (column_name = 'variant_id') AS variant_id,
           (max(value) FILTER (column_name = 'current_stock'))::INT AS current_stock,
           (max(value) FILTER (column_name = 'product_id'))::BIGINT AS product_id,
           max(value) FILTER (column_name = 'size') AS size
    FROM cells WHERE table_name = 'product_variants' GROUP BY line_id HAVING variant_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY variant_id)
)
SELECT variant_id,
       CASE WHEN s.id IS NULL THEN 'only_exported'
            WHEN e.line_id IS NULL THEN 'only_stored' ELSE 'changed' END AS change,
       if(change <> 'changed', [], list_where(
           ['current_stock', 'product_id', 'size'],
           [e.current_stock IS DISTINCT FROM s.current_stock,
            e.product_id IS DISTINCT FROM s.product_id,
            e.size IS DISTINCT FROM s.size])) AS changed_columns,
       e.current_stock AS exported_stock, s.current_stock AS stored_stock
FROM exported e FULL JOIN product_variants s USING (variant_id)
WHERE change <> 'changed' OR len(changed_columns) > 0
"""

AUDIT_ORDER_NUMBERS = """
SELECT order_id + 1 AS first_missing, lead(order_id) OVER (ORDER BY order_id) - 1 AS last_missing,
       last_missing - order_id AS n_missing
FROM (SELECT order_id FROM shop_orders WHERE order_id > 1000 UNION SELECT 1000)
QUALIFY n_missing IS DISTINCT FROM 0
"""


def _generate_violation_queries(table: Table, field: Field) -> Iterator[str]:
    name = field.name
    is_duplicate = (
        f"{name} IN (SELECT {name} FROM {table.name} GROUP BY 1 HAVING count(*) > 1)"
    )
    is_orphan = f"{name} IN (SELECT {name} FROM {table.name} EXCEPT SELECT id FROM {field.parent})"
    for rule, applies, violation_predicate in (
        ("required", not field.nullable, f"{name} IS NULL"),
        ("check", field.check, f"NOT ({field.check})"),
        ("unique", field.unique, is_duplicate),
        ("foreign_key", field.parent, is_orphan),
    ):
        if applies:
            yield f"""
SELECT '{table.name}' AS table_name, '{name}' AS column_name, '{rule}' AS rule,
       count(*) AS n_violations, min(id) AS first_id
FROM {table.name} WHERE {violation_predicate}
"""


AUDIT_STORED_TABLES = "UNION ALL".join(
    sql
    for table in STORED_TABLES
    for field in table.fields
    for sql in _generate_violation_queries(table, field)
)
