"""DuckDB SQL equivalents of the jobs in :mod:`.loading`."""

from tillbook.plans.audits_sql import CELL_VIOLATIONS, DUMP_CELLS, TYPED_CELLS
from tillbook.schema import STORED_TABLES


def _value_or_default_sql(column: str, default: str) -> str:
    return (
        f"(max(if(kind IS NULL, {default}, value)) FILTER (column_name = '{column}'))"
    )


LOAD_TABLES = f"""
WITH {DUMP_CELLS},
ids AS (
    SELECT line_id, if(kind IS NOT NULL, value::BIGINT,
        coalesce(max(value::BIGINT) OVER (PARTITION BY table_name), 0)
            + row_number() OVER (PARTITION BY table_name, kind ORDER BY line_id)) AS id
    FROM cells WHERE column_name = 'id'
)
SELECT line_id, table_name, id,
       {_value_or_default_sql("procurement_price", "'0'")}::DECIMAL(10, 2) AS procurement_price,
       {_value_or_default_sql("current_stock", "'0'")}::INT AS current_stock,
       {_value_or_default_sql("status", "if(table_name = 'shop_orders', 'pending', 'paid')")} AS status,
       {_value_or_default_sql("restocked_at", "'2026-01-01'")}::DATE AS restocked_at,
       {_value_or_default_sql("processed", "'false'")}::BOOLEAN AS processed,
       {_value_or_default_sql("created_at", "'2026-01-01 00:00:00+00'")}::TIMESTAMPTZ AS created_at
FROM cells JOIN ids USING (line_id) GROUP BY line_id, table_name, id
"""


def _validation_ctes(stored: str, is_merge: bool) -> str:
    """Return CTEs that validate the dump against the ``stored`` cells.

    The final CTE, ``judged``, holds each dump line's ``fault``.
    """
    # Foreign key chains are at most three levels deep, so three passes find every orphan.
    cascade_ctes = ",".join(f"""
standing_{step + 1} AS MATERIALIZED (
    FROM standing_{step} WHERE line_id NOT IN (
        SELECT line_id FROM standing_{step} c WHERE parent <> '' AND NOT EXISTS (
            FROM (FROM standing_{step} UNION ALL BY NAME FROM stored)
            WHERE table_name = c.parent AND column_name = 'id' AND value = c.value))
)""" for step in range(3))
    return f"""{TYPED_CELLS},
stored(table_name, column_name, value, owner) AS MATERIALIZED ({stored}),
ids AS (
    SELECT line_id, try_cast(value AS BIGINT) AS id,
           line_id > min(line_id) OVER (PARTITION BY table_name, value) AS is_later
    FROM typed WHERE column_name = 'id'
),
cells AS MATERIALIZED (
    SELECT t.* REPLACE (coalesce(kind, if(owner IS NULL, NULL, 'KEPT')) AS kind,
                        if(kind IS NULL, s.value, t.value) AS value)
    FROM typed t JOIN ids USING (line_id)
    LEFT JOIN stored s
        ON s.table_name = t.table_name AND s.column_name = t.column_name AND owner = id
), {CELL_VIOLATIONS},
incomplete AS (
    SELECT line_id FROM missing UNION SELECT line_id FROM ids WHERE {is_merge} AND id IS NULL
),
later AS (SELECT line_id FROM ids WHERE {is_merge} AND is_later),
sound AS MATERIALIZED (
    FROM cells
    WHERE line_id NOT IN (FROM incomplete UNION SELECT line_id FROM out_of_range UNION FROM later)
),
repeats AS (
    SELECT line_id FROM sound WHERE is_unique AND value IS NOT NULL
    QUALIFY line_id > min(line_id) OVER (PARTITION BY table_name, column_name, value)
    UNION
    SELECT line_id FROM sound NATURAL JOIN stored NATURAL JOIN ids WHERE is_unique AND id <> owner
    UNION
    FROM later
),
standing_0 AS MATERIALIZED (FROM sound WHERE line_id NOT IN (FROM repeats)), {cascade_ctes},
judged AS (
    SELECT line_id, sheet AS table_name,
           CASE WHEN doc IS NULL THEN 'unreadable'
                WHEN line_id IN (FROM incomplete) THEN 'required'
                WHEN line_id IN (SELECT line_id FROM out_of_range) THEN 'check'
                WHEN line_id IN (FROM repeats) THEN 'duplicate'
                WHEN line_id NOT IN (SELECT line_id FROM standing_3) THEN 'orphan' END AS fault
    FROM documents WHERE sheet IN (SELECT table_name FROM declared)
)"""


LOAD_WITH_CONSTRAINTS = f"""
WITH {_validation_ctes(stored="SELECT '', '', '', 0 LIMIT 0", is_merge=False)}
SELECT line_id, table_name, coalesce(fault, 'loaded') AS outcome FROM judged
"""

_STORED_CELLS = "\nUNION ALL\n".join(
    f"SELECT '{table.name}', '{field.name}', {field.name}::VARCHAR, id FROM {table.name}"
    for table in STORED_TABLES
    for field in table.fields
)

MERGE_DUMP = f"""
WITH {_validation_ctes(stored=_STORED_CELLS, is_merge=True)}
SELECT line_id, table_name,
       coalesce(fault, if(EXISTS (FROM stored WHERE table_name = j.table_name AND owner = id),
                          'updated', 'inserted')) AS outcome
FROM judged j LEFT JOIN ids USING (line_id)
"""

_TABLE_SIZES = "\nUNION ALL\n".join(
    f"""SELECT '{table.name}' AS table_name, count(*) AS row_count, min(id) AS min_id,
       coalesce(max(id), 0) + 1 AS next_id,
       (SELECT count(*) FROM (DESCRIBE {table.name}))::INT AS column_count
FROM {table.name}""" for table in STORED_TABLES
)

RESET_TABLES = f"SELECT * EXCLUDE (column_count) FROM ({_TABLE_SIZES})"

PUBLISH_FOR_ROLES = f"""
SELECT role_name, table_name,
       clearance >= CASE WHEN table_name LIKE 'product%' THEN 0
                         WHEN table_name IN ('customers', 'shop_orders', 'order_items') THEN 1
                         ELSE 2 END AS visible,
       if(visible, sizes.row_count, 0) AS row_count, column_count
FROM (VALUES ('anon', 0), ('authenticated', 1), ('service_role', 2)) roles(role_name, clearance),
     ({_TABLE_SIZES}) sizes
"""
