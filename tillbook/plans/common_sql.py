"""DuckDB SQL fragments shared by the reference queries of several jobs.

The ``*_sql`` modules are reference implementations that the tests compare with the Spark jobs. They
favour simplicity over scalability, share no logic with the Spark code and are not run by any job.
"""

from __future__ import annotations

_WHITESPACE_REGEX = r"[\t-\r\x1C- \x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def strip(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_REGEX}+|{_WHITESPACE_REGEX}+$', '', 'g')"


def lower(expr: str) -> str:
    """Return SQL for Unicode lowercasing. DuckDB's own misses dotted capital I and final sigma."""
    final_sigma = (
        rf"regexp_replace({expr}, '([\p{{Lu}}\p{{Ll}}])Σ(\PL|$)', '\1ς\2', 'g')"
    )
    return f"lower(replace({final_sigma}, chr(304), 'i' || chr(775)))"


def normalize_handle_sql(raw_handle: str) -> str:
    """Return SQL that normalizes a handle using the Unicode rule."""
    return lower(f"ltrim({strip(raw_handle)}, '@')")


def normalize_ascii_handle_sql(raw_handle: str) -> str:
    """Return SQL that normalizes a handle using the ASCII rule."""
    return lower(f"ltrim(trim({raw_handle}, ' '), '@')")


def is_valid_handle_sql(handle: str) -> str:
    """Return a SQL predicate that validates a normalized handle against the Unicode rule."""
    return rf"regexp_full_match({handle}, '[\pL\pN_.]+')"


def is_valid_ascii_handle_sql(handle: str) -> str:
    """Return a SQL predicate that validates a normalized handle against the ASCII rule."""
    return f"regexp_full_match({handle}, '[a-z0-9_.]+')"


def utc_date_sql(timestamp: str) -> str:
    """Return SQL that converts a timestamp to its UTC date."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


IS_PROMOTABLE = "status = 'paid' AND NOT processed"
LINE_AMOUNT = "quantity::DECIMAL(20, 0) * unit_price"


def trimmed_cte(source_table: str) -> str:
    """Build the ``trimmed`` CTE, which adds normalized keys and the amount to staging lines."""
    return f"""
trimmed AS (
    SELECT *, {strip("paypal_reference")} AS ref, {strip("variant_id")} AS code,
           {normalize_handle_sql("insta_handle")} AS handle, {LINE_AMOUNT} AS amount
    FROM {source_table}
)"""


TRIMMED = trimmed_cte("order_entry")

SALES = """
sales AS (
    SELECT i.id AS item_id, i.quantity, i.unit_price, o.id AS order_key, o.order_id AS order_number,
           o.order_date, date_trunc('month', o.order_date)::DATE AS month, o.status, o.customer_id,
           o.paypal_reference AS ref, v.id AS variant_key, v.variant_id AS code, v.size,
           p.id AS product_id, p.category_id, p.base_price,
           i.quantity::DECIMAL(20, 0) * i.unit_price AS revenue,
           i.quantity::DECIMAL(20, 0) * p.procurement_price AS cost, revenue - cost AS profit
    FROM order_items i, shop_orders o, product_variants v, products p
    WHERE o.id = i.order_id AND v.id = i.variant_id AND p.id = v.product_id
),
sold AS (FROM sales WHERE status IN ('paid', 'picked_up')),
collected AS (FROM sales WHERE status = 'picked_up')"""

VALIDATED_REQUESTS = """
requests AS (
    SELECT DISTINCT *,
        CASE WHEN coalesce(trim(insta_handle, ' '), '') = '' THEN 'no_handle'
             WHEN coalesce(trim(paypal_reference, ' '), '') = '' THEN 'no_reference'
             WHEN coalesce(trim(variant_id, ' '), '') = '' THEN 'no_variant'
             WHEN (quantity > 0) IS NOT TRUE THEN 'bad_quantity'
             WHEN (unit_price >= 0) IS NOT TRUE THEN 'bad_price'
             WHEN variant_id NOT IN (SELECT variant_id FROM product_variants) THEN 'unknown_variant'
        END AS problem
    FROM intake_requests
)"""

SHOP_STATE = """
stock AS (SELECT variant_id AS code, current_stock::BIGINT AS units FROM product_variants),
ordered AS (SELECT paypal_reference AS ref FROM shop_orders WHERE ref IS NOT NULL)"""

LAST_ORDER_NUMBER = "(SELECT coalesce(max(order_id), 1000) FROM shop_orders)"


def allocate_orders_ctes(
    name: str, lines: str, stock: str = "stock", ordered: str = "ordered"
) -> str:
    """Build CTEs that allocate stock to the orders in ``lines`` sequentially, tracking it in a list.

    ``<name>`` contains each ``ref``, its ``outcome``, and the ``code``, ``quantity`` and
    ``units_left`` of its first failing line. ``<name>_stock`` and ``<name>_ordered`` hold the state
    after allocation.
    """
    return f"""
{name}_slots AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY code) AS slot
    FROM {stock} WHERE units < (SELECT sum(quantity) FROM {lines} l WHERE l.code = {stock}.code)
),
{name}_turns AS MATERIALIZED (
    SELECT ref, row_number() OVER (ORDER BY ref) AS turn,
           list({{code: code, known: known, slot: slot, quantity: quantity, so_far: so_far}}
                ORDER BY id) AS wants
    FROM (
        SELECT id, ref, code, slot, quantity, code IN (SELECT code FROM {stock}) AS known,
               (sum(quantity) OVER (PARTITION BY ref, code ORDER BY id))::BIGINT AS so_far
        FROM {lines} LEFT JOIN {name}_slots USING (code)
        WHERE ref NOT IN (FROM {ordered})
    )
    GROUP BY ref
),
{name}_steps(turn, shelf, failing) AS (
    SELECT 0::BIGINT, (SELECT coalesce(list(units ORDER BY slot), []) FROM {name}_slots), NULL::INT
    UNION ALL
    SELECT turn,
           if(failing IS NOT NULL, shelf, list_reduce(
               [[w.slot, w.quantity] FOR w IN wants IF w.slot IS NOT NULL],
               lambda s, w: s[:w[1] - 1] || [s[w[1]] - w[2]] || s[w[1] + 1:], shelf)),
           failing
    FROM (
        SELECT t.turn, shelf, wants,
               list_position([NOT w.known OR w.so_far > shelf[w.slot] FOR w IN wants], true)
                   AS failing
        FROM {name}_steps s JOIN {name}_turns t ON t.turn = s.turn + 1
    )
),
{name} AS MATERIALIZED (
    SELECT ref, w.code, w.quantity, shelf[w.slot] - w.so_far + w.quantity AS units_left,
           CASE WHEN failing IS NULL THEN 'accepted'
                WHEN w.known THEN 'short_stock' ELSE 'unknown_variant' END AS outcome
    FROM (SELECT *, wants[failing] AS w FROM {name}_steps JOIN {name}_turns USING (turn))
    UNION ALL BY NAME
    SELECT DISTINCT ref, 'duplicate_payment' AS outcome FROM {lines} WHERE ref IN (FROM {ordered})
),
{name}_sold AS (FROM {lines} WHERE ref IN (SELECT ref FROM {name} WHERE outcome = 'accepted')),
{name}_stock AS MATERIALIZED (
    SELECT code, (any_value(units) - coalesce(sum(quantity), 0))::BIGINT AS units
    FROM {stock} LEFT JOIN {name}_sold USING (code) GROUP BY code
),
{name}_ordered AS MATERIALIZED (FROM {ordered} UNION SELECT ref FROM {name}_sold)"""
