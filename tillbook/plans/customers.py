"""Customer identity resolution, deduplication, related records and retention."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    lit,
    months_between,
    size,
    sort_array,
    struct,
    when,
)

from tillbook.functions.dates import AS_OF
from tillbook.functions.handles import (
    is_valid_ascii_handle,
    is_valid_handle,
    normalize_ascii_handle,
    normalize_handle,
)
from tillbook.functions.numbers import line_amount, coalesce_zero, total_amount
from tillbook.functions.text import strip
from tillbook.operators.components import connected_components
from tillbook.operators.joins import lookup_join
from tillbook.operators.links import (
    PAGE_SIZE,
    collect_id_lists,
    collect_id_pages,
    get_link_children,
    get_link_parents,
)
from tillbook.operators.sales import (
    get_order_items,
    compute_order_totals,
    get_orders_by_status,
    get_variants,
)
from tillbook.operators.staging import REFERENCE_COLUMN
from tillbook.runtime import materialize, spool
from tillbook.schema import CUSTOMERS, PAID, SHOP_ORDERS
from tillbook.sources.store import Changes, open_store, open_tables


def resolve_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each raw handle with the Unicode and ASCII rules and map it to its customer.

    A normalized handle is null if it fails that rule's validation. Customers are joined on the
    Unicode handle.
    """
    tables = open_tables(spark, data_dir)
    unicode_handle = normalize_handle("typed_handle")
    ascii_handle = normalize_ascii_handle("typed_handle")
    handles = (
        tables["order_entry"]
        .groupBy(col("insta_handle").alias("typed_handle"))
        .agg(count("*").alias("n_lines"))
        .withColumns(
            {
                "unicode_handle": when(is_valid_handle(unicode_handle), unicode_handle),
                "ascii_handle": when(is_valid_ascii_handle(ascii_handle), ascii_handle),
            }
        )
    )
    customers = tables["customers"].selectExpr(
        "insta_handle AS unicode_handle", "id AS customer_id"
    )
    return lookup_join(handles, customers, "unicode_handle", "left").select(
        *handles.columns, "customer_id"
    )


def merge_duplicate_customers(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Deduplicate customers by normalized handle, keeping the record with the lowest id.

    The merged customers and their reassigned orders are written in one commit. Returns each
    surviving customer with its ``merged_ids`` and its order count after the merge.
    """
    store = open_store(spark, store_dir, data_dir)
    customers = store["customers"].withColumn(
        "insta_handle", normalize_handle("insta_handle")
    )
    survivors = customers.groupBy("insta_handle").agg(F.min("id").alias("survivor"))
    with_survivor = materialize(lookup_join(customers, survivors, "insta_handle"))
    id_mapping = with_survivor.filter("id != survivor").selectExpr(
        "id AS customer_id", "survivor"
    )
    orders = lookup_join(
        store["shop_orders"], id_mapping, "customer_id", "left"
    ).withColumn("customer_id", coalesce("survivor", "customer_id"))
    merged_tables = {
        "customers": with_survivor.filter("id = survivor").select(CUSTOMERS.columns),
        "shop_orders": orders.select(SHOP_ORDERS.columns),
    }
    committed = store.commit(Changes(merged_tables))

    merged_ids = collect_id_lists(id_mapping, ["survivor"], "customer_id", "ids").toDF(
        "id", "merged_ids"
    )
    order_counts = (
        committed["shop_orders"].groupBy("customer_id").count().toDF("id", "n_orders")
    )
    return (
        committed["customers"]
        .join(merged_ids, "id", "left")
        .join(order_counts, "id", "left")
        .withColumns(
            {
                "merged_ids": coalesce("merged_ids", array()),
                "n_orders": coalesce_zero("n_orders"),
            }
        )
    )


def related_handles(
    spark: SparkSession, data_dir: str, *, max_sharers: int = 5
) -> DataFrame:
    """Cluster handles transitively by shared payments to find households and secondary accounts.

    A reference with more than ``max_sharers`` handles is treated as a placeholder, such as ``cash``,
    and creates no edges. Each cluster is identified by its first handle in binary order.
    """
    normalized = open_tables(spark, data_dir)["order_entry"].select(
        strip(REFERENCE_COLUMN).alias(REFERENCE_COLUMN),
        normalize_handle("insta_handle").alias("handle"),
    )
    validated = normalized.distinct().withColumn(
        "is_valid", is_valid_handle(col("handle"))
    )
    valid_pairs = materialize(validated).filter("is_valid")
    handle_counts = (
        valid_pairs.filter(col(REFERENCE_COLUMN) != "")
        .groupBy(REFERENCE_COLUMN)
        .count()
    )
    shared_refs = spool(handle_counts.filter(col("count").between(2, max_sharers)))
    min_handle = F.min("handle").over(Window.partitionBy(REFERENCE_COLUMN))
    edges = (
        lookup_join(valid_pairs, shared_refs, REFERENCE_COLUMN)
        .select(min_handle, "handle")
        .toDF("a", "b")
    )
    components = materialize(connected_components(edges))
    clusters = components.groupBy("component").agg(
        F.min("node").alias("first"), count("*").alias("n")
    )
    return (
        valid_pairs.selectExpr("handle AS node")
        .distinct()
        .join(lookup_join(components, clusters, "component"), "node", "left")
        .selectExpr(
            "node AS insta_handle",
            "coalesce(first, node) AS cluster_handle",
            "coalesce(n, 1) AS cluster_size",
        )
    )


def uncollected_orders(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, grace_days: int = 14
) -> DataFrame:
    """List paid orders older than ``grace_days`` with their handle and items, for pickup reminders.

    ``goods`` holds the units per variant code, and is empty for an order without items.
    """
    tables = open_tables(spark, data_dir)
    overdue = get_orders_by_status(tables, [PAID]).filter(
        col("order_date") < as_of - timedelta(grace_days)
    )
    variant_totals = (
        lookup_join(get_order_items(tables), overdue, "order_key", "left_semi")
        .groupBy("order_key", "variant_key")
        .agg(F.sum("quantity").alias("units"), F.sum(line_amount()).alias("amount"))
    )
    order_goods = (
        lookup_join(variant_totals, get_variants(tables), "variant_key")
        .groupBy("order_key")
        .agg(
            sort_array(collect_list(struct("code", "units"))).alias("goods"),
            total_amount("amount").alias("amount"),
        )
    )
    handles = tables["customers"].selectExpr("id AS customer_id", "insta_handle")
    return lookup_join(
        overdue.join(order_goods, "order_key", "left"), handles, "customer_id"
    ).select(
        col("order_number").alias("order_id"),
        "insta_handle",
        datediff(lit(as_of), "order_date").alias("days_waiting"),
        coalesce("goods", array()).alias("goods"),
        coalesce_zero("amount").alias("amount"),
    )


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention for each first-purchase cohort.

    Returns one row per ``cohort_month`` and month offset (``months_since``) that has an order.
    Includes paid and picked-up orders, even those without items.
    """
    tables = open_tables(spark, data_dir)
    active_months = (
        get_orders_by_status(tables)
        .join(compute_order_totals(tables), "order_key", "left")
        .groupBy("customer_id", "month")
        .agg(F.sum("amount").alias("amount"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = months_between("month", "cohort_month").cast("int")
    # Every member of a cohort is active in its first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        active_months.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            count("*").alias("active_customers"),
            total_amount("amount").alias("revenue"),
        )
        .withColumn("cohort_size", cohort_size)
        .select(
            "cohort_month", "months_since", "cohort_size", "active_customers", "revenue"
        )
    )


def link_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each customer's orders, each order's items and each variant's items, one row per parent.

    A parent without children has an empty list. For parents with more children than one row can
    hold, use :func:`link_pages`.
    """
    tables = open_tables(spark, data_dir)
    parent_keys = ["link", "parent_id"]
    return (
        get_link_parents(tables)
        .join(
            collect_id_lists(
                get_link_children(tables), parent_keys, "child_id", "child_ids"
            ),
            parent_keys,
            "left",
        )
        .withColumn("child_ids", coalesce("child_ids", array()))
        .withColumn("n_children", size("child_ids").cast("long"))
    )


def link_pages(
    spark: SparkSession, data_dir: str, *, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate the child ids of :func:`link_records` into numbered pages of up to ``page_size``."""
    children = get_link_children(open_tables(spark, data_dir))
    return collect_id_pages(
        children, ["link", "parent_id"], "child_id", "child_ids", page_size
    )
