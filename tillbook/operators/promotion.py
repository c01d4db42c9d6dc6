"""Validate pending staging lines and promote them to orders, recording rejection reasons.

Lines that share a payment reference form one order. Orders are processed in binary sort order of
their references. An order is accepted unless its payment already has an order, it contains an
unknown variant, or it requests more of a variant than remains after previously accepted orders.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    every,
    expr,
    format_string,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from tillbook.functions.numbers import coalesce_zero
from tillbook.operators.allocation import CLAIMS_PER_SLICE, orders_short_of_stock
from tillbook.operators.joins import lookup_join, union_all
from tillbook.operators.ordering import with_row_number, with_preceding_sums
from tillbook.operators.staging import REFERENCE_COLUMN, clean_handles_only, clean_lines
from tillbook.runtime import materialize, locked_cached_property, spool
from tillbook.schema import Tables

ACCEPTED = "accepted"
SHORT_STOCK = "short_stock"
FIRST_ORDER_NUMBER = 1001

# Error message templates for the lines of rejected orders.
DUPLICATE_NOTE = "paypal_reference '%s' already has an order"
UNKNOWN_VARIANT_NOTE = "variant_id '%s' not found in product_variants"
SHORTAGE_NOTE = "variant '%s': insufficient stock (current: %d, requested: %d)"
FIRST_LINE_SHORTAGE_NOTE = "variant '%s': insufficient stock (have %d, need %d)"
LINKED_SHORTAGE_NOTE = (
    "variant_id '%s': insufficient stock (current: %d, requested: %d)"
)

_HEADER_FIELDS = ("customer_name", "insta_handle", "order_date")


@dataclass(frozen=True)
class PromotionRules:
    """Configuration for a promotion mode.

    With ``skip_bad_lines``, a line that failed cleaning is skipped and the remaining lines still
    form an order. Without it, only a failure on the first line counts, and it rejects the whole
    order. ``clean`` is the cleaning function applied to lines from the staging table.
    """

    skip_bad_lines: bool = True
    shortage_note: str = SHORTAGE_NOTE
    first_order_number: int = FIRST_ORDER_NUMBER
    clean: Callable[..., DataFrame] = clean_lines

    @property
    def is_skipped(self) -> Column:
        """Whether a cleaned line is excluded from its order."""
        return isnotnull("error") if self.skip_bad_lines else lit(False)


EVERY_LINE_RULES = PromotionRules()
FIRST_LINE_RULES = PromotionRules(
    skip_bad_lines=False,
    shortage_note=FIRST_LINE_SHORTAGE_NOTE,
    clean=clean_handles_only,
)
LINKED_RULES = PromotionRules(shortage_note=LINKED_SHORTAGE_NOTE, first_order_number=1)


@dataclass(eq=False)
class PromotionRun:
    """The results of one promotion run over ``cleaned`` lines, as returned by :mod:`.staging`.

    Each step is computed on first access and persisted to shared storage, so all tables written
    from one run are consistent and only the steps that a caller uses are evaluated.
    """

    tables: Tables
    cleaned: DataFrame
    rules: PromotionRules = EVERY_LINE_RULES
    slice_claims: int = CLAIMS_PER_SLICE

    @locked_cached_property
    def lines(self) -> DataFrame:
        """All lines, with the ``variant_key`` and opening ``stock`` for known variant codes.

        A variant ``is_scarce`` if total demand exceeds its stock. Only these variants can cause a
        shortage, so only their lines go through allocation. Customer and date columns are kept in
        :attr:`orders`, so that they are shuffled once per order instead of once per line.

        A variant ``is_sold_out`` if each of its lines individually exceeds its stock. Like a line
        with an unknown code, such a line fails regardless of the outcome of other orders.
        """
        return spool(
            lookup_join(
                self.cleaned.drop(*_HEADER_FIELDS), self._shelf, "variant_id", "left"
            )
        )

    @locked_cached_property
    def order_lines(self) -> DataFrame:
        """The lines that belong to an order, which excludes skipped lines."""
        return self.lines.filter(~self.rules.is_skipped)

    @locked_cached_property
    def orders(self) -> DataFrame:
        """One row per order, with its first line's fields and any failures known before allocation.

        ``barred`` is an order-level failure, which takes precedence over line-level failures.
        ``fails_by`` is the id of the first line whose variant is unknown or sold out, if any.
        """
        header = struct(*_HEADER_FIELDS, "problem", "error")
        order_headers = (
            self.cleaned.filter(~self.rules.is_skipped)
            .groupBy(REFERENCE_COLUMN)
            .agg(min_by(header, "id").alias("header"), count("*").alias("n_lines"))
        )
        unfulfillable_orders = self._hopeless_lines.groupBy(REFERENCE_COLUMN).agg(
            F.min("id").alias("fails_by"),
            every(isnotnull("variant_key")).alias("codes_known"),
        )
        existing_orders = self.tables["shop_orders"].select(
            REFERENCE_COLUMN, lit(True).alias("is_stored")
        )
        order_failure = when(
            isnotnull("header.error"),
            _failure_struct(col("header.problem"), col("header.error")),
        ).when(
            col("is_stored"),
            _formatted_failure("duplicate_payment", DUPLICATE_NOTE, REFERENCE_COLUMN),
        )
        return materialize(
            order_headers.join(existing_orders, REFERENCE_COLUMN, "left")
            .join(unfulfillable_orders, REFERENCE_COLUMN, "left")
            .select(
                REFERENCE_COLUMN,
                *(f"header.{name}" for name in _HEADER_FIELDS),
                "n_lines",
                expr("codes_known IS NOT FALSE AS codes_known"),
                "fails_by",
                order_failure.alias("barred"),
            )
        )

    @locked_cached_property
    def claims(self) -> DataFrame:
        """The ``units`` that each otherwise valid ``order`` requests of each scarce ``variant``."""
        invalid_orders = self.orders.filter("barred IS NOT NULL OR NOT codes_known")
        return _build_stock_claims(
            lookup_join(
                self.order_lines.filter("is_scarce"),
                invalid_orders,
                REFERENCE_COLUMN,
                "left_anti",
            )
        )

    @locked_cached_property
    def short_orders(self) -> DataFrame:
        """The references of otherwise valid orders that are rejected for insufficient stock."""
        sold_out_orders = self.orders.filter(
            "barred IS NULL AND codes_known AND fails_by IS NOT NULL"
        )
        return sold_out_orders.select(REFERENCE_COLUMN).union(self._outrun_orders)

    @locked_cached_property
    def accepted_orders(self) -> DataFrame:
        """The orders that are allocated stock, with ``n_lines`` and their first line's fields."""
        eligible_orders = self.orders.filter("barred IS NULL AND fails_by IS NULL")
        return eligible_orders.select(
            REFERENCE_COLUMN, *_HEADER_FIELDS, "n_lines"
        ).join(self._outrun_orders, REFERENCE_COLUMN, "left_anti")

    @locked_cached_property
    def accepted_lines(self) -> DataFrame:
        """The lines of the accepted orders."""
        return self.of_accepted_orders(self.lines)

    @locked_cached_property
    def numbered_orders(self) -> DataFrame:
        """The accepted orders, numbered by :func:`assign_order_numbers` in processing order."""
        existing_orders = self.tables["shop_orders"]
        return assign_order_numbers(
            self.accepted_orders, [REFERENCE_COLUMN], existing_orders, self.rules
        )

    @locked_cached_property
    def numbered_lines(self) -> DataFrame:
        """The accepted lines with their ``order_key`` and row number within the run (``place``)."""
        in_stock_lines = self.order_lines.filter(
            "variant_key IS NOT NULL AND NOT is_sold_out"
        )
        lines = in_stock_lines.select(
            "id", REFERENCE_COLUMN, "variant_key", "quantity", "unit_price"
        )
        orders = self.numbered_orders.select(REFERENCE_COLUMN, "order_key")
        return with_row_number(
            lookup_join(lines, orders, REFERENCE_COLUMN), "place", ["order_key", "id"]
        )

    @locked_cached_property
    def rejections(self) -> DataFrame:
        """The rejected orders, with the ``outcome`` and ``error`` of their first failure.

        For a line-level failure, ``failed_code`` is the variant code of the failing line.
        """
        unknown_variant = _formatted_failure(
            "unknown_variant", UNKNOWN_VARIANT_NOTE, "variant_id"
        )
        failure_reason = when(isnull("variant_key"), unknown_variant).otherwise(
            self._shortage("stock")
        )
        failures = (
            self.orders.filter("barred IS NOT NULL").select(
                REFERENCE_COLUMN, col("barred").alias("why")
            ),
            self._hopeless_lines.withColumn("why", failure_reason),
            self._short_lines(),
        )
        # Order-level failures take precedence because their line id is null and nulls sort first.
        return spool(
            union_all(failures, fill_missing=True)
            .groupBy(REFERENCE_COLUMN)
            .agg(F.min(struct("id", "variant_id", "why")).alias("first"))
            .select(
                REFERENCE_COLUMN,
                "first.why.*",
                col("first.variant_id").alias("failed_code"),
            )
        )

    @locked_cached_property
    def rejected_lines(self) -> DataFrame:
        """The lines of the rejected orders, each with its order's ``outcome`` and ``error``."""
        failures = self.rejections.select(REFERENCE_COLUMN, "outcome", "error")
        return lookup_join(
            self.order_lines.select("id", REFERENCE_COLUMN), failures, REFERENCE_COLUMN
        )

    @locked_cached_property
    def verdicts(self) -> DataFrame:
        """Each order's ``outcome``, with either its ``error`` or its number, handle and date."""
        rejected = self.rejections.select(REFERENCE_COLUMN, "outcome", "error")
        accepted = self.numbered_orders.withColumn("outcome", lit(ACCEPTED)).select(
            REFERENCE_COLUMN, "outcome", "order_id", "insta_handle", "order_date"
        )
        return union_all([accepted, rejected], fill_missing=True)

    @locked_cached_property
    def line_results(self) -> DataFrame:
        """Each line's ``outcome`` and ``error``, or its new order's number, handle and date."""
        lines_with_outcome = lookup_join(
            self.order_lines.select("id", REFERENCE_COLUMN),
            self.verdicts,
            REFERENCE_COLUMN,
        )
        skipped_lines = self.lines.filter(self.rules.is_skipped).selectExpr(
            "id", REFERENCE_COLUMN, "problem AS outcome", "error"
        )
        return union_all(
            [lines_with_outcome.select("id", *self.verdicts.columns), skipped_lines],
            fill_missing=True,
        )

    @locked_cached_property
    def order_results(self) -> DataFrame:
        """Every order with its first line's fields, ``outcome``, ``error`` and ``order_id``."""
        rejected = self.orders.join(self.rejections, REFERENCE_COLUMN)
        accepted = self.numbered_orders.withColumn("outcome", lit(ACCEPTED))
        return union_all([accepted, rejected], fill_missing=True)

    def of_accepted_orders(self, lines: DataFrame) -> DataFrame:
        """Filter cleaned lines to those that become order items, keeping all columns."""
        included_lines = lines.filter(~self.rules.is_skipped)
        return lookup_join(
            included_lines, self.accepted_orders, REFERENCE_COLUMN, "left_semi"
        )

    @locked_cached_property
    def _shelf(self) -> DataFrame:
        """The stock level and availability flags of each requested variant."""
        demand = self.cleaned.groupBy("variant_id").agg(
            F.sum("quantity").alias("wanted"),
            F.min(coalesce_zero("quantity")).alias("least_wanted"),
        )
        variants = self.tables["product_variants"].join(demand, "variant_id")
        variant_stock = variants.selectExpr(
            "variant_id",
            "id AS variant_key",
            "current_stock AS stock",
            "wanted > current_stock AS is_scarce",
            "(least_wanted > 0 AND least_wanted > current_stock) IS TRUE AS is_sold_out",
        )
        return spool(variant_stock)

    @property
    def _hopeless_lines(self) -> DataFrame:
        return self.order_lines.filter("variant_key IS NULL OR is_sold_out")

    @locked_cached_property
    def _contested_lines(self) -> DataFrame:
        """Lines for scarce but not sold-out variants, from orders with no order-level failure.

        A line ``is_doomed`` if its order also has a line with an unknown or sold-out variant. It
        consumes no stock and is kept only if it precedes that line, since it may then be the
        order's first failure.
        """
        failed_orders = self.orders.filter(
            "barred IS NOT NULL OR fails_by IS NOT NULL"
        ).select(REFERENCE_COLUMN, isnotnull("barred").alias("is_barred"), "fails_by")
        scarce_lines = self.order_lines.filter("is_scarce AND NOT is_sold_out")
        columns = ["id", REFERENCE_COLUMN, "variant_key", "stock", "quantity"]
        return materialize(
            lookup_join(scarce_lines, failed_orders, REFERENCE_COLUMN, "left")
            .filter("is_barred IS NULL OR (NOT is_barred AND id <= fails_by)")
            .select(*columns, isnotnull("is_barred").alias("is_doomed"))
        )

    @locked_cached_property
    def _outrun_orders(self) -> DataFrame:
        """The references of orders that fail allocation but have no unknown or sold-out variant."""
        claims = _build_stock_claims(self._contested_lines.filter("NOT is_doomed"))
        return spool(
            orders_short_of_stock(claims, self.slice_claims).toDF(REFERENCE_COLUMN)
        )

    def _shortage(self, available_stock: Column | str) -> Column:
        return _formatted_failure(
            SHORT_STOCK,
            self.rules.shortage_note,
            "variant_id",
            available_stock,
            "quantity",
        )

    def _short_lines(self) -> DataFrame:
        """Replay the allocation to find lines with insufficient stock and the stock they saw.

        Each line reserves its units in sequence, and a rejected order releases them after its last
        line. The stock available to any line is therefore a single running total per variant. The
        variant code, needed for the error message, is joined back only to the failing lines.
        """
        short_orders = self._outrun_orders.withColumn("is_short", lit(True))
        stock_movements = lookup_join(
            self._contested_lines, short_orders, REFERENCE_COLUMN, "left"
        ).selectExpr(
            "*",
            "explode(if(is_doomed OR is_short, array(false, true), array(false))) AS puts_back",
        )
        running_totals = with_preceding_sums(
            stock_movements,
            {"taken": expr("if(puts_back, -quantity, quantity)")},
            order_by=[REFERENCE_COLUMN, "puts_back", "id"],
            partition_by=["variant_key"],
        )
        available_stock = col("stock") - col("taken")
        exceeds_stock = ~col("puts_back") & (col("quantity") > available_stock)
        variant_codes = self._shelf.filter("is_scarce").select(
            "variant_key", "variant_id"
        )
        failed_lines = lookup_join(
            running_totals.filter(exceeds_stock), variant_codes, "variant_key"
        )
        return failed_lines.withColumn("why", self._shortage(available_stock))


def assign_order_numbers(
    accepted_orders: DataFrame,
    order_by: Sequence[str],
    existing_orders: DataFrame,
    rules: PromotionRules = EVERY_LINE_RULES,
) -> DataFrame:
    """Add a 1-based row number ``place``, business key ``order_id`` and surrogate ``order_key``.

    Both keys continue without gaps from the highest existing values, so a rejected order consumes
    neither.
    """
    last_number, last_key = existing_orders.agg(
        coalesce(F.max("order_id"), lit(rules.first_order_number - 1)),
        coalesce_zero(F.max("id")),
    ).first()
    row_number = col("place")
    return with_row_number(accepted_orders, "place", order_by).withColumns(
        {"order_id": row_number + last_number, "order_key": row_number + last_key}
    )


def _build_stock_claims(lines: DataFrame) -> DataFrame:
    totals = lines.groupBy(REFERENCE_COLUMN, "variant_key", "stock").agg(
        F.sum("quantity")
    )
    return totals.toDF("order", "variant", "stock", "units")


def _failure_struct(outcome: Column, error: Column) -> Column:
    return struct(outcome.alias("outcome"), error.alias("error"))


def _formatted_failure(outcome: str, template: str, *values: Column | str) -> Column:
    return _failure_struct(lit(outcome), format_string(template, *values))
