"""Allocate profit from picked-up orders to stakeholders using effective-dated split rules.

Overlapping rules all apply, days without a rule allocate nothing, and ratios are never normalized;
the reconciliation and audit jobs report these cases. Profit is aggregated per day before joining
the rules, which is exact with decimals and limits the join input to one row per date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, expr, lag, unix_date, when

from tillbook.functions.dates import truncate_to_month
from tillbook.functions.numbers import coalesce_zero, total_amount
from tillbook.operators.ordering import with_previous_non_null, with_preceding_sums
from tillbook.operators.sales import aggregate_sales
from tillbook.operators.splits import join_effective_rules
from tillbook.schema import AMOUNT_TYPE, PICKED_UP, SHARE_TYPE, Tables
from tillbook.sources.store import open_tables


def monthly_stakeholder_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each month's profit, unrounded, by the ratios in effect on each order's date.

    Results are grouped by stakeholder name, so stakeholders with the same name are combined.
    """
    return (
        _compute_daily_shares(open_tables(spark, data_dir))
        .groupBy("month", "stakeholder")
        .agg(_sum_weighted_profit("ratio").alias("stakeholder_profit"))
        .orderBy("month", "stakeholder")
    )


def stakeholder_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stakeholder's monthly payouts in whole cents.

    Rounding is applied to the running total rather than to each month, so cumulative payouts stay
    within half a cent of cumulative earnings. A month with a net loss has a negative payout.
    """
    month_window = Window.partitionBy("stakeholder_id").orderBy("month")
    cumulative_payout = F.round("earned_to_date", 2)
    return (
        _compute_daily_shares(open_tables(spark, data_dir))
        .groupBy("stakeholder_id", "month", "stakeholder")
        .agg(_sum_weighted_profit("ratio").alias("earned"))
        .withColumn("earned_to_date", F.sum("earned").over(month_window))
        .withColumn(
            "payout",
            (
                cumulative_payout
                - coalesce_zero(lag(cumulative_payout).over(month_window))
            ).cast(AMOUNT_TYPE),
        )
    )


def reconcile_profit_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each month's profit is unallocated or over-allocated by the rules.

    ``profit`` always equals ``shared`` plus ``unshared`` minus ``overshared``.
    """
    tables = open_tables(spark, data_dir)
    daily_coverage_df = (
        _join_daily_profit_to_rules(tables, "left")
        .groupBy("month", "order_date", "profit")
        .agg(coalesce_zero(F.sum("ratio")).alias("coverage"))
    )
    return daily_coverage_df.groupBy("month").agg(
        total_amount("profit").alias("profit"),
        _sum_weighted_profit("coverage").alias("shared"),
        _sum_weighted_profit("greatest(1 - coverage, 0)").alias("unshared"),
        _sum_weighted_profit("greatest(coverage - 1, 0)").alias("overshared"),
    )


def audit_split_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the ratios sum to one in every period between consecutive rule changes.

    ``verdict`` is ``ok``, ``under``, ``over``, or ``gap`` if no rule is in effect. The last period
    has no end date and covers the open-ended rules.
    """
    rule_events_df = open_tables(spark, data_dir)["profit_splits"].selectExpr(
        "stack(2, effective_from, 1, effective_to + 1, -1) AS (period_from, sign)",
        "ratio",
    )
    deltas_df = (
        rule_events_df.dropna()
        .groupBy("period_from")
        .agg(F.sum("sign").alias("n_added"), expr("sum(sign * ratio) AS ratio_added"))
    )
    running_totals_df = with_preceding_sums(
        deltas_df,
        {"n_before": col("n_added"), "before": col("ratio_added")},
        ["period_from"],
    )
    periods_df = with_previous_non_null(
        running_totals_df,
        {"period_to": date_sub("period_from", 1)},
        order_by=[-unix_date("period_from")],
    )
    ratio_sum = col("ratio_sum")
    verdict = (
        when(col("n_rules") == 0, "gap")
        .when(ratio_sum < 1, "under")
        .when(ratio_sum > 1, "over")
        .otherwise("ok")
    )
    return periods_df.selectExpr(
        "period_from",
        "period_to",
        "n_before + n_added AS n_rules",
        "CAST(before + ratio_added AS decimal(15,4)) AS ratio_sum",
    ).withColumn("verdict", verdict)


def _join_daily_profit_to_rules(tables: Tables, how: str) -> DataFrame:
    daily_profit_df = aggregate_sales(
        tables, [PICKED_UP], by_order=["order_date"]
    ).select("order_date", truncate_to_month("order_date").alias("month"), "profit")
    return join_effective_rules(
        daily_profit_df, "order_date", tables["profit_splits"], how
    )


def _compute_daily_shares(tables: Tables) -> DataFrame:
    stakeholders_df = tables["stakeholders"].selectExpr(
        "id AS stakeholder_id", "name AS stakeholder"
    )
    return _join_daily_profit_to_rules(tables, "inner").join(
        stakeholders_df, "stakeholder_id"
    )


def _sum_weighted_profit(weight_expr: str) -> Column:
    return F.sum(col("profit") * expr(weight_expr)).cast(SHARE_TYPE)
