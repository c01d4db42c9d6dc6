"""Join dates to the profit-sharing rules in effect on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, greatest, least, sequence

from tillbook.functions.dates import truncate_to_month
from tillbook.operators.ordering import get_date_range
from tillbook.runtime import materialize


def join_effective_rules(
    df: DataFrame, date_col: str, splits: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each row to the rules in effect on its date, adding ``stakeholder_id`` and ``ratio``.

    Effective date ranges are inclusive and a null bound is open-ended, so two rules that share a
    boundary date both apply on it. Exploding each rule into the months that it spans turns the
    range join into an equi-join.
    """
    df = materialize(df)
    min_date, max_date = get_date_range(df, date_col)
    rules = (
        splits.select(
            "stakeholder_id",
            "ratio",
            greatest("effective_from", min_date).alias("rule_from"),
            least("effective_to", max_date).alias("rule_to"),
        )
        .filter("rule_from <= rule_to")
        .withColumn(
            "rule_month",
            explode(
                sequence(
                    truncate_to_month("rule_from"), "rule_to", expr("INTERVAL 1 MONTH")
                )
            ),
        )
    )
    is_effective = (truncate_to_month(date_col) == col("rule_month")) & col(
        date_col
    ).between(col("rule_from"), col("rule_to"))
    return df.join(rules, is_effective, how).drop("rule_from", "rule_to", "rule_month")
