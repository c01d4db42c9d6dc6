"""DuckDB SQL equivalents of the jobs in :mod:`.profit_shares`."""

from tillbook.plans.common_sql import SALES

_IN_EFFECTIVE_PERIOD = "BETWEEN effective_from AND coalesce(effective_to, 'infinity')"

_SHARES_CTES = f"""{SALES},
shares AS (
    SELECT month, stakeholder_id, name AS stakeholder, profit * ratio AS share
    FROM collected, profit_splits, stakeholders s
    WHERE s.id = stakeholder_id AND order_date {_IN_EFFECTIVE_PERIOD}
)"""

MONTHLY_STAKEHOLDER_SPLIT = f"""
WITH {_SHARES_CTES}
SELECT month, stakeholder, sum(share) AS stakeholder_profit FROM shares GROUP BY ALL ORDER BY ALL
"""

STAKEHOLDER_STATEMENTS = f"""
WITH {_SHARES_CTES},
months AS (
    SELECT stakeholder_id, month, stakeholder, sum(share) AS earned,
           sum(earned) OVER (PARTITION BY stakeholder_id ORDER BY month) AS earned_to_date
    FROM shares GROUP BY stakeholder_id, month, stakeholder
)
SELECT *, round(earned_to_date, 2) - round(earned_to_date - earned, 2) AS payout FROM months
"""

RECONCILE_PROFIT_SHARES = f"""
WITH {SALES},
covered AS (
    SELECT month, profit AS gain,
           (SELECT coalesce(sum(ratio), 0) FROM profit_splits
            WHERE order_date {_IN_EFFECTIVE_PERIOD})::DECIMAL(8, 4) AS coverage
    FROM collected
)
SELECT month, sum(gain) AS profit, sum(gain * coverage) AS shared,
       sum(if(coverage < 1, gain - gain * coverage, 0)) AS unshared,
       sum(if(coverage > 1, gain * coverage - gain, 0)) AS overshared
FROM covered GROUP BY month
"""

AUDIT_SPLIT_RATIOS = f"""
WITH boundaries AS (
    SELECT effective_from AS period_from FROM profit_splits
    UNION
    SELECT effective_to + 1 FROM profit_splits WHERE effective_to IS NOT NULL
)
SELECT period_from, lead(period_from) OVER (ORDER BY period_from) - 1 AS period_to,
       count(ratio) AS n_rules, coalesce(sum(ratio), 0)::DECIMAL(15, 4) AS ratio_sum,
       CASE WHEN n_rules = 0 THEN 'gap' WHEN ratio_sum = 1 THEN 'ok'
            WHEN ratio_sum < 1 THEN 'under' ELSE 'over' END AS verdict
FROM boundaries LEFT JOIN profit_splits ON period_from {_IN_EFFECTIVE_PERIOD}
GROUP BY period_from
"""
