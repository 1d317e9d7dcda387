"""DuckDB SQL for the ground-truth outcomes of the `predictions` queries."""

from tallymill.queries.usage_sql import WALLET_SPENDING

CHURN_OUTCOMES = f"""
SELECT digital_service_id, source,
       max(date) FILTER (date <= DATE '2020-02-08') AS last_spend_date,
       count(DISTINCT date) FILTER (date <= DATE '2020-02-08') AS active_days,
       NOT bool_or(date BETWEEN DATE '2020-02-09' AND DATE '2020-02-22') AS churned
FROM ({WALLET_SPENDING})
GROUP BY digital_service_id, source
HAVING active_days > 0
"""
