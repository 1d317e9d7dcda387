"""DuckDB reference SQL for the queries in `daily`."""

from collections.abc import Iterable
from datetime import date

from tallymill.functions.dates import DateRange
from tallymill.queries.payouts_sql import (
    ALLOCATION_CTES,
    LEDGER_MEASURE_CTES,
    PAYOUT_COLUMNS,
)
from tallymill.queries.weekly_sql import PAYOUT_SUMS, SETTLEMENT_CTES


def _build_daily_runs_cte(dates: Iterable[date]) -> str:
    """Build a WITH clause whose `stored` CTE holds the payouts after overwriting `dates` in order.

    Each step shadows `payout_history` with the previous step's CTE, and shadows the measure
    tables with versions filtered to that step's date.
    """
    ctes = [LEDGER_MEASURE_CTES, "stored_0 AS (FROM payout_history)"]
    previous_cte = "stored_0"
    for step, day in enumerate(dates, start=1):
        ctes.append(f"""
        stored_{step} AS MATERIALIZED (
            WITH payout_history AS (FROM {previous_cte}),
                 track_proportions AS (FROM track_proportions WHERE day = DATE '{day}'),
                 buckets AS (FROM buckets WHERE date = DATE '{day}'),
                 eligible_flows AS (FROM eligible_flows WHERE date = DATE '{day}'),
                 active_holdings AS (FROM active_holdings WHERE date = DATE '{day}'),
                 {ALLOCATION_CTES}
            FROM payout_history WHERE date <> DATE '{day}'
            UNION ALL BY NAME SELECT {PAYOUT_COLUMNS} FROM dampened_apps)""")
        previous_cte = f"stored_{step}"
    return f"WITH {', '.join(ctes)}, stored AS (FROM {previous_cte})"


DAILY_PAYOUT_RUN = f"""{_build_daily_runs_cte([date(2020, 2, 1)])}
SELECT * FROM stored WHERE date = DATE '2020-02-01'
"""

INCREMENTAL_PAYOUT_RUN = f"""{_build_daily_runs_cte([date(2020, 2, 1), date(2020, 2, 2)])}
SELECT * FROM stored WHERE date = DATE '2020-02-02'
"""

PAYOUT_DAY_RERUN = f"""{_build_daily_runs_cte([date(2020, 1, 20), date(2020, 1, 14)])}
SELECT date, digital_service_id, count(*) AS stored_rows, {PAYOUT_SUMS} FROM stored GROUP BY ALL
"""

PAYOUT_BACKFILL = f"""{_build_daily_runs_cte(DateRange(date(2020, 2, 1), date(2020, 2, 22)))}
SELECT * FROM stored WHERE date BETWEEN DATE '2020-02-01' AND DATE '2020-02-22'
"""

PAYOUT_RESTATEMENT = f"""{_build_daily_runs_cte(DateRange(date(2020, 1, 26), date(2020, 1, 31)))}
SELECT digital_service_id, fsum(was) AS booked_total, fsum(now) AS restated_total,
       round(restated_total - booked_total, 5) AS adjustment
FROM (SELECT digital_service_id, date, total_payout AS was, 0 AS now FROM payout_history
      UNION ALL
      SELECT digital_service_id, date, 0, total_payout FROM stored)
WHERE date BETWEEN DATE '2020-01-26' AND DATE '2020-01-31'
GROUP BY digital_service_id
"""

LEDGER_TO_SETTLEMENT = f"""{_build_daily_runs_cte(DateRange(date(2020, 2, 1), date(2020, 2, 8)))},
week_payouts AS (FROM stored WHERE date BETWEEN DATE '2020-02-02' AND DATE '2020-02-08'),
{SETTLEMENT_CTES}
SELECT digital_service_id, total_payout, rank, instructions.destination,
       instructions.amount::DOUBLE AS amount, instructions.payable, batch
FROM ranked
JOIN instructions USING (digital_service_id)
LEFT JOIN payments USING (digital_service_id)
"""
