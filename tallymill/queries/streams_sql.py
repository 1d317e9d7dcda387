"""DuckDB SQL for the expected output of the `streams` jobs once all input is processed."""

from tallymill.queries.audits_sql import DISTINCT_TRANSFERS
from tallymill.queries.loading_sql import CONTROL_TOTALS, FEED_INGEST
from tallymill.queries.measures_sql import (
    AMOUNT,
    IS_ELIGIBLE,
    EXACT_DAILY_FLOWS,
    SPENDER_COUNTS,
    TRACKED_WALLET_STATEMENTS,
    WALLET_DAILY_HOLDINGS,
)

STREAM_FEED_INGEST = f"""
SELECT file_name, count(*) FILTER (status = 'accepted') AS accepted,
       count(*) - accepted AS rejected, sum({AMOUNT})::DOUBLE AS amount,
       min(date) AS first_date, max(date) AS last_date, rejected > 10 AS over_limit
FROM ({FEED_INGEST}) JOIN transfer_feed USING (line_id)
GROUP BY file_name
"""

STREAM_DROP_REPEATS = (
    f"SELECT date, {CONTROL_TOTALS} FROM ({DISTINCT_TRANSFERS}) GROUP BY date"
)

STREAM_SPENDER_BUCKETS = SPENDER_COUNTS

STREAM_WALLET_BALANCES = f"""
SELECT wallet, date, digital_service_id, count(*) AS moves, min_balance, end_of_day_balance
FROM ({WALLET_DAILY_HOLDINGS}) JOIN ({TRACKED_WALLET_STATEMENTS}) USING (wallet, date)
GROUP BY ALL
"""

STREAM_BUY_DEMAND = f"""
WITH flows AS (
    SELECT digital_service_id, max(date) AS last_date,
           sum(handed_out - taken_back)::DOUBLE AS earn_minus_spends
    FROM ({EXACT_DAILY_FLOWS}) GROUP BY ALL),
paid AS (SELECT digital_service_id, fsum(buy_payout) AS covered FROM payout_history GROUP BY ALL)
SELECT flows.*, coalesce(covered, 0) AS total_buy_demand_payouts,
       round(earn_minus_spends - total_buy_demand_payouts, 5) AS buy_demand
FROM flows LEFT JOIN paid USING (digital_service_id)
WHERE digital_service_id IN (SELECT digital_service_id FROM transfers WHERE {IS_ELIGIBLE})
"""

STREAM_APP_VOLUME = f"""
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, digital_service_id,
       count(*) AS transfer_count,
       sum(if(tx_type IN ('earn', 'create'), {AMOUNT}, 0))::DOUBLE AS earned,
       sum(if(tx_type = 'spend', {AMOUNT}, 0))::DOUBLE AS spent,
       sum(if(tx_type = 'p2p', {AMOUNT}, 0))::DOUBLE AS p2p_amount
FROM (SELECT *, time_bucket(INTERVAL 6 HOUR, time) - to_hours(unnest([0, 6, 12, 18]))
                    AS window_start
      FROM transfers WHERE digital_service_id IS NOT NULL)
GROUP BY window_start, digital_service_id
"""

STREAM_WALLET_SESSIONS = f"""
WITH marked AS (
    SELECT *, time > lag(time) OVER visits + INTERVAL 30 MINUTE AS starts
    FROM transfers WHERE user_wallet_id IS NOT NULL AND digital_service_id IS NOT NULL
    WINDOW visits AS (PARTITION BY user_wallet_id, digital_service_id ORDER BY time)),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER visits AS session FROM marked
    WINDOW visits AS (PARTITION BY user_wallet_id, digital_service_id ORDER BY time))
SELECT user_wallet_id, digital_service_id, min(time) AS first_time, max(time) AS last_time,
       count(*) AS transfer_count,
       sum(if(tx_type IN ('spend', 'p2p'), {AMOUNT}, 0))::DOUBLE AS spent
FROM numbered GROUP BY user_wallet_id, digital_service_id, session
"""

STREAM_EARN_SPEND_PAIRS = """
SELECT digital_service_id, spend.source AS wallet, amount,
       earn.tx_hash AS earn_tx_hash, earn.time AS earn_time,
       spend.tx_hash AS spend_tx_hash, spend.time AS spend_time
FROM transfers earn JOIN transfers spend USING (digital_service_id, amount)
WHERE earn.tx_type = 'earn' AND spend.tx_type = 'spend' AND amount > 0
  AND earn.destination = spend.source
  AND spend.time BETWEEN earn.time AND earn.time + INTERVAL 600 SECOND
"""
