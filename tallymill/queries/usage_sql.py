"""DuckDB SQL equivalents of the `usage` queries, with exact values for the approximate ones."""

from tallymill.queries.measures_sql import (
    AMOUNT,
    JOURNAL_LEGS,
    SPENDER_TOTALS,
    SPENDING_ROWS,
    WEEK_START,
)

WALLET_SPENDING = f"{SPENDING_ROWS} AND source IS NOT NULL"

VOLUME_ROLLUP = f"""
SELECT (4 - bit_count(grouping(date, business_unit, digital_service_id, tx_type)))::INT AS level,
       date, business_unit, digital_service_id, tx_type, count(*) AS transfer_count,
       count(DISTINCT tx_hash) AS transactions, count(DISTINCT user_wallet_id) AS users,
       coalesce(sum({AMOUNT}), 0)::DOUBLE AS amount
FROM transfers GROUP BY ROLLUP (date, business_unit, digital_service_id, tx_type)
"""

ROLLING_ACTIVE_SPENDERS = f"""
WITH visits AS (SELECT digital_service_id AS app, source, date AS day FROM ({WALLET_SPENDING})),
calendar AS (
    SELECT app AS digital_service_id,
           since + unnest(generate_series(0, (SELECT max(date) FROM transfers) - since))::INT
               AS date
    FROM (SELECT app, min(day) AS since FROM visits GROUP BY app))
SELECT digital_service_id, date,
       count(DISTINCT source) FILTER (day = date) AS spenders_1d,
       count(DISTINCT source) FILTER (day > date - 7) AS spenders_7d,
       count(DISTINCT source) AS spenders_30d,
       spenders_1d / nullif(spenders_30d, 0) AS stickiness
FROM calendar LEFT JOIN visits ON app = digital_service_id AND day BETWEEN date - 29 AND date
GROUP BY digital_service_id, date
"""

SPENDER_RETENTION = f"""
WITH weeks AS (SELECT digital_service_id, source, {WEEK_START} AS week FROM ({WALLET_SPENDING})),
members AS (
    SELECT digital_service_id, source, min(week) AS cohort_week,
           count(*) OVER (PARTITION BY digital_service_id, min(week)) AS cohort_size
    FROM weeks GROUP BY digital_service_id, source)
SELECT digital_service_id, cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since,
       count(DISTINCT source) AS active_spenders, cohort_size,
       active_spenders / cohort_size AS retention
FROM weeks JOIN members USING (digital_service_id, source)
GROUP BY digital_service_id, cohort_week, week, cohort_size
"""

TIER_TRANSITIONS = f"""
WITH days AS (FROM ({SPENDER_TOTALS}) WHERE source IS NOT NULL)
SELECT a.digital_service_id, a.tier AS from_tier, b.tier AS to_tier, count(*) AS moves,
       avg(b.date - a.date) AS mean_gap_days,
       count(*) / sum(count(*)) OVER (PARTITION BY a.digital_service_id, a.tier) AS share
FROM days a ASOF JOIN days b
    ON a.digital_service_id = b.digital_service_id AND a.source = b.source AND a.date < b.date
GROUP BY a.digital_service_id, a.tier, b.tier
"""

TOP_SPENDERS = f"""
WITH wallets AS (
    SELECT {WEEK_START} AS week_start, digital_service_id, source, sum({AMOUNT}) AS spent,
           count(DISTINCT date) AS active_days
    FROM ({WALLET_SPENDING}) GROUP BY ALL)
SELECT week_start, digital_service_id,
       row_number() OVER (app_week ORDER BY spent DESC, source)::INT AS rank,
       source, spent::DOUBLE AS total, active_days,
       spent::DOUBLE / nullif(sum(spent) OVER app_week, 0)::DOUBLE AS share
FROM wallets
WINDOW app_week AS (PARTITION BY week_start, digital_service_id)
QUALIFY rank <= 10
"""

ACTIVATION_FUNNEL = f"""
WITH creations AS (
    SELECT DISTINCT ON (destination) destination AS wallet, digital_service_id AS app,
           {WEEK_START} AS week_start, time AS created_at, time + INTERVAL 168 HOUR AS deadline
    FROM transfers
    WHERE tx_type = 'create' AND destination IS NOT NULL AND digital_service_id IS NOT NULL
    ORDER BY destination, time, digital_service_id, date),
earners AS (
    SELECT *, (SELECT min(time) FROM transfers
               WHERE tx_type = 'earn' AND destination = wallet AND digital_service_id = app
                 AND time BETWEEN created_at AND deadline) AS earned_at
    FROM creations),
spenders AS (
    SELECT *, (SELECT min(time) FROM transfers
               WHERE tx_type IN ('spend', 'p2p') AND source = wallet AND digital_service_id = app
                 AND time BETWEEN earned_at AND deadline) AS spent_at
    FROM earners)
SELECT week_start, app AS digital_service_id, count(*) AS created, count(earned_at) AS earned,
       count(spent_at) AS spent,
       avg(epoch_us(spent_at) - epoch_us(created_at)) / 1e6 AS mean_seconds_to_spend
FROM spenders GROUP BY week_start, app
"""

SHARED_SPENDERS = f"""
WITH members AS (
    SELECT source, digital_service_id AS app, count(*) OVER (PARTITION BY digital_service_id) AS n
    FROM ({WALLET_SPENDING}) GROUP BY source, digital_service_id)
SELECT a.app AS app_a, b.app AS app_b, count(*) AS shared, a.n AS spenders_a, b.n AS spenders_b,
       count(*) / (a.n + b.n - count(*)) AS jaccard
FROM members a JOIN members b ON a.source = b.source AND a.app < b.app
GROUP BY a.app, b.app, a.n, b.n
"""

EXACT_ACTIVE_SPENDERS = f"""
WITH visits AS ({WALLET_SPENDING})
SELECT digital_service_id, 'day' AS grain, date AS period_start, count(DISTINCT source) AS spenders
FROM visits GROUP BY ALL
UNION ALL
SELECT digital_service_id, 'week', {WEEK_START}, count(DISTINCT source) FROM visits GROUP BY ALL
UNION ALL
SELECT digital_service_id, 'all', min(date), count(DISTINCT source) FROM visits GROUP BY ALL
"""

SORTED_SPENDER_TOTALS = f"""
SELECT digital_service_id, list(total ORDER BY total) AS totals FROM ({SPENDER_TOTALS}) GROUP BY ALL
"""

BUSIEST_WALLETS = f"""
SELECT wallet, count(*) AS legs, sum(count(*)) OVER ()::BIGINT AS all_legs,
       EXISTS (FROM developer_wallets WHERE wallet = leg.wallet) AS registered
FROM ({JOURNAL_LEGS}) leg GROUP BY wallet
QUALIFY legs > 0.002 * all_legs
"""
