"""DuckDB reference SQL for the queries in `abuse`."""

from tallymill.queries.measures_sql import (
    AMOUNT,
    EXACT_WALLET_HOLDINGS,
    SPENDER_COUNTS,
    SPENDER_TOTALS,
    TRACKED_WALLET_STATEMENTS,
)

WASH_ROUND_TRIPS = f"""
WITH candidates AS (
    FROM transfers
    WHERE tx_type = 'p2p' AND amount > 0 AND digital_service_id IS NOT NULL
      AND source <> destination),
judged AS (
    SELECT *, EXISTS (
        FROM candidates back
        WHERE back.digital_service_id = sent.digital_service_id AND back.amount = sent.amount
          AND back.source = sent.destination AND back.destination = sent.source
          AND back.time > sent.time AND back.time <= sent.time + INTERVAL 1 HOUR) AS returned
    FROM candidates sent)
SELECT date, digital_service_id, count(*) AS p2p_count,
       count(*) FILTER (returned) AS returned_count,
       sum(if(returned, {AMOUNT}, 0))::DOUBLE AS returned_amount,
       count(DISTINCT source) FILTER (returned) AS returned_wallets
FROM judged GROUP BY ALL
"""

APP_FUNDED_SPENDS = f"""
WITH spends AS (
    SELECT date, digital_service_id, source, time, {AMOUNT} AS spent FROM transfers
    WHERE tx_type = 'spend' AND source IS NOT NULL AND digital_service_id IS NOT NULL),
earns AS (
    SELECT digital_service_id AS app, destination, time AS earned_at, max({AMOUNT}) AS earned
    FROM transfers WHERE tx_type = 'earn' GROUP BY ALL),
funded AS (
    SELECT *, (epoch_us(time) - epoch_us(earned_at)) / 1e6 AS wait,
           earned = spent AND wait <= 600 AS recycled
    FROM spends ASOF LEFT JOIN earns
        ON app = digital_service_id AND destination = source AND time >= earned_at)
SELECT date, digital_service_id, count(*) AS spend_count, count(wait) AS funded_count,
       count(*) FILTER (recycled) AS recycled_count,
       sum(if(recycled, spent, 0))::DOUBLE AS recycled_amount, avg(wait) AS mean_wait_seconds
FROM funded GROUP BY ALL
"""

TIER_FLOOR_GAMING = f"""
WITH days AS (
    SELECT *, [3000, 6000, 12000, 30000][tier] AS claim, total IN (1, 10, 100, 1000) AS at_floor,
           count(*) FILTER (at_floor) OVER (PARTITION BY digital_service_id, source) AS habit
    FROM ({SPENDER_TOTALS}) WHERE source IS NOT NULL AND tier > 0)
SELECT digital_service_id, count(*) AS spender_days, count(*) FILTER (at_floor) AS floor_days,
       sum(claim)::BIGINT AS tiered_claim, sum(if(at_floor, claim, 0))::BIGINT AS floor_claim,
       floor_claim / tiered_claim AS floor_share,
       count(DISTINCT source) FILTER (habit >= 3) AS habitual_wallets
FROM days GROUP BY digital_service_id
"""

SPENDER_SPIKES = f"""
WITH counts AS ({SPENDER_COUNTS}),
mature AS (
    SELECT date, digital_service_id, das FROM counts
    QUALIFY date >= min(date) OVER (PARTITION BY digital_service_id) + 14)
SELECT today.date, today.digital_service_id, today.das,
       avg(coalesce(past.das, 0)) AS baseline_mean,
       stddev_pop(coalesce(past.das, 0)) AS baseline_sd,
       round((today.das - baseline_mean) / greatest(baseline_sd, 1), 6) AS score, score > 3 AS spike
FROM (SELECT *, date - unnest(generate_series(1, 14))::INT AS earlier FROM mature) today
LEFT JOIN counts past ON past.digital_service_id = today.digital_service_id AND past.date = earlier
GROUP BY today.date, today.digital_service_id, today.das
"""

SPENDER_AUDIT_SAMPLE = f"""
SELECT digital_service_id, tier, date, source, total, count(*) OVER stratum AS stratum_size,
       stratum_size / least(stratum_size, 5) AS weight
FROM ({SPENDER_TOTALS}) WHERE source IS NOT NULL
WINDOW stratum AS (PARTITION BY digital_service_id, tier)
QUALIFY row_number() OVER (
    stratum ORDER BY sha256(date::TEXT || '|' || digital_service_id || '|' || source)) <= 5
"""

TIME_WEIGHTED_BALANCES = f"""
WITH moves AS (
    SELECT wallet, date, amount::DOUBLE AS amount,
           1 - (epoch_us(time) - epoch_us(date::TIMESTAMP)) / 86400e6 AS remaining
    FROM ({TRACKED_WALLET_STATEMENTS})),
weighted AS (
    SELECT wallet, date, fsum(amount * least(greatest(remaining, 0), 1)) AS effect
    FROM moves GROUP BY ALL)
SELECT wallet, date, digital_service_id, lowest::DOUBLE AS min_balance,
       opening::DOUBLE + coalesce(effect, 0) AS mean_balance
FROM ({EXACT_WALLET_HOLDINGS}) LEFT JOIN weighted USING (wallet, date)
"""

P2P_WALLET_CLUSTERS = """
WITH RECURSIVE links AS (
    SELECT unnest([source, destination]) AS here, unnest([destination, source]) AS there
    FROM transfers WHERE tx_type = 'p2p' AND source <> destination),
reach(start, wallet) AS (
    SELECT here, here FROM links GROUP BY here HAVING here < min(there)
    UNION
    SELECT start, there FROM reach JOIN links ON here = wallet)
SELECT wallet, min(start) AS cluster_id, count(*) OVER (PARTITION BY min(start)) AS cluster_size
FROM reach GROUP BY wallet
"""

WALLET_CREATION_ROOTS = """
WITH RECURSIVE parents AS (
    SELECT destination AS wallet, first(source ORDER BY time, tx_hash, source) AS parent
    FROM transfers WHERE tx_type = 'create' AND source <> destination GROUP BY destination),
family(wallet, root, depth) AS (
    SELECT wallet, parent, 1 FROM parents WHERE parent NOT IN (SELECT wallet FROM parents)
    UNION ALL
    SELECT parents.wallet, root, depth + 1 FROM family JOIN parents ON parent = family.wallet)
SELECT wallet, parent, root, depth, nullif(count(root) OVER (PARTITION BY root), 0) AS family_size
FROM parents LEFT JOIN family USING (wallet)
"""

PAYOUT_FUND_TRACING = """
WITH RECURSIVE steps AS (
    FROM transfers WHERE amount > 0 AND source IS NOT NULL AND destination IS NOT NULL),
arrivals(wallet, arrived, length) AS (
    SELECT destination, min(time), 1 FROM steps WHERE source = 'TREASURY' GROUP BY destination
    UNION ALL
    SELECT destination, min(time), length + 1
    FROM arrivals JOIN steps ON source = wallet AND time > arrived GROUP BY destination, length)
SELECT wallet, min(arrived) AS first_reached, min(length) AS hops
FROM arrivals WHERE wallet <> 'TREASURY' GROUP BY wallet
"""

WALLET_FLOW_RANK = """
WITH RECURSIVE edges AS (
    SELECT source, destination, sum(amount) / sum(sum(amount)) OVER (PARTITION BY source) AS share
    FROM transfers WHERE tx_type = 'p2p' AND amount > 0 AND source <> destination
    GROUP BY source, destination),
wallets AS (
    SELECT wallet, count(*) OVER () AS n
    FROM (SELECT source AS wallet FROM edges UNION SELECT destination FROM edges)),
scores(iteration, wallet, n, score) AS (
    SELECT 0, wallet, n, 1 / n FROM wallets
    UNION ALL
    SELECT iteration + 1, wallet, n,
           0.15 / n + 0.85 * (coalesce(received, 0) + (
               SELECT coalesce(sum(score), 0) FROM scores ANTI JOIN edges ON source = wallet) / n)
    FROM scores LEFT JOIN (
        SELECT destination, sum(score * share) AS received
        FROM scores JOIN edges ON source = wallet GROUP BY destination) ON destination = wallet
    WHERE iteration < 10)
SELECT wallet, score FROM scores WHERE iteration = 10
"""
