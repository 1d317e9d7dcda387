"""DuckDB SQL equivalents of the `measures` queries, plus shared SQL fragments."""

AMOUNT = "coalesce(amount, 0)::DECIMAL(30, 5)"

IS_ELIGIBLE = """(
    digital_service_id NOT IN ('own1', 'own2', 'own3', 'other')
    AND digital_service_name NOT IN ('HouseApp', 'other', 'anonymous', 'TestApp'))"""

WEEK_START = "(date - dayofweek(date)::INT)"

SPENDING_ROWS = (
    f"SELECT * FROM transfers WHERE tx_type IN ('spend', 'p2p') AND {IS_ELIGIBLE}"
)

JOURNAL_LEGS = f"""
SELECT source AS wallet, date, time, tx_hash, -{AMOUNT} AS amount, false AS incoming
FROM transfers WHERE source IS NOT NULL
UNION ALL
SELECT destination, date, time, tx_hash, {AMOUNT}, true
FROM transfers WHERE destination IS NOT NULL
"""

WALLET_STATEMENTS = f"""
SELECT *, row_number() OVER statement AS leg_no, sum(amount) OVER statement AS running_change
FROM ({JOURNAL_LEGS})
WINDOW statement AS (
    PARTITION BY wallet, date ORDER BY time, tx_hash, amount DESC ROWS UNBOUNDED PRECEDING)
"""

TRACKED_WALLET_STATEMENTS = f"""
SELECT * FROM ({WALLET_STATEMENTS})
WHERE wallet IN (SELECT wallet FROM developer_wallets WHERE purpose IN ('hold', 'reward'))
"""

ACTIVE_APPS = f"""
SELECT date, digital_service_id, count(*) AS transfer_count,
       count(*) FILTER ({IS_ELIGIBLE}) AS eligible_count, eligible_count > 0 AS eligible
FROM transfers WHERE digital_service_id IS NOT NULL
GROUP BY date, digital_service_id
"""

APP_NAME_HISTORY = """
WITH named AS (
    SELECT digital_service_id, date,
           first(digital_service_name ORDER BY time DESC, digital_service_name DESC) AS name
    FROM transfers WHERE digital_service_id IS NOT NULL AND digital_service_name IS NOT NULL
    GROUP BY ALL),
changes AS (
    SELECT * FROM named
    QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY digital_service_id ORDER BY date)),
spells AS (
    SELECT digital_service_id, name AS digital_service_name, date AS valid_from,
           lead(date) OVER (PARTITION BY digital_service_id ORDER BY date) AS valid_to
    FROM changes)
SELECT spells.*, count(*) AS active_dates
FROM spells JOIN named USING (digital_service_id)
WHERE date >= valid_from AND (valid_to IS NULL OR date < valid_to)
GROUP BY ALL
"""

SPENDER_TOTALS = f"""
SELECT date, digital_service_id, source, count(*) AS payments, sum({AMOUNT})::DOUBLE AS total,
       CASE WHEN total >= 1000 THEN 4 WHEN total >= 100 THEN 3 WHEN total >= 10 THEN 2
            WHEN total >= 1 THEN 1 ELSE 0 END AS tier
FROM ({SPENDING_ROWS})
GROUP BY date, digital_service_id, source
"""

SPENDER_COUNTS = f"""
SELECT date, digital_service_id, count(*) AS das,
       count(*) FILTER (tier = 1) AS s1_9, count(*) FILTER (tier = 2) AS s10_99,
       count(*) FILTER (tier = 3) AS s100_999, count(*) FILTER (tier = 4) AS s1000,
       sum([0, 3000, 6000, 12000, 30000][tier + 1])::BIGINT AS max_payout_feb_onwards,
       15000 * das AS max_payout_jan
FROM ({SPENDER_TOTALS})
GROUP BY date, digital_service_id
"""

SPENDER_BUCKETS = f"""
WITH names AS (
    SELECT date, digital_service_id,
           first(digital_service_name ORDER BY time DESC, digital_service_name DESC) AS name
    FROM ({SPENDING_ROWS}) GROUP BY ALL)
SELECT counts.* EXCLUDE (date, digital_service_id),
       digital_service_id, name AS digital_service_name, date
FROM ({SPENDER_COUNTS}) counts JOIN names USING (date, digital_service_id)
"""

TRACKED_WALLETS = """
SELECT DISTINCT wallet, digital_service_id, purpose
FROM developer_wallets WHERE wallet IS NOT NULL AND purpose IN ('hold', 'reward')
"""

DOUBLE_ENTRY_LEGS = f"""
SELECT date, time, tx_hash, wallet, incoming, amount::DOUBLE AS amount FROM ({JOURNAL_LEGS})
"""

WALLET_RUNNING_BALANCES = f"""
SELECT wallet, date, leg_no, time, tx_hash, amount::DOUBLE AS amount,
       running_change::DOUBLE AS running_change
FROM ({TRACKED_WALLET_STATEMENTS})
"""

WALLET_DAY_MOVEMENTS = f"""
SELECT wallet, date, count(*) AS legs,
       sum(if(incoming, amount, 0))::DOUBLE AS inflow,
       sum(if(incoming, 0, -amount))::DOUBLE AS outflow,
       sum(amount)::DOUBLE AS net_change,
       min(running_change)::DOUBLE AS lowest_change,
       sum(sum(amount)) OVER (PARTITION BY wallet ORDER BY date)::DOUBLE AS net_to_date
FROM ({WALLET_STATEMENTS})
GROUP BY wallet, date
"""

EXACT_WALLET_HOLDINGS = f"""
WITH wallet_days AS (
    SELECT wallet, digital_service_id, digital_service_name,
           end_of_day_balance::DECIMAL(30, 5) AS first_balance,
           date + unnest(generate_series(1, (SELECT max(date) FROM transfers) - date))::INT AS date
    FROM opening_holdings),
moves AS (
    SELECT wallet, date, sum(amount) AS net, min(running_change) AS dip
    FROM ({TRACKED_WALLET_STATEMENTS}) GROUP BY ALL)
SELECT wallet, date, digital_service_name, digital_service_id,
       first_balance + coalesce(sum(net) OVER earlier, 0) AS opening,
       opening + least(coalesce(dip, 0), 0) AS lowest,
       opening + coalesce(net, 0) AS closing
FROM wallet_days LEFT JOIN moves USING (wallet, date)
WINDOW earlier AS (
    PARTITION BY wallet ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

WALLET_DAILY_HOLDINGS = f"""
SELECT wallet, date, lowest::DOUBLE AS min_balance, closing::DOUBLE AS end_of_day_balance,
       digital_service_name, digital_service_id
FROM ({EXACT_WALLET_HOLDINGS})
"""

APP_DAILY_HOLDINGS = f"""
SELECT date, digital_service_id, max(digital_service_name) AS digital_service_name,
       count(*) AS wallets, sum(lowest)::DOUBLE AS holdings, sum(closing)::DOUBLE AS closing_balance
FROM ({EXACT_WALLET_HOLDINGS}) WHERE digital_service_id IS NOT NULL
GROUP BY date, digital_service_id
"""

EXACT_DAILY_FLOWS = f"""
SELECT date, digital_service_id,
       sum(if(tx_type = 'spend', 0, {AMOUNT})) AS handed_out,
       sum(if(tx_type = 'spend', {AMOUNT}, 0)) AS taken_back
FROM transfers WHERE digital_service_id IS NOT NULL AND tx_type IN ('earn', 'create', 'spend')
GROUP BY ALL
"""

APP_NET_FLOW = f"""
SELECT date, digital_service_id, handed_out::DOUBLE AS earned, taken_back::DOUBLE AS spent,
       (handed_out - taken_back)::DOUBLE AS net_flow,
       sum(handed_out - taken_back) OVER (PARTITION BY digital_service_id ORDER BY date)::DOUBLE
           AS earn_minus_spends
FROM ({EXACT_DAILY_FLOWS})
"""

LIFETIME_NET_FLOW = f"""
SELECT digital_service_id, sum(handed_out - taken_back)::DOUBLE AS earn_minus_spends
FROM ({EXACT_DAILY_FLOWS}) GROUP BY ALL
"""

ELIGIBLE_FLOWS = f"""
WITH eligible AS (
    SELECT date, digital_service_id,
           first(digital_service_name ORDER BY time DESC, digital_service_name DESC) AS name
    FROM transfers WHERE {IS_ELIGIBLE} GROUP BY ALL)
SELECT eligible.date, digital_service_id, name AS digital_service_name,
       sum(handed_out - taken_back)::DOUBLE AS earn_minus_spends
FROM eligible JOIN ({EXACT_DAILY_FLOWS}) flows USING (digital_service_id)
WHERE flows.date <= eligible.date
GROUP BY ALL
"""

# Expects an `eligible_flows` relation, so the daily job's SQL can supply one date at a time.
NETTED_DEMAND = """
SELECT digital_service_id, digital_service_name, earn_minus_spends,
       covered AS total_buy_demand_payouts, 0::DOUBLE AS min_balance,
       round(earn_minus_spends - covered, 5) AS buy_demand, date
FROM (
    SELECT *, (SELECT coalesce(fsum(buy_payout), 0) FROM payout_history paid
               WHERE paid.digital_service_id = flow.digital_service_id
                 AND paid.date < flow.date) AS covered
    FROM eligible_flows flow)
"""

BUY_DEMAND = f"WITH eligible_flows AS ({ELIGIBLE_FLOWS}) {NETTED_DEMAND}"
