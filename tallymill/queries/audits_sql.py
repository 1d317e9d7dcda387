"""DuckDB reference SQL for the queries in `audits`."""

from tallymill.queries.loading_sql import IS_LATE
from tallymill.queries.measures_sql import AMOUNT, WEEK_START
from tallymill.queries.payouts_sql import (
    BOOKED_PAYOUT_CTES,
    DAMPENED_PAYOUTS,
    TIERS_APPLY,
)
from tallymill.queries.weekly_sql import round_to_cents_sql

DISTINCT_TRANSFERS = "SELECT DISTINCT * EXCLUDE (loaded_at) FROM transfers"

LEDGER_QUALITY_REPORT = f"""
WITH distinct_rows AS (SELECT date, count(*) AS n FROM ({DISTINCT_TRANSFERS}) GROUP BY date)
SELECT date, count(*) AS row_count, count(DISTINCT tx_hash) AS transactions,
       count(*) - any_value(n) AS repeated_rows,
       count(*) FILTER (source IS NULL OR destination IS NULL) AS missing_wallet,
       count(*) FILTER (amount IS NULL) AS missing_amount,
       count(*) FILTER (amount < 0) AS negative_amount,
       count(*) FILTER (digital_service_id IS NULL OR digital_service_name IS NULL) AS untagged,
       count(*) FILTER (coalesce(tx_type, '') NOT IN ('earn', 'spend', 'p2p', 'create', 'other'))
           AS unknown_type,
       count(*) FILTER (source = destination) AS self_transfers,
       count(*) FILTER ((time AT TIME ZONE 'UTC')::DATE <> date) AS off_date,
       count(*) FILTER ({IS_LATE}) AS late_rows
FROM transfers JOIN distinct_rows USING (date)
GROUP BY date
"""

RUN_READINESS_CHECK = """
WITH calendar AS (
    SELECT DATE '2020-01-01' + unnest(generate_series(0, max(date) - DATE '2020-01-01'))::INT AS d
    FROM transfers),
counted AS (
    SELECT d AS date,
           (SELECT count(*) FROM transfers WHERE date = d) AS transfer_count,
           (SELECT count(*) FROM track_proportions WHERE day = d) AS proportion_rows,
           (SELECT count(*) FROM payout_history WHERE date = d) AS booked_rows
    FROM calendar),
checked AS (
    SELECT *, proportion_rows = 1 AND EXISTS (
        FROM track_proportions
        WHERE day = date AND spend_proportion >= 0 AND hold_proportion >= 0 AND buy_proportion >= 0
          AND round(abs(spend_proportion + hold_proportion + buy_proportion - 1), 12) <= 1e-6
    ) AS proportions_ok
    FROM counted)
SELECT *,
       CASE WHEN booked_rows > 0 THEN 'booked' WHEN date >= DATE '2021-01-01' THEN 'past_horizon'
            WHEN transfer_count = 0 THEN 'no_transfers'
            WHEN NOT proportions_ok THEN 'bad_proportions'
            WHEN lag(booked_rows) OVER (ORDER BY date) = 0 THEN 'waiting'
            ELSE 'ready' END AS status
FROM checked
"""

WALLET_REGISTRY_AUDIT = """
WITH wallets AS (
    SELECT wallet FROM developer_wallets WHERE wallet IS NOT NULL
    UNION SELECT wallet FROM opening_holdings),
ends AS (SELECT unnest(list_distinct([source, destination])) AS wallet FROM transfers),
facts AS (
    SELECT wallet,
           (SELECT count(DISTINCT digital_service_id) FROM developer_wallets
            WHERE wallet = w.wallet) AS registered_apps,
           EXISTS (FROM developer_wallets
                   WHERE wallet = w.wallet AND purpose IN ('hold', 'reward')) AS tracked,
           EXISTS (FROM opening_holdings WHERE wallet = w.wallet) AS has_opening,
           (SELECT count(*) FROM ends WHERE wallet = w.wallet) AS transfer_count
    FROM wallets w),
agreeing AS (
    SELECT wallet FROM opening_holdings JOIN developer_wallets USING (wallet, digital_service_id))
SELECT *,
       CASE WHEN registered_apps > 1 THEN 'shared'
            WHEN tracked AND NOT has_opening THEN 'no_opening'
            WHEN has_opening AND NOT tracked THEN 'frozen'
            WHEN has_opening AND wallet NOT IN (FROM agreeing) THEN 'wrong_app'
            ELSE 'ok' END AS finding
FROM facts
"""

MEMO_ATTRIBUTION_CHECK = f"""
SELECT digital_service_id, memo_app_id,
       CASE WHEN memo_app_id IS NULL THEN 'no_memo'
            WHEN digital_service_id IS NULL THEN 'recoverable'
            WHEN digital_service_id = memo_app_id THEN 'match' ELSE 'conflict' END AS outcome,
       count(*) AS row_count, sum({AMOUNT})::DOUBLE AS amount
FROM (SELECT *, if(regexp_matches(memo_text, '^1-[A-Za-z0-9]{{3,4}}-'),
                   split_part(memo_text, '-', 2), NULL) AS memo_app_id
      FROM transfers)
GROUP BY digital_service_id, memo_app_id
"""

TRACK_CONCENTRATION = """
WITH by_app AS (
    SELECT date, digital_service_id, unnest(['spend', 'hold', 'buy']) AS track,
           unnest([fsum(spend_payout), fsum(hold_payout), fsum(buy_payout)]) AS paid
    FROM payout_history GROUP BY date, digital_service_id)
SELECT date, track, fsum(paid) AS track_total, max(paid) AS top_payout,
       first(digital_service_id ORDER BY round(paid, 6) DESC, digital_service_id) AS leader_id,
       count(*) FILTER (round(paid, 6) > 0) AS earners,
       top_payout / nullif(track_total, 0) AS top_share,
       coalesce(round(top_share, 9) > 0.5, false) AS over_half
FROM by_app GROUP BY date, track
"""

TRACK_BUDGET_USE = f"""{BOOKED_PAYOUT_CTES},
slots AS (
    SELECT date, unnest(['spend', 'hold', 'buy']) AS track, unnest([1, 2, 3]) AS position,
           unnest([spend_max_payout, hold_max_payout, buy_max_payout]) AS budget
    FROM budgets SEMI JOIN transfers USING (date)),
asked AS (
    SELECT date, track, fsum(claim) AS amount, count(*) FILTER (claim > 0) AS apps
    FROM claims GROUP BY ALL),
given AS (
    SELECT date, [fsum(tracks[1]), fsum(tracks[2]), fsum(tracks[3])] AS amounts
    FROM dampened_apps GROUP BY date)
SELECT date, track, budget, coalesce(amount, 0) AS claimed, coalesce(apps, 0) AS claimants,
       coalesce(amounts[position], 0) AS paid, coalesce(claimed > budget, false) AS over_budget,
       paid / nullif(budget, 0) AS used_share
FROM slots LEFT JOIN asked USING (date, track) LEFT JOIN given USING (date)
"""

PAYOUT_EXPLANATION = f"""{BOOKED_PAYOUT_CTES}
SELECT date, digital_service_id, track, claim, prorated.payout - claim AS budget_effect,
       tracks[position] - prorated.payout AS leader_effect, coalesce(tracks[position], 0) AS payout
FROM prorated LEFT JOIN dampened_apps USING (date, digital_service_id)
WHERE claim <> 0
"""


def _build_impact_sql(alternative_sql: str) -> str:
    return f"""
    SELECT digital_service_id, fsum(was) AS current_total, fsum(would_be) AS alternative_total,
           round(alternative_total - current_total, 5) AS difference
    FROM (SELECT digital_service_id, total_payout AS was, 0 AS would_be FROM ({DAMPENED_PAYOUTS})
          UNION ALL
          SELECT digital_service_id, 0, total_payout FROM ({alternative_sql}))
    GROUP BY digital_service_id"""


FLAT_REWARD_IMPACT = _build_impact_sql(DAMPENED_PAYOUTS.replace(TIERS_APPLY, "false"))

REPEAT_DELIVERY_IMPACT = _build_impact_sql(
    f"WITH transfers AS ({DISTINCT_TRANSFERS}) FROM ({DAMPENED_PAYOUTS})"
)

PAYOUT_HISTORY_AUDIT = """
SELECT * FROM (
    SELECT date, digital_service_id, count(*) AS booked_rows, fsum(total_payout) AS total_payout,
           count(*) > 1 AS doubled,
           NOT EXISTS (FROM transfers WHERE date = booked.date
                       AND digital_service_id = booked.digital_service_id) AS idle,
           digital_service_id IN ('own1', 'own2', 'own3', 'other')
               AND bool_or(spend_payout <> 0 OR buy_payout <> 0) AS excluded,
           bool_or(spend_payout < 0 OR hold_payout < 0 OR buy_payout < 0) AS negative
    FROM payout_history booked GROUP BY date, digital_service_id)
WHERE doubled OR idle OR excluded OR negative
"""

SETTLEMENT_RECONCILIATION = f"""
WITH due AS (
    SELECT {WEEK_START} AS week_start, digital_service_id, {round_to_cents_sql("fsum(total_payout)")} AS owed
    FROM payout_history GROUP BY ALL),
treasury_payments AS (
    SELECT {WEEK_START} - 21 AS week_start, amount,
           (SELECT min(registered.digital_service_id) FROM developer_wallets registered
            WHERE wallet = destination) AS digital_service_id
    FROM transfers WHERE source = 'TREASURY'),
paid AS (
    SELECT week_start, digital_service_id, {round_to_cents_sql(f"sum({AMOUNT})")} AS sent, count(*) AS n
    FROM treasury_payments GROUP BY ALL)
SELECT week_start, digital_service_id, owed, sent, coalesce(n, 0) AS payments,
       CASE WHEN owed IS NULL THEN 'unexpected' WHEN sent IS NULL THEN 'unpaid'
            WHEN sent < owed THEN 'short' WHEN sent > owed THEN 'over' ELSE 'settled' END AS status
FROM due FULL JOIN paid USING (week_start, digital_service_id)
"""
