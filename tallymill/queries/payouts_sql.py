"""DuckDB SQL equivalents of the `payouts` queries."""

from tallymill.queries import measures_sql

CARRYOVER_POOL = """
WITH days AS (
    SELECT day AS date,
           (SELECT max(date) FROM payout_history WHERE date < day) AS last_paid_date,
           (SELECT fsum(total_payout) FROM payout_history WHERE date < day) AS paid_to_date,
           (SELECT coalesce(sum(amount), 0) FROM carryover_additions WHERE date <= day) AS additions
    FROM (SELECT DISTINCT day FROM track_proportions WHERE day IS NOT NULL))
SELECT *, coalesce(5e8 * (last_paid_date - DATE '2019-12-31') - paid_to_date + additions, 0)
              AS carryover_total
FROM days
"""

TRACK_BUDGETS = f"""
SELECT date, carryover_total, (DATE '2021-01-01' - date)::INT AS days_left,
       5e8 + carryover_total / days_left AS day_budget,
       day_budget * max(spend_proportion) AS spend_max_payout,
       day_budget * max(hold_proportion) AS hold_max_payout,
       day_budget * max(buy_proportion) AS buy_max_payout
FROM ({CARRYOVER_POOL}) JOIN track_proportions ON day = date
WHERE date < DATE '2021-01-01'
GROUP BY date, carryover_total
"""

TIERS_APPLY = "date >= DATE '2020-02-01'"

# CTEs that depend only on the ledger.
LEDGER_MEASURE_CTES = f"""
buckets AS ({measures_sql.SPENDER_BUCKETS}),
eligible_flows AS ({measures_sql.ELIGIBLE_FLOWS}),
active_holdings AS (
    SELECT * FROM ({measures_sql.APP_DAILY_HOLDINGS})
    SEMI JOIN transfers USING (date, digital_service_id))
"""

# CTEs that derive the final payouts from `LEDGER_MEASURE_CTES` and `payout_history`.
ALLOCATION_CTES = f"""
budgets AS ({TRACK_BUDGETS}),
demand AS ({measures_sql.NETTED_DEMAND}),
ever_paid AS (
    SELECT digital_service_id AS app, date AS paid_on, total_payout AS amount FROM payout_history
    UNION ALL
    SELECT digital_service_id, DATE '-infinity', coalesce(amount, 0) FROM legacy_payouts),
capped AS (
    SELECT date, digital_service_id, digital_service_name, holdings, fsum(amount) AS prior_payout,
           if(holdings > coalesce(prior_payout, 0), prior_payout, holdings) AS capped_balance
    FROM active_holdings LEFT JOIN ever_paid ON app = digital_service_id AND paid_on < date
    GROUP BY date, digital_service_id, digital_service_name, holdings),
claims AS (
    SELECT date, digital_service_id, digital_service_name, 'spend' AS track, 1 AS position,
           if({TIERS_APPLY}, max_payout_feb_onwards, max_payout_jan)::DOUBLE AS claim
    FROM buckets
    UNION ALL
    SELECT date, digital_service_id, digital_service_name, 'hold', 2,
           coalesce(capped_balance * 0.00136986301, 0)
    FROM capped
    UNION ALL
    SELECT date, digital_service_id, digital_service_name, 'buy', 3, greatest(buy_demand, 0)
    FROM demand),
prorated AS (
    SELECT claims.*, fsum(claim) OVER (PARTITION BY date, track) AS claimed,
           [spend_max_payout, hold_max_payout, buy_max_payout][position] AS budget,
           if(claimed <> 0 AND claimed > budget, claim / claimed * budget, claim) AS payout
    FROM claims JOIN budgets USING (date)),
paid_apps AS (
    SELECT date, digital_service_id, arg_min(digital_service_name, position) AS name,
           [sum(if(position = 1, payout, 0)), sum(if(position = 2, payout, 0)),
            sum(if(position = 3, payout, 0))] AS tracks
    FROM prorated GROUP BY date, digital_service_id
    HAVING sum(payout ORDER BY position) > 0),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY date, position ORDER BY x DESC) AS place
    FROM (SELECT * EXCLUDE (tracks), unnest([1, 2, 3]) AS position, unnest(tracks) AS x
          FROM paid_apps)),
standings AS (
    SELECT *, fsum(x) OVER track AS t, max(x) OVER track AS m,
           fsum(if(place > 1, x, 0)) OVER track AS rest
    FROM placed WINDOW track AS (PARTITION BY date, position)),
dampened_apps AS (
    SELECT date, digital_service_id, name,
           list(CASE WHEN t = 0 OR m / t <= 0.5 THEN x WHEN x = m THEN (t + m) / 3
                     WHEN rest = 0 THEN 0 ELSE (t - (t + m) / 3) * x / rest END
                ORDER BY position) AS tracks
    FROM standings GROUP BY ALL)
"""

PAYOUT_COLUMNS = """
digital_service_id, name AS digital_service_name, tracks[1] AS spend_payout,
tracks[2] AS hold_payout, tracks[3] AS buy_payout, list_sum(tracks) AS total_payout, date
"""

BOOKED_PAYOUT_CTES = f"WITH {LEDGER_MEASURE_CTES}, {ALLOCATION_CTES}"

CAPPED_HOLDINGS = (
    f"{BOOKED_PAYOUT_CTES} SELECT * EXCLUDE (digital_service_name) FROM capped"
)

SPEND_TRACK_PAYOUTS = f"""{BOOKED_PAYOUT_CTES}
SELECT date, digital_service_id, claim::BIGINT AS claim, payout AS spend_payout
FROM prorated WHERE track = 'spend'
"""

HOLD_TRACK_PAYOUTS = f"""{BOOKED_PAYOUT_CTES}
SELECT date, digital_service_id, claim, payout AS hold_payout FROM prorated WHERE track = 'hold'
"""

BUY_TRACK_PAYOUTS = f"""{BOOKED_PAYOUT_CTES}
SELECT date, digital_service_id, claim, payout AS buy_payout FROM prorated WHERE track = 'buy'
"""

MERGED_PAYOUTS = f"{BOOKED_PAYOUT_CTES} SELECT {PAYOUT_COLUMNS} FROM paid_apps"

DAMPENED_PAYOUTS = f"{BOOKED_PAYOUT_CTES} SELECT {PAYOUT_COLUMNS} FROM dampened_apps"
