"""DuckDB SQL equivalents of the `weekly` queries."""

from tallymill.queries import measures_sql

IN_WEEK = "date BETWEEN DATE '2020-01-19' AND DATE '2020-01-25'"
PAYOUT_AMOUNT_COLUMNS = ("spend_payout", "hold_payout", "buy_payout", "total_payout")


def round_to_cents_sql(expr: str) -> str:
    """Return SQL that rounds `expr` half up to six decimal places, then to two."""
    return f"round(({expr})::DECIMAL(30, 6), 2)::DECIMAL(38, 2)"


def _build_sheet_sql(
    source_sql: str, metrics: tuple[str, ...], money: bool = True
) -> str:
    pivot_exprs = [
        f"max({f'{round_to_cents_sql(metric)}::DOUBLE' if money else metric}) "
        f"FILTER (date = DATE '2020-01-18' + {day}) AS {metric}_d{day}"
        for day in range(1, 8)
        for metric in metrics
    ]
    return f"SELECT digital_service_id, {', '.join(pivot_exprs)} FROM ({source_sql}) GROUP BY ALL"


PAYOUT_SUMS = ", ".join(
    f"fsum({column}) AS {column}" for column in PAYOUT_AMOUNT_COLUMNS
)
PAYOUT_CENTS = ", ".join(
    f"{round_to_cents_sql(column)} AS {column}" for column in PAYOUT_AMOUNT_COLUMNS
)

LATEST_NAME = """
first(digital_service_name ORDER BY date DESC, digital_service_name DESC)
    FILTER (digital_service_name IS NOT NULL)
"""

# CTEs that derive ranks and batched payments from `week_payouts`.
SETTLEMENT_CTES = f"""
totals AS (
    SELECT digital_service_id, {PAYOUT_SUMS}, {LATEST_NAME} AS digital_service_name,
           (SELECT min(wallet) FROM developer_wallets registered WHERE purpose = 'reward'
            AND registered.digital_service_id = week_payouts.digital_service_id) AS wallet
    FROM week_payouts GROUP BY digital_service_id),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY total_payout::DECIMAL(30, 6) DESC, digital_service_id)
                  AS rank
    FROM totals),
withheld AS (SELECT digital_service_id, sum(amount) AS owing FROM payout_deductions GROUP BY ALL),
instructions AS (
    SELECT digital_service_id, wallet AS destination, {round_to_cents_sql("total_payout")} AS gross,
           coalesce(owing, 0) AS deduction, gross - deduction AS amount, 'native' AS asset,
           amount > 0 AND wallet IS NOT NULL AS payable
    FROM totals LEFT JOIN withheld USING (digital_service_id)),
payments AS (
    SELECT *, row_number() OVER (ORDER BY digital_service_id) - 1 AS n, n // 25 AS batch
    FROM instructions WHERE payable)
"""

BOOKED_WEEK_CTES = (
    f"WITH week_payouts AS (FROM payout_history WHERE {IN_WEEK}), {SETTLEMENT_CTES}"
)

WEEKLY_SUMMARY = f"""{BOOKED_WEEK_CTES}
SELECT * FROM totals LEFT JOIN (
    SELECT DISTINCT ON (digital_service_id) * FROM app_contacts
    ORDER BY digital_service_id, email NULLS LAST, contact NULLS LAST) USING (digital_service_id)
"""

WEEKLY_PAYOUT_CSV = f"""
SELECT row_number() OVER (ORDER BY digital_service_id) - 1 AS row_index, digital_service_id,
       {PAYOUT_CENTS}, nullif(digital_service_name, '') AS digital_service_name,
       nullif(wallet, '') AS wallet, nullif(contact, '') AS contact, nullif(email, '') AS email
FROM ({WEEKLY_SUMMARY})
"""

WEEKLY_LEADERBOARD_JSON = f"""{BOOKED_WEEK_CTES}
SELECT rank, digital_service_name AS app, {round_to_cents_sql("total_payout")} AS pay,
       '2020-01-19' AS start_date, '2020-01-25' AS end_date
FROM ranked
"""

WEEKLY_LEADERBOARDS = f"""
WITH totals AS (
    SELECT {measures_sql.WEEK_START} AS week_start, digital_service_id, {LATEST_NAME} AS app,
           fsum(total_payout)::DECIMAL(30, 6) AS total
    FROM payout_history GROUP BY ALL),
boards AS (
    SELECT week_start, digital_service_id,
           row_number() OVER (PARTITION BY week_start ORDER BY total DESC, digital_service_id)
               AS rank,
           app, {round_to_cents_sql("total")} AS pay
    FROM totals)
SELECT boards.*, previous.rank AS previous_rank
FROM boards LEFT JOIN boards previous ON previous.digital_service_id = boards.digital_service_id
                                     AND previous.week_start = boards.week_start - 7
"""

WEEKLY_PRIOR_PAYOUTS = """
SELECT digital_service_id, fsum(amount) AS prior_payout
FROM (SELECT digital_service_id, coalesce(amount, 0) AS amount FROM legacy_payouts
      UNION ALL
      SELECT digital_service_id, total_payout FROM payout_history WHERE date < DATE '2020-01-19')
WHERE digital_service_id IS NOT NULL
GROUP BY ALL
"""

WEEKLY_PAYOUTS_BY_DATE = f"""
SELECT digital_service_id, {PAYOUT_SUMS}, date, max(digital_service_name) AS digital_service_name
FROM payout_history WHERE {IN_WEEK} GROUP BY ALL
"""

WEEKLY_SPENDERS = f"""
SELECT digital_service_id, date, das, s1_9, s10_99, s100_999, s1000
FROM ({measures_sql.SPENDER_COUNTS}) WHERE {IN_WEEK}
"""

WEEKLY_HOLDINGS = f"""
SELECT digital_service_id, date, holdings FROM ({measures_sql.APP_DAILY_HOLDINGS}) WHERE {IN_WEEK}
"""

WEEKLY_BUYING = f"""
SELECT digital_service_id, earn_minus_spends AS lifetime_earns_minus_spends,
       total_buy_demand_payouts AS prior_buy_demand_payouts, min_balance, buy_demand, date,
       digital_service_name
FROM ({measures_sql.BUY_DEMAND}) WHERE {IN_WEEK}
"""

WEEKLY_PAYOUTS_SHEET = _build_sheet_sql(WEEKLY_PAYOUTS_BY_DATE, PAYOUT_AMOUNT_COLUMNS)

WEEKLY_SPEND_SHEET = _build_sheet_sql(
    WEEKLY_SPENDERS, ("das", "s1_9", "s10_99", "s100_999", "s1000"), money=False
)

WEEKLY_HOLD_SHEET = _build_sheet_sql(WEEKLY_HOLDINGS, ("holdings",))

WEEKLY_BUY_SHEET = _build_sheet_sql(
    WEEKLY_BUYING,
    (
        "lifetime_earns_minus_spends",
        "prior_buy_demand_payouts",
        "min_balance",
        "buy_demand",
    ),
)

PAYMENT_INSTRUCTIONS = f"{BOOKED_WEEK_CTES} SELECT * FROM instructions"

WEEKLY_PAYMENT_BATCHES = f"""{BOOKED_WEEK_CTES}
SELECT batch, (n % 25)::INT AS op_index, digital_service_id, destination, amount, asset,
       'TREASURY' AS source, 1001 + batch AS sequence,
       100 * count(*) OVER (PARTITION BY batch) AS fee,
       0::BIGINT AS min_time, 0::BIGINT AS max_time, NULL::TEXT AS memo
FROM payments
"""

WEEKLY_REPORT_RUN = f"""{BOOKED_WEEK_CTES}
SELECT digital_service_id, digital_service_name, wallet, {PAYOUT_CENTS}, prior_payout, rank, batch
FROM ranked
LEFT JOIN ({WEEKLY_PRIOR_PAYOUTS}) USING (digital_service_id)
LEFT JOIN payments USING (digital_service_id)
"""
