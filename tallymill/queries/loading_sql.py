"""DuckDB reference SQL for the queries in `loading`."""

from tallymill.queries.measures_sql import (
    AMOUNT,
    SPENDER_COUNTS,
    SPENDING_ROWS,
    TRACKED_WALLET_STATEMENTS,
)

IS_LATE = "loaded_at > (date + INTERVAL 36 HOUR) AT TIME ZONE 'UTC'"

CONTROL_TOTALS = f"""
count(*) AS row_count, count(DISTINCT tx_hash) AS transactions, sum({AMOUNT})::DOUBLE AS amount
"""

LEDGER_VALIDATED_LOAD = f"""
SELECT date,
       CASE WHEN coalesce(source, '') = '' OR coalesce(destination, '') = '' THEN 'missing_wallet'
            WHEN amount IS NULL THEN 'missing_amount' WHEN amount < 0 THEN 'negative_amount'
            ELSE 'accepted' END AS status,
       {CONTROL_TOTALS}
FROM transfers GROUP BY date, status
"""

LEDGER_CLASSIFICATION = """
WITH owners AS (SELECT wallet, min(digital_service_id) AS app FROM developer_wallets GROUP BY 1),
names AS (
    SELECT digital_service_id, max(digital_service_name) AS name FROM developer_wallets GROUP BY 1),
typed AS (
    SELECT date, time, tx_hash, source, destination, amount,
           sender.app AS app_wallet_sender, recipient.app AS app_wallet_recipient,
           CASE WHEN transfers.tx_type = 'create' THEN 'create'
                WHEN coalesce(source, 'TREASURY') = 'TREASURY'
                  OR coalesce(destination, 'TREASURY') = 'TREASURY'
                  OR (sender.app IS NOT NULL AND recipient.app IS NOT NULL) THEN 'other'
                WHEN sender.app IS NOT NULL THEN 'earn'
                WHEN recipient.app IS NOT NULL THEN 'spend' ELSE 'p2p' END AS tx_type,
           coalesce(nullif(regexp_extract(memo_text, '^1-([A-Za-z0-9]{3,4})-', 1), ''),
                    sender.app, recipient.app, 'other') AS digital_service_id
    FROM transfers
    LEFT JOIN owners sender ON source = sender.wallet
    LEFT JOIN owners recipient ON destination = recipient.wallet)
SELECT typed.*, coalesce(name, 'other') AS digital_service_name,
       CASE WHEN tx_type IN ('create', 'earn') THEN destination
            WHEN tx_type IN ('spend', 'p2p') THEN source END AS user_wallet_id
FROM typed LEFT JOIN names USING (digital_service_id)
"""

LEDGER_COMPACTION = f"""
WITH loaded AS (SELECT *, (loaded_at AT TIME ZONE 'UTC')::DATE AS arrival FROM transfers),
counted AS (
    SELECT date, count(DISTINCT arrival) FILTER (arrival < DATE '2020-02-09') AS early,
           count(DISTINCT arrival) FILTER (arrival >= DATE '2020-02-09') AS late, {CONTROL_TOTALS}
    FROM loaded GROUP BY date)
SELECT date, early + late AS pieces_loaded,
       (early > 1)::BIGINT + (least(early, 1) + late > 1)::BIGINT AS rewrites,
       row_count, transactions, amount
FROM counted
"""

FEED_INGEST = r"""
WITH documents AS (
    SELECT line_id, CASE WHEN json_valid(line_text) THEN line_text::JSON END AS doc
    FROM transfer_feed),
judged AS (
    SELECT line_id, doc,
           CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN (doc->>'tx_hash') IS NULL OR (doc->>'date') IS NULL OR (doc->>'time') IS NULL
                    THEN 'missing_field'
                WHEN NOT regexp_full_match(doc->>'date', '\d{4}-\d\d-\d\d')
                  OR TRY_CAST(doc->>'date' AS DATE) IS NULL
                  OR NOT regexp_full_match(
                      doc->>'time', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?Z')
                  OR TRY_CAST(doc->>'time' AS TIMESTAMPTZ) IS NULL
                  OR json_type(doc, 'amount') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN 'bad_value'
                ELSE 'accepted' END AS status
    FROM documents)
SELECT line_id, status, doc->>'tx_hash' AS tx_hash, (doc->>'date')::DATE AS date,
       (doc->>'time')::TIMESTAMPTZ AS time, doc->>'source' AS source,
       doc->>'destination' AS destination, (doc->>'amount')::DOUBLE AS amount,
       doc->>'tx_type' AS tx_type, doc->>'digital_service_id' AS digital_service_id,
       doc->>'digital_service_name' AS digital_service_name, doc->>'memo_text' AS memo_text
FROM (SELECT line_id, status, if(status = 'accepted', doc, NULL) AS doc FROM judged)
"""

FEED_MERGE = f"""
WITH latest AS (
    SELECT * FROM ({FEED_INGEST}) JOIN transfer_feed USING (line_id) WHERE status = 'accepted'
    QUALIFY file_name = max(file_name) OVER (PARTITION BY tx_hash))
SELECT date, time, tx_hash, source, destination, amount, tx_type, digital_service_id, origin
FROM (SELECT *, 'kept' AS origin FROM transfers ANTI JOIN latest USING (tx_hash)
      UNION ALL BY NAME
      SELECT *, if(tx_hash IN (SELECT tx_hash FROM transfers), 'replaced', 'inserted') AS origin
      FROM latest)
"""

APPEND_UNLOADED_DAYS = f"""
WITH first_load AS (
    WITH transfers AS (
        FROM transfers
        WHERE loaded_at < TIMESTAMPTZ '2020-01-25 12:00:00+00' AND date < DATE '2020-01-25')
    {SPENDER_COUNTS})
SELECT *, 1 AS load_no FROM first_load
UNION ALL
SELECT *, 2 FROM ({SPENDER_COUNTS}) ANTI JOIN first_load USING (date)
"""

LATE_ROW_REFRESH = f"""
WITH on_time AS (WITH transfers AS (FROM transfers WHERE NOT {IS_LATE}) {SPENDER_COUNTS}),
late AS (
    SELECT date, digital_service_id, count(*) AS late_rows
    FROM ({SPENDING_ROWS}) WHERE {IS_LATE} GROUP BY ALL)
SELECT late.*, coalesce(on_time.das, 0) AS das_before, refreshed.das AS das_after,
       coalesce(on_time.max_payout_feb_onwards, 0) AS claim_before,
       refreshed.max_payout_feb_onwards AS claim_after,
       das_before <> das_after OR claim_before <> claim_after AS changed
FROM late
JOIN ({SPENDER_COUNTS}) refreshed USING (date, digital_service_id)
LEFT JOIN on_time USING (date, digital_service_id)
"""

HOLDING_SNAPSHOT_ROLL = f"""
WITH moves AS (
    SELECT wallet, sum(amount) AS net, min(running_change) AS dip
    FROM ({TRACKED_WALLET_STATEMENTS}) WHERE date = DATE '2020-01-01' GROUP BY ALL)
SELECT wallet, date + 1 AS date,
       (end_of_day_balance::DECIMAL(30, 5) + least(coalesce(dip, 0), 0))::DOUBLE AS min_balance,
       (end_of_day_balance::DECIMAL(30, 5) + coalesce(net, 0))::DOUBLE AS end_of_day_balance,
       digital_service_name, digital_service_id
FROM opening_holdings LEFT JOIN moves USING (wallet)
WHERE date = DATE '2019-12-31'
"""
