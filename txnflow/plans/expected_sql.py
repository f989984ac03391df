"""DuckDB SQL stating what a job returns, over the same tables as views.

These are independent statements of each job's result, used to test the
Spark jobs on small data.  Times are read in UTC explicitly
(``timezone('UTC', ts)`` gives the UTC wall clock of an instant).
"""

from __future__ import annotations

# Per-account received totals.
ACCOUNT_TOTAL_IN = """
SELECT To_Bank, To_Account, CAST(SUM(Amount_Received) AS DECIMAL(25,2)) AS Total_Received
FROM transfer_archive GROUP BY To_Bank, To_Account
"""

# Per-account paid totals.
ACCOUNT_TOTAL_OUT = """
SELECT From_Bank, From_Account, CAST(SUM(Amount_Paid) AS DECIMAL(25,2)) AS Total_Paid
FROM transfer_archive GROUP BY From_Bank, From_Account
"""

# Per-bank received totals.
BANK_TOTAL_IN = """
SELECT To_Bank, CAST(SUM(Amount_Received) AS DECIMAL(25,2)) AS Total_Received
FROM transfer_archive GROUP BY To_Bank
"""

# Per-bank paid totals.
BANK_TOTAL_OUT = """
SELECT From_Bank, CAST(SUM(Amount_Paid) AS DECIMAL(25,2)) AS Total_Paid
FROM transfer_archive GROUP BY From_Bank
"""

# Stored inbound totals rolled up to banks.
BANK_ROLLUP_IN = """
SELECT CASE WHEN regexp_matches(split_part(account_key, '+', 1), '^[+-]?[0-9]+$')
            THEN TRY_CAST(split_part(account_key, '+', 1) AS INTEGER) END AS To_Bank,
       SUM(TRY_CAST(total AS DOUBLE)) AS Total_Received
FROM account_total_lines WHERE direction = 'in' GROUP BY 1
"""

# Stored outbound totals rolled up to banks.
BANK_ROLLUP_OUT = """
SELECT CASE WHEN regexp_matches(split_part(account_key, '+', 1), '^[+-]?[0-9]+$')
            THEN TRY_CAST(split_part(account_key, '+', 1) AS INTEGER) END AS From_Bank,
       SUM(TRY_CAST(total AS DOUBLE)) AS Total_Paid
FROM account_total_lines WHERE direction = 'out' GROUP BY 1
"""

# Received minus paid per account.
ACCOUNT_NET_POSITION = """
WITH s AS (
  SELECT To_Bank AS bank, To_Account AS account, Amount_Received AS r, CAST(NULL AS DECIMAL(15,2)) AS p FROM transfer_archive
  UNION ALL
  SELECT From_Bank, From_Account, NULL, Amount_Paid FROM transfer_archive
)
SELECT bank, account,
       CAST(COALESCE(SUM(r), 0) AS DECIMAL(25,2)) AS total_received,
       CAST(COALESCE(SUM(p), 0) AS DECIMAL(25,2)) AS total_paid,
       CAST(COALESCE(SUM(r), 0) - COALESCE(SUM(p), 0) AS DECIMAL(26,2)) AS net
FROM s WHERE bank IS NOT NULL AND account IS NOT NULL GROUP BY bank, account
"""

# Counts and money per ordered bank pair.
BANK_PAIR_FLOWS = """
SELECT From_Bank, To_Bank, COUNT(*) AS transfers,
       CAST(SUM(Amount_Paid) AS DECIMAL(25,2)) AS total_paid,
       CAST(SUM(Amount_Received) AS DECIMAL(25,2)) AS total_received
FROM transfer_archive GROUP BY From_Bank, To_Bank
"""

# Counts and money per currency pair.
CURRENCY_PAIR_VOLUME = """
SELECT Payment_Currency, Receiving_Currency, COUNT(*) AS transfers,
       CAST(SUM(Amount_Paid) AS DECIMAL(25,2)) AS total_paid,
       CAST(SUM(Amount_Received) AS DECIMAL(25,2)) AS total_received
FROM transfer_archive GROUP BY Payment_Currency, Receiving_Currency
"""

# Daily in and out per bank.
DAILY_BANK_TOTALS = """
WITH s AS (
  SELECT CAST(timezone('UTC', "Timestamp") AS DATE) AS day, From_Bank AS bank, 'out' AS side, Amount_Paid AS amount
  FROM transfer_archive WHERE "Timestamp" IS NOT NULL
  UNION ALL
  SELECT CAST(timezone('UTC', "Timestamp") AS DATE), To_Bank, 'in', Amount_Received
  FROM transfer_archive WHERE "Timestamp" IS NOT NULL
)
SELECT day, bank,
       COUNT(*) FILTER (WHERE side = 'out') AS transfers_out,
       CAST(COALESCE(SUM(amount) FILTER (WHERE side = 'out'), 0) AS DECIMAL(25,2)) AS paid_out,
       COUNT(*) FILTER (WHERE side = 'in') AS transfers_in,
       CAST(COALESCE(SUM(amount) FILTER (WHERE side = 'in'), 0) AS DECIMAL(25,2)) AS received_in
FROM s WHERE bank IS NOT NULL GROUP BY day, bank
"""

# Transfers, money and distinct payers per UTC hour.
HOURLY_TRANSFER_VOLUME = """
WITH t AS (
  SELECT date_trunc('hour', timezone('UTC', "Timestamp")) AS h, *
  FROM transfer_archive WHERE "Timestamp" IS NOT NULL
)
SELECT timezone('UTC', h) AS window_start, timezone('UTC', h + INTERVAL 1 HOUR) AS window_end,
       COUNT(*) AS transfers, CAST(SUM(Amount_Paid) AS DECIMAL(25,2)) AS total_paid,
       COUNT(DISTINCT CASE WHEN From_Bank IS NOT NULL AND From_Account IS NOT NULL
                           THEN struct_pack(b := From_Bank, a := From_Account) END) AS payers
FROM t GROUP BY h
"""

# Share of formats per paying bank.
PAYMENT_FORMAT_MIX = """
WITH c AS (
  SELECT From_Bank, Payment_Format, COUNT(*) AS transfers
  FROM transfer_archive WHERE From_Bank IS NOT NULL GROUP BY From_Bank, Payment_Format
)
SELECT From_Bank, Payment_Format, transfers,
       transfers / SUM(transfers) OVER (PARTITION BY From_Bank) AS share
FROM c
"""

# Accounts paying themselves.
SELF_TRANSFERS = """
SELECT From_Bank AS bank, From_Account AS account, COUNT(*) AS transfers,
       CAST(SUM(Amount_Paid) AS DECIMAL(25,2)) AS total_paid
FROM transfer_archive
WHERE From_Bank IS NOT NULL AND From_Account IS NOT NULL
  AND From_Bank = To_Bank AND From_Account = To_Account
GROUP BY From_Bank, From_Account
"""

# Groups of identical rows.
REPEATED_TRANSFER_GROUPS = """
SELECT "Timestamp", From_Bank, From_Account, To_Bank, To_Account, Amount_Received, Receiving_Currency,
       Amount_Paid, Payment_Currency, Payment_Format, Is_Laundering, COUNT(*) AS copies
FROM transfer_archive
GROUP BY ALL HAVING COUNT(*) >= 2
"""

# The 100 largest payers.
TOP_ACCOUNTS_BY_OUTFLOW = """
WITH a AS (
  SELECT From_Bank AS bank, From_Account AS account,
         CAST(SUM(Amount_Paid) AS DECIMAL(25,2)) AS total_paid, COUNT(*) AS transfers
  FROM transfer_archive WHERE From_Bank IS NOT NULL AND From_Account IS NOT NULL
  GROUP BY From_Bank, From_Account
), r AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_paid DESC, bank ASC, account ASC) AS INTEGER) AS rank, *
  FROM a WHERE total_paid IS NOT NULL
)
SELECT rank, bank, account, total_paid, transfers FROM r WHERE rank <= 100
"""

# Accounts per day of first appearance.
NEW_ACCOUNTS_BY_DAY = """
WITH s AS (
  SELECT From_Bank AS bank, From_Account AS account, "Timestamp" AS ts FROM transfer_archive
  UNION ALL
  SELECT To_Bank, To_Account, "Timestamp" FROM transfer_archive
), f AS (
  SELECT bank, account, MIN(ts) AS first_ts FROM s
  WHERE ts IS NOT NULL AND bank IS NOT NULL AND account IS NOT NULL AND account <> ''
  GROUP BY bank, account
)
SELECT CAST(timezone('UTC', first_ts) AS DATE) AS day, COUNT(*) AS new_accounts FROM f GROUP BY 1
"""

# Account strings at several banks.
SHARED_ACCOUNT_STRINGS = """
WITH s AS (
  SELECT From_Bank AS bank, From_Account AS account FROM transfer_archive
  UNION ALL
  SELECT To_Bank, To_Account FROM transfer_archive
), d AS (
  SELECT DISTINCT account, bank FROM s WHERE bank IS NOT NULL AND account IS NOT NULL AND account <> ''
)
SELECT account, COUNT(*) AS banks, list_sort(list(bank)) AS bank_ids
FROM d GROUP BY account HAVING COUNT(*) >= 2
"""

# Same-currency transfers with two different amounts.
AMOUNT_MISMATCH_TRANSFERS = """
SELECT *, CAST(Amount_Received - Amount_Paid AS DECIMAL(16,2)) AS difference
FROM transfer_archive
WHERE Payment_Currency IS NOT NULL AND Payment_Currency = Receiving_Currency
  AND Amount_Paid IS NOT NULL AND Amount_Received IS NOT NULL AND Amount_Paid <> Amount_Received
"""

# Label share per payment format.
LAUNDERING_RATE_BY_FORMAT = """
SELECT Payment_Format, COUNT(*) AS transfers, COUNT(Is_Laundering) AS labelled,
       COUNT(*) FILTER (WHERE Is_Laundering) AS laundering,
       CASE WHEN COUNT(Is_Laundering) > 0
            THEN (COUNT(*) FILTER (WHERE Is_Laundering)) / COUNT(Is_Laundering) END AS rate
FROM transfer_archive GROUP BY Payment_Format
"""

# Label share per UTC hour of day.
LAUNDERING_RATE_BY_HOUR = """
SELECT CAST(hour(timezone('UTC', "Timestamp")) AS INTEGER) AS hour_of_day, COUNT(*) AS transfers,
       COUNT(Is_Laundering) AS labelled, COUNT(*) FILTER (WHERE Is_Laundering) AS laundering,
       CASE WHEN COUNT(Is_Laundering) > 0
            THEN (COUNT(*) FILTER (WHERE Is_Laundering)) / COUNT(Is_Laundering) END AS rate
FROM transfer_archive WHERE "Timestamp" IS NOT NULL GROUP BY 1
"""

# Stored totals against recomputed totals.
RECONCILE_STORED_TOTALS = """
WITH st AS (
  SELECT direction,
         CASE WHEN regexp_matches(split_part(account_key, '+', 1), '^[+-]?[0-9]+$')
              THEN TRY_CAST(split_part(account_key, '+', 1) AS INTEGER) END AS bank,
         CASE WHEN strpos(account_key, '+') > 0 THEN substr(account_key, strpos(account_key, '+') + 1) END AS account,
         SUM(TRY_CAST(total AS DOUBLE)) AS stored_total
  FROM account_total_lines GROUP BY 1, 2, 3
), s AS (
  SELECT 'in' AS direction, To_Bank AS bank, To_Account AS account, Amount_Received AS amount FROM transfer_archive
  UNION ALL
  SELECT 'out', From_Bank, From_Account, Amount_Paid FROM transfer_archive
), ar AS (
  SELECT direction, bank, account, CAST(SUM(amount) AS DECIMAL(25,2)) AS archive_total FROM s
  WHERE bank IS NOT NULL AND account IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2, 3
)
SELECT COALESCE(st.direction, ar.direction) AS direction, COALESCE(st.bank, ar.bank) AS bank,
       COALESCE(st.account, ar.account) AS account, st.stored_total, ar.archive_total,
       CASE WHEN ar.direction IS NULL THEN 'only_stored'
            WHEN st.direction IS NULL THEN 'only_archive'
            WHEN abs(st.stored_total - CAST(ar.archive_total AS DOUBLE)) <= 0.005 THEN 'match'
            ELSE 'mismatch' END AS status
FROM st FULL OUTER JOIN ar
  ON st.direction = ar.direction AND st.bank IS NOT DISTINCT FROM ar.bank AND st.account IS NOT DISTINCT FROM ar.account
"""

# Transfers per UTC hour and ordered account pair.
HOURLY_PAIR_COUNTS = """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', "Timestamp"))) AS window_start,
       timezone('UTC', date_trunc('hour', timezone('UTC', "Timestamp")) + INTERVAL 1 HOUR) AS window_end,
       From_Bank, From_Account, To_Bank, To_Account, COUNT(*) AS count
FROM transfer_archive WHERE "Timestamp" IS NOT NULL
GROUP BY 1, 2, From_Bank, From_Account, To_Bank, To_Account
"""

# Hourly pair counts in fact-table form.
HOURLY_FACT_ROWS = f"""
SELECT window_start, window_end, From_Bank AS from_bank, NULLIF(From_Account, '') AS from_account,
       To_Bank AS to_bank, NULLIF(To_Account, '') AS to_account, count
FROM ({HOURLY_PAIR_COUNTS}) c
"""

# Daily pair counts from sound fact rows.
DAILY_PAIR_COUNTS = """
SELECT CAST(timezone('UTC', window_start) AS DATE) AS day, from_bank, from_account, to_bank, to_account,
       CAST(SUM(count) AS BIGINT) AS transfers
FROM warehouse_facts WHERE soundness = 1 AND count IS NOT NULL
GROUP BY 1, from_bank, from_account, to_bank, to_account
"""

# Per-day summary of the loaded fact table.
FACT_QUALITY_SUMMARY = """
SELECT CAST(timezone('UTC', window_start) AS DATE) AS day, COUNT(*) AS fact_rows,
       COUNT(*) FILTER (WHERE soundness = 1) AS sound_rows, COUNT(*) FILTER (WHERE soundness = 0) AS flagged_rows,
       COUNT(DISTINCT batch_id) AS batches, CAST(COALESCE(SUM(count), 0) AS BIGINT) AS transfers
FROM warehouse_facts GROUP BY 1
"""

# Latest correction per currency and day.
LATEST_CURRENCY_RATES = """
SELECT currency, rate_date, eur_per_unit, published_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY currency, rate_date ORDER BY published_at DESC) AS rn
  FROM currency_rates
) WHERE rn = 1
"""

_AS_OF_RATE = """
latest AS (
  SELECT currency, rate_date, eur_per_unit FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY currency, rate_date ORDER BY published_at DESC) AS rn
    FROM currency_rates
  ) WHERE rn = 1
)
"""

# Received per account in euro at as-of daily rates.
ACCOUNT_TOTALS_EUR = f"""
WITH {_AS_OF_RATE},
t AS (
  SELECT ROW_NUMBER() OVER () AS rid, To_Bank, To_Account, Amount_Received AS amount, Receiving_Currency AS ccy,
         CAST(timezone('UTC', "Timestamp") AS DATE) AS d
  FROM transfer_archive WHERE Amount_Received IS NOT NULL
), m AS (
  SELECT t.rid, arg_max(l.eur_per_unit, l.rate_date) AS rate
  FROM t JOIN latest l ON l.currency = t.ccy AND l.rate_date <= t.d GROUP BY t.rid
)
SELECT To_Bank, To_Account,
       CAST(round(COALESCE(SUM(CAST(amount AS DECIMAL(38,10)) * rate), 0), 2) AS DECIMAL(38,2)) AS total_received_eur,
       COUNT(*) FILTER (WHERE rate IS NULL) AS unconverted
FROM t LEFT JOIN m USING (rid) GROUP BY To_Bank, To_Account
"""

# Paid and received per bank in euro at as-of daily rates.
BANK_TOTALS_EUR = f"""
WITH {_AS_OF_RATE},
s AS (
  SELECT 'out' AS side, From_Bank AS bank, Amount_Paid AS amount, Payment_Currency AS ccy, "Timestamp" AS ts FROM transfer_archive
  UNION ALL
  SELECT 'in', To_Bank, Amount_Received, Receiving_Currency, "Timestamp" FROM transfer_archive
), t AS (
  SELECT ROW_NUMBER() OVER () AS rid, side, bank, amount, ccy, CAST(timezone('UTC', ts) AS DATE) AS d
  FROM s WHERE bank IS NOT NULL
), m AS (
  SELECT t.rid, arg_max(l.eur_per_unit, l.rate_date) AS rate
  FROM t JOIN latest l ON l.currency = t.ccy AND l.rate_date <= t.d GROUP BY t.rid
)
SELECT bank,
       CAST(round(COALESCE(SUM(CAST(amount AS DECIMAL(38,10)) * rate) FILTER (WHERE side = 'out'), 0), 2) AS DECIMAL(38,2)) AS paid_eur,
       CAST(round(COALESCE(SUM(CAST(amount AS DECIMAL(38,10)) * rate) FILTER (WHERE side = 'in'), 0), 2) AS DECIMAL(38,2)) AS received_eur,
       COUNT(*) FILTER (WHERE rate IS NULL AND amount IS NOT NULL) AS unconverted
FROM t LEFT JOIN m USING (rid) GROUP BY bank
"""

_EDGES = """
edges AS (
  SELECT * FROM transfer_archive
  WHERE From_Bank IS NOT NULL AND To_Bank IS NOT NULL AND From_Account IS NOT NULL AND To_Account IS NOT NULL
    AND From_Account <> '' AND To_Account <> ''
)
"""

# Payers with at least five distinct payees in a day.
FAN_OUT_ACCOUNTS = f"""
WITH {_EDGES}
SELECT CAST(timezone('UTC', "Timestamp") AS DATE) AS day, From_Bank, From_Account,
       COUNT(DISTINCT CASE WHEN NOT (To_Bank = From_Bank AND To_Account = From_Account)
                           THEN struct_pack(b := To_Bank, a := To_Account) END) AS receivers,
       COUNT(*) AS transfers, CAST(SUM(Amount_Paid) AS DECIMAL(25,2)) AS total_paid
FROM edges WHERE "Timestamp" IS NOT NULL
GROUP BY 1, From_Bank, From_Account HAVING receivers >= 5
"""

# Payees with at least five distinct payers in a day.
FAN_IN_ACCOUNTS = f"""
WITH {_EDGES}
SELECT CAST(timezone('UTC', "Timestamp") AS DATE) AS day, To_Bank, To_Account,
       COUNT(DISTINCT CASE WHEN NOT (To_Bank = From_Bank AND To_Account = From_Account)
                           THEN struct_pack(b := From_Bank, a := From_Account) END) AS senders,
       COUNT(*) AS transfers, CAST(SUM(Amount_Received) AS DECIMAL(25,2)) AS total_received
FROM edges WHERE "Timestamp" IS NOT NULL
GROUP BY 1, To_Bank, To_Account HAVING senders >= 5
"""

# Accounts with at least three payers and three payees in a day.
GATHER_SCATTER_HUBS = f"""
WITH {_EDGES},
s AS (
  SELECT CAST(timezone('UTC', "Timestamp") AS DATE) AS day, To_Bank AS bank, To_Account AS account,
         From_Bank AS pb, From_Account AS pa, 'in' AS side, Amount_Received AS amount
  FROM edges WHERE "Timestamp" IS NOT NULL
  UNION ALL
  SELECT CAST(timezone('UTC', "Timestamp") AS DATE), From_Bank, From_Account, To_Bank, To_Account, 'out', Amount_Paid
  FROM edges WHERE "Timestamp" IS NOT NULL
)
SELECT day, bank, account,
       COUNT(DISTINCT CASE WHEN side = 'in' AND NOT (pb = bank AND pa = account) THEN struct_pack(b := pb, a := pa) END) AS payers,
       COUNT(DISTINCT CASE WHEN side = 'out' AND NOT (pb = bank AND pa = account) THEN struct_pack(b := pb, a := pa) END) AS payees,
       CAST(SUM(amount) FILTER (WHERE side = 'in') AS DECIMAL(25,2)) AS received,
       CAST(SUM(amount) FILTER (WHERE side = 'out') AS DECIMAL(25,2)) AS paid
FROM s GROUP BY day, bank, account HAVING payers >= 3 AND payees >= 3
"""

# Source and sink accounts with at least three intermediaries within 72 hours.
SCATTER_GATHER_PATTERNS = f"""
WITH {_EDGES},
e AS (
  SELECT DISTINCT From_Bank AS fb, From_Account AS fa, To_Bank AS tb, To_Account AS ta, "Timestamp" AS ts
  FROM edges WHERE "Timestamp" IS NOT NULL AND NOT (From_Bank = To_Bank AND From_Account = To_Account)
), tr AS (
  SELECT DISTINCT a.fb AS sb, a.fa AS sa, a.tb AS mb, a.ta AS ma, b.tb AS kb, b.ta AS ka
  FROM e a JOIN e b ON a.tb = b.fb AND a.ta = b.fa
  WHERE b.ts >= a.ts AND b.ts <= a.ts + INTERVAL 72 HOUR AND NOT (a.fb = b.tb AND a.fa = b.ta)
)
SELECT sb AS source_bank, sa AS source_account, kb AS sink_bank, ka AS sink_account, COUNT(*) AS intermediaries
FROM tr GROUP BY sb, sa, kb, ka HAVING COUNT(*) >= 3
"""

# Directed 2- and 3-cycles, from their smallest account.
TRANSFER_CYCLES = f"""
WITH {_EDGES},
e AS (
  SELECT DISTINCT From_Bank AS fb, From_Account AS fa, To_Bank AS tb, To_Account AS ta FROM edges
  WHERE NOT (From_Bank = To_Bank AND From_Account = To_Account)
)
SELECT 2 AS length, x.fb AS a_bank, x.fa AS a_account, x.tb AS b_bank, x.ta AS b_account,
       CAST(NULL AS INTEGER) AS c_bank, CAST(NULL AS VARCHAR) AS c_account
FROM e x JOIN e y ON x.tb = y.fb AND x.ta = y.fa AND y.tb = x.fb AND y.ta = x.fa
WHERE (x.fb, x.fa) < (x.tb, x.ta)
UNION ALL
SELECT 3, x.fb, x.fa, x.tb, x.ta, y.tb, y.ta
FROM e x JOIN e y ON x.tb = y.fb AND x.ta = y.fa
         JOIN e z ON y.tb = z.fb AND y.ta = z.fa AND z.tb = x.fb AND z.ta = x.fa
WHERE (x.fb, x.fa) < (x.tb, x.ta) AND (x.fb, x.fa) < (y.tb, y.ta) AND NOT (x.tb = y.tb AND x.ta = y.ta)
"""

# Payment sessions with gaps under fifteen minutes.
PAYMENT_BURSTS = """
WITH t AS (
  SELECT From_Bank, From_Account, "Timestamp" AS ts, Amount_Paid FROM transfer_archive
  WHERE "Timestamp" IS NOT NULL AND From_Bank IS NOT NULL AND From_Account IS NOT NULL
), g AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w >= INTERVAL 15 MINUTE THEN 1 ELSE 0 END AS new
  FROM t WINDOW w AS (PARTITION BY From_Bank, From_Account ORDER BY ts)
), s AS (
  SELECT *, SUM(new) OVER (PARTITION BY From_Bank, From_Account ORDER BY ts, new DESC
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM g
)
SELECT From_Bank, From_Account, MIN(ts) AS session_start, MAX(ts) + INTERVAL 15 MINUTE AS session_end,
       COUNT(*) AS transfers, CAST(SUM(Amount_Paid) AS DECIMAL(25,2)) AS total_paid
FROM s GROUP BY From_Bank, From_Account, sid HAVING COUNT(*) >= 5
"""

# Transfers above ten times the payer's median.
OUTLIER_TRANSFERS = """
WITH r AS (
  SELECT * FROM transfer_archive WHERE From_Bank IS NOT NULL AND From_Account IS NOT NULL AND Amount_Paid IS NOT NULL
), k AS (
  SELECT From_Bank, From_Account, COUNT(*) AS n FROM r GROUP BY 1, 2 HAVING COUNT(*) >= 5
), ranked AS (
  SELECT r.From_Bank, r.From_Account, r.Amount_Paid, k.n,
         ROW_NUMBER() OVER (PARTITION BY r.From_Bank, r.From_Account ORDER BY r.Amount_Paid) AS pos
  FROM r JOIN k USING (From_Bank, From_Account)
), med AS (
  SELECT From_Bank, From_Account, Amount_Paid AS account_median FROM ranked WHERE pos = CAST(ceil(n / 2.0) AS BIGINT)
)
SELECT r.*, med.account_median FROM r JOIN med USING (From_Bank, From_Account)
WHERE r.Amount_Paid > med.account_median * 10
"""

# Each topic record once.
DEDUPE_REDELIVERED_RECORDS = """
SELECT DISTINCT ON (topic, "partition", "offset") "partition", "offset", "timestamp", "timestampType", topic, "key", "value"
FROM transfer_messages
"""

# Exact per-bank distinct receivers (estimates must lie within 5%).
APPROX_DISTINCT_RECEIVERS = """
SELECT From_Bank, CAST(COUNT(DISTINCT struct_pack(b := To_Bank, a := To_Account)) AS DOUBLE) AS receivers_estimate
FROM transfer_archive WHERE From_Bank IS NOT NULL AND To_Bank IS NOT NULL AND To_Account IS NOT NULL
GROUP BY From_Bank
"""

# Exact distinct active accounts per day (estimates must lie within 5%).
APPROX_DAILY_ACTIVE_ACCOUNTS = """
WITH s AS (
  SELECT "Timestamp" AS ts, From_Bank AS bank, From_Account AS account FROM transfer_archive
  UNION ALL
  SELECT "Timestamp", To_Bank, To_Account FROM transfer_archive
)
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, CAST(COUNT(DISTINCT struct_pack(b := bank, a := account)) AS DOUBLE) AS active_estimate
FROM s WHERE ts IS NOT NULL AND bank IS NOT NULL AND account IS NOT NULL GROUP BY 1
"""

# Validation report of fact batches: ten rules per batch.
VALIDATION_REPORT = """
WITH b AS (
  SELECT DISTINCT * FROM fact_batches
), p AS (
  SELECT window_start, window_end, from_bank, NULLIF(from_account, '') AS from_account, to_bank,
         NULLIF(to_account, '') AS to_account, count, batch_id, 1 AS soundness FROM b
), a AS (
  SELECT batch_id, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE window_start IS NULL) AS c1, COUNT(*) FILTER (WHERE window_end IS NULL) AS c2,
         COUNT(*) FILTER (WHERE from_bank IS NULL) AS c3, COUNT(*) FILTER (WHERE from_account IS NULL) AS c4,
         COUNT(*) FILTER (WHERE to_bank IS NULL) AS c5, COUNT(*) FILTER (WHERE to_account IS NULL) AS c6,
         COUNT(*) FILTER (WHERE count IS NULL) AS c7, COUNT(*) FILTER (WHERE batch_id IS NULL) AS c8,
         COUNT(*) FILTER (WHERE soundness IS NULL) AS c9, CAST(MIN(count) AS DOUBLE) AS mn
  FROM p GROUP BY batch_id
)
SELECT batch_id, 'not_null' AS rule, col AS column_name, bad = 0 AS success, n AS row_count,
       bad AS unexpected_count, CAST(NULL AS DOUBLE) AS observed_value
FROM a, LATERAL (VALUES ('window_start', c1), ('window_end', c2), ('from_bank', c3), ('from_account', c4),
                        ('to_bank', c5), ('to_account', c6), ('count', c7), ('batch_id', c8), ('soundness', c9)) v(col, bad)
UNION ALL
SELECT batch_id, 'min_between', 'count', COALESCE(mn >= 1, false), n, CAST(NULL AS BIGINT), mn FROM a
"""

# Fact batches flagged by the quality rules.
VALIDATE_BATCH = """
WITH b AS (
  SELECT DISTINCT * FROM fact_batches
), p AS (
  SELECT window_start, window_end, from_bank, NULLIF(from_account, '') AS from_account, to_bank,
         NULLIF(to_account, '') AS to_account, count, batch_id FROM b
), m AS (
  SELECT batch_id, MIN(count) AS mn FROM p GROUP BY batch_id
)
SELECT p.*, CAST(CASE WHEN p.window_start IS NULL OR p.window_end IS NULL OR p.from_bank IS NULL OR p.from_account IS NULL
                   OR p.to_bank IS NULL OR p.to_account IS NULL OR p.count IS NULL OR p.batch_id IS NULL
                   OR m.mn IS NULL OR m.mn < 1 THEN 0 ELSE 1 END AS INTEGER) AS soundness
FROM p JOIN m ON p.batch_id IS NOT DISTINCT FROM m.batch_id
"""

# The warehouse after loading validated fact batches.
LOAD_FACT_BATCHES = f"""
WITH v AS ({VALIDATE_BATCH})
SELECT window_start, window_end, from_bank, from_account, to_bank, to_account, count, batch_id, soundness
FROM warehouse_facts WHERE batch_id NOT IN (SELECT batch_id FROM fact_batches)
UNION ALL
SELECT window_start, window_end, from_bank, from_account, to_bank, to_account, count, batch_id, soundness FROM v
"""

# Transfers and money per UTC hour and ordered bank pair.
HOURLY_BANK_PAIR_COUNTS = """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', "Timestamp"))) AS window_start,
       timezone('UTC', date_trunc('hour', timezone('UTC', "Timestamp")) + INTERVAL 1 HOUR) AS window_end,
       From_Bank, To_Bank, COUNT(*) AS transfers,
       CAST(SUM(Amount_Paid) AS DECIMAL(25,2)) AS total_paid,
       CAST(SUM(Amount_Received) AS DECIMAL(25,2)) AS total_received
FROM transfer_archive WHERE "Timestamp" IS NOT NULL
GROUP BY 1, 2, From_Bank, To_Bank
"""

# First receipt, first payment and the minutes between them per account.
ACCOUNT_FIRST_SEEN_LAG = """
WITH s AS (
  SELECT To_Bank AS bank, To_Account AS account, "Timestamp" AS r, CAST(NULL AS TIMESTAMPTZ) AS p FROM transfer_archive
  UNION ALL
  SELECT From_Bank, From_Account, NULL, "Timestamp" FROM transfer_archive
), f AS (
  SELECT bank, account, MIN(r) AS first_received, MIN(p) AS first_paid FROM s
  WHERE bank IS NOT NULL AND account IS NOT NULL AND account <> '' AND COALESCE(r, p) IS NOT NULL
  GROUP BY bank, account
)
SELECT bank, account, first_received, first_paid,
       CAST(floor((epoch_us(first_paid) - epoch_us(first_received)) / 60000000.0) AS BIGINT) AS lag_minutes
FROM f WHERE first_received IS NOT NULL AND first_paid IS NOT NULL
"""

# The whole lake as one new batch after the largest stored batch id, validated.
BACKFILL_FACTS = f"""
WITH f AS ({HOURLY_FACT_ROWS}),
b AS (SELECT COALESCE(MAX(batch_id) + 1, 0) AS bid FROM warehouse_facts),
m AS (SELECT MIN(count) AS mn FROM f)
SELECT f.window_start, f.window_end, f.from_bank, f.from_account, f.to_bank, f.to_account, f.count,
       b.bid AS batch_id,
       CAST(CASE WHEN f.window_start IS NULL OR f.window_end IS NULL OR f.from_bank IS NULL OR f.from_account IS NULL
                   OR f.to_bank IS NULL OR f.to_account IS NULL OR f.count IS NULL
                   OR m.mn IS NULL OR m.mn < 1 THEN 0 ELSE 1 END AS INTEGER) AS soundness
FROM f CROSS JOIN b CROSS JOIN m
"""

# The lake rewritten with the UTC event date of each row.
ARCHIVE_BY_EVENT_DATE = """
SELECT *, CAST(timezone('UTC', "Timestamp") AS DATE) AS event_date FROM transfer_archive
"""

# The lake read back from JSON lines: every row unchanged.
JSON_LAKE_SCAN = """
SELECT "Timestamp", From_Bank, From_Account, To_Bank, To_Account, Amount_Received, Receiving_Currency,
       Amount_Paid, Payment_Currency, Payment_Format, Is_Laundering
FROM transfer_archive
"""

# CSV lines read back by position: empty fields come back null.
CSV_SCAN = """
SELECT NULLIF("Timestamp", '') AS "Timestamp", NULLIF(From_Bank, '') AS From_Bank,
       NULLIF(From_Account, '') AS From_Account, NULLIF(To_Bank, '') AS To_Bank,
       NULLIF(To_Account, '') AS To_Account, NULLIF(Amount_Received, '') AS Amount_Received,
       NULLIF(Receiving_Currency, '') AS Receiving_Currency, NULLIF(Amount_Paid, '') AS Amount_Paid,
       NULLIF(Payment_Currency, '') AS Payment_Currency, NULLIF(Payment_Format, '') AS Payment_Format,
       NULLIF(Is_Laundering, '') AS Is_Laundering
FROM transfer_lines
"""

# Per-account totals as stored text: bank+account, exact total with two places.
STORE_ACCOUNT_TOTALS = """
WITH s AS (
  SELECT 'in' AS direction, To_Bank AS bank, To_Account AS account, Amount_Received AS amount FROM transfer_archive
  UNION ALL
  SELECT 'out', From_Bank, From_Account, Amount_Paid FROM transfer_archive
)
SELECT CAST(bank AS VARCHAR) || '+' || account AS account_key,
       CAST(CAST(SUM(amount) AS DECIMAL(25,2)) AS VARCHAR) AS total, direction
FROM s WHERE bank IS NOT NULL AND account IS NOT NULL AND amount IS NOT NULL
GROUP BY direction, bank, account
"""

# Rate date used per currency and day with transfers, and its age in days.
CURRENCY_RATE_STALENESS = f"""
WITH {_AS_OF_RATE},
s AS (
  SELECT CAST(timezone('UTC', "Timestamp") AS DATE) AS day, Payment_Currency AS currency, Amount_Paid AS amount
  FROM transfer_archive WHERE "Timestamp" IS NOT NULL
  UNION ALL
  SELECT CAST(timezone('UTC', "Timestamp") AS DATE), Receiving_Currency, Amount_Received
  FROM transfer_archive WHERE "Timestamp" IS NOT NULL
), d AS (
  SELECT currency, day, COUNT(*) AS amounts FROM s
  WHERE currency IS NOT NULL AND amount IS NOT NULL GROUP BY currency, day
), m AS (
  SELECT d.currency, d.day, MAX(l.rate_date) AS rate_date
  FROM d JOIN latest l ON l.currency = d.currency AND l.rate_date <= d.day GROUP BY d.currency, d.day
)
SELECT d.currency, d.day, d.amounts, m.rate_date, CAST(d.day - m.rate_date AS INTEGER) AS days_back
FROM d LEFT JOIN m USING (currency, day)
"""


def expected_sql() -> dict[str, str]:
    """Job name to its DuckDB statement."""
    return {
        "account_total_in": ACCOUNT_TOTAL_IN,
        "account_total_out": ACCOUNT_TOTAL_OUT,
        "bank_total_in": BANK_TOTAL_IN,
        "bank_total_out": BANK_TOTAL_OUT,
        "bank_rollup_in": BANK_ROLLUP_IN,
        "bank_rollup_out": BANK_ROLLUP_OUT,
        "account_net_position": ACCOUNT_NET_POSITION,
        "bank_pair_flows": BANK_PAIR_FLOWS,
        "currency_pair_volume": CURRENCY_PAIR_VOLUME,
        "daily_bank_totals": DAILY_BANK_TOTALS,
        "hourly_transfer_volume": HOURLY_TRANSFER_VOLUME,
        "payment_format_mix": PAYMENT_FORMAT_MIX,
        "self_transfers": SELF_TRANSFERS,
        "repeated_transfer_groups": REPEATED_TRANSFER_GROUPS,
        "top_accounts_by_outflow": TOP_ACCOUNTS_BY_OUTFLOW,
        "new_accounts_by_day": NEW_ACCOUNTS_BY_DAY,
        "shared_account_strings": SHARED_ACCOUNT_STRINGS,
        "amount_mismatch_transfers": AMOUNT_MISMATCH_TRANSFERS,
        "laundering_rate_by_format": LAUNDERING_RATE_BY_FORMAT,
        "laundering_rate_by_hour": LAUNDERING_RATE_BY_HOUR,
        "reconcile_stored_totals": RECONCILE_STORED_TOTALS,
        "hourly_pair_counts": HOURLY_PAIR_COUNTS,
        "hourly_fact_rows": HOURLY_FACT_ROWS,
        "daily_pair_counts": DAILY_PAIR_COUNTS,
        "fact_quality_summary": FACT_QUALITY_SUMMARY,
        "latest_currency_rates": LATEST_CURRENCY_RATES,
        "account_totals_eur": ACCOUNT_TOTALS_EUR,
        "bank_totals_eur": BANK_TOTALS_EUR,
        "fan_out_accounts": FAN_OUT_ACCOUNTS,
        "fan_in_accounts": FAN_IN_ACCOUNTS,
        "gather_scatter_hubs": GATHER_SCATTER_HUBS,
        "scatter_gather_patterns": SCATTER_GATHER_PATTERNS,
        "transfer_cycles": TRANSFER_CYCLES,
        "payment_bursts": PAYMENT_BURSTS,
        "outlier_transfers": OUTLIER_TRANSFERS,
        "dedupe_redelivered_records": DEDUPE_REDELIVERED_RECORDS,
        "validation_report": VALIDATION_REPORT,
        "validate_batch": VALIDATE_BATCH,
        "load_fact_batches": LOAD_FACT_BATCHES,
        "hourly_bank_pair_counts": HOURLY_BANK_PAIR_COUNTS,
        "account_first_seen_lag": ACCOUNT_FIRST_SEEN_LAG,
        "backfill_facts": BACKFILL_FACTS,
        "archive_by_event_date": ARCHIVE_BY_EVENT_DATE,
        "json_lake_scan": JSON_LAKE_SCAN,
        "csv_scan": CSV_SCAN,
        "store_account_totals": STORE_ACCOUNT_TOTALS,
        "currency_rate_staleness": CURRENCY_RATE_STALENESS,
    }
