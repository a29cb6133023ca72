"""The queries whose answer is fixed, restated in plain SQL for DuckDB.

Each constant states, independently of the Spark code, what one query
returns, over views named after the tables (``statement_exports``,
``bank_accounts``, ``banks``). The tests run both and compare. All share
``STATEMENT_LINES``, a plain-SQL statement of the load: lines, header,
fields, acceptance, trimming, numbers and days.
"""

from __future__ import annotations

PAD = r"[\x00-\x20]"


def _trim(x: str) -> str:
    return f"regexp_replace(coalesce({x}, ''), '^{PAD}+|{PAD}+$', '', 'g')"


_NUMBER = (
    r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?"
    r"|0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[dDfF]?)"
)


def _number(t: str) -> str:
    sign = f"(CASE WHEN {t} LIKE '-%' THEN -1 ELSE 1 END)"
    frac = rf"regexp_extract({t}, '\.([0-9a-fA-F]*)', 1)"
    mantissa = f"TRY_CAST(('0x' || regexp_extract({t}, '[xX]([0-9a-fA-F]*)', 1) || {frac}) AS HUGEINT)::DOUBLE"
    exponent = f"CAST(regexp_extract({t}, '[pP]([+-]?[0-9]+)', 1) AS INTEGER) - 4 * length({frac})"
    return (
        f"(CASE WHEN NOT regexp_full_match({t}, '{_NUMBER}') THEN NULL "
        f"WHEN {t} LIKE '%NaN' THEN 'NaN'::DOUBLE "
        f"WHEN {t} LIKE '%Infinity' THEN {sign} * 'Infinity'::DOUBLE "
        f"WHEN regexp_matches({t}, '[xX]') THEN {sign} * {mantissa} * pow(2, {exponent}) "
        f"ELSE CAST(regexp_replace({t}, '[dDfF]$', '') AS DOUBLE) END)"
    )


def _day(d: str) -> str:
    year = f"(CASE WHEN length({d}) = 8 THEN 2000 + TRY_CAST(substr({d}, 7, 2) AS INTEGER) ELSE TRY_CAST(substr({d}, 7) AS INTEGER) END)"
    return (
        f"(CASE WHEN regexp_full_match({d}, '[0-9]{{2}}/[0-9]{{2}}/([0-9]{{2}}|[0-9]{{4}})') AND {year} >= 1 "
        f"THEN TRY_CAST(printf('%04d-%s-%s', {year}, substr({d}, 4, 2), substr({d}, 1, 2)) AS DATE) END)"
    )


STATEMENT_LINES = f"""
WITH files AS (
  SELECT export_id, account_id, file_name, period_from, period_to, delivered_at, channel, content,
         CASE WHEN coalesce(content, '') = '' THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(content, '(\\r\\n|\\r|\\n)$', ''), '\\r\\n|\\r|\\n') END AS lines
  FROM statement_exports
),
scan0 AS (
  SELECT export_id, account_id, file_name, period_from, period_to, delivered_at,
         unnest(lines) AS raw_line, CAST(generate_subscripts(lines, 1) AS INTEGER) AS line_no
  FROM files
),
scan AS (
  SELECT * EXCLUDE (raw_line),
         CASE WHEN line_no = 1 AND starts_with(raw_line, chr(65279)) THEN substr(raw_line, 2) ELSE raw_line END AS line
  FROM scan0
),
marked AS (SELECT *, regexp_full_match(line, '{PAD}*') AS blank FROM scan),
headed AS (
  SELECT *, min(CASE WHEN NOT blank THEN line_no END) OVER (PARTITION BY export_id) AS header_no FROM marked
),
data AS (SELECT * FROM headed WHERE NOT blank AND line_no <> header_no),
checked AS (
  SELECT *, regexp_matches(line, '^[^,]*,[^,]*,,*[^,]') AS accepted, string_split(line, ',') AS f FROM data
),
tx0 AS (
  SELECT export_id, account_id, file_name, period_from, period_to, delivered_at, line_no, line,
         {_trim('f[1]')} AS date, {_trim('f[3]')} AS transaction_type,
         {_trim('f[4]')} AS t3, {_trim('f[5]')} AS t4, {_trim('f[6]')} AS t5, {_trim('f[7]')} AS reference
  FROM checked WHERE accepted
),
tx AS (
  SELECT * EXCLUDE (t3, t4, t5),
         coalesce({_number('t3')}, 0.0) AS amount_received,
         coalesce({_number('t4')}, 0.0) AS amount_paid,
         {_number('t5')} AS balance,
         {_day('date')} AS day
  FROM tx0
)
"""

STATEMENT_SCAN_SQL = STATEMENT_LINES + "SELECT export_id, line_no, line FROM scan"

STATEMENT_SKIP_HEADER_SQL = STATEMENT_LINES + "SELECT export_id, line_no, line FROM data"

STATEMENT_SPLIT_FIELDS_SQL = STATEMENT_LINES + """
SELECT export_id, line_no, nullif(f[1], '') AS c0, nullif(f[2], '') AS c1, nullif(f[3], '') AS c2,
       nullif(f[4], '') AS c3, nullif(f[5], '') AS c4, nullif(f[6], '') AS c5, nullif(f[7], '') AS c6
FROM checked"""

STATEMENT_CHECK_ROWS_SQL = STATEMENT_LINES + "SELECT export_id, line_no, line FROM checked WHERE NOT accepted"

STATEMENT_TRIM_FIELDS_SQL = STATEMENT_LINES + "SELECT export_id, line_no, date, transaction_type FROM tx"

STATEMENT_COERCE_AMOUNTS_SQL = STATEMENT_LINES + "SELECT export_id, line_no, amount_received, amount_paid FROM tx"

STATEMENT_PROJECT_SQL = STATEMENT_LINES + """
SELECT export_id, line_no, date, transaction_type, amount_received, amount_paid FROM tx"""

TRANSACTIONS_TABLE_SQL = STATEMENT_LINES + """
SELECT export_id, line_no, account_id, date, transaction_type, amount_received, amount_paid FROM tx"""

_PER_FILE_COUNTS = """
, per_file AS (
  SELECT export_id, count(*) AS line_count, count(*) FILTER (WHERE blank) AS blank_lines,
         count(*) FILTER (WHERE NOT blank AND line_no <> header_no) AS data_lines,
         count(*) FILTER (WHERE NOT blank AND line_no <> header_no
                          AND regexp_matches(line, '^[^,]*,[^,]*,,*[^,]')) AS accepted_lines
  FROM headed GROUP BY export_id
), validation AS (
  SELECT e.export_id, e.account_id, e.file_name, e.delivered_at,
         CAST(coalesce(line_count, 0) AS INTEGER) AS line_count,
         CAST(coalesce(blank_lines, 0) AS INTEGER) AS blank_lines,
         CAST(coalesce(data_lines, 0) AS INTEGER) AS data_lines,
         CAST(coalesce(accepted_lines, 0) AS INTEGER) AS accepted_lines,
         CAST(coalesce(data_lines, 0) - coalesce(accepted_lines, 0) AS INTEGER) AS rejected_lines,
         starts_with(content, chr(65279)) AS has_bom,
         contains(content, chr(13) || chr(10)) AS has_crlf,
         (length(content) > 0 AND (ends_with(content, chr(10)) OR ends_with(content, chr(13)))) AS final_newline,
         CASE WHEN coalesce(data_lines, 0) = 0 THEN 'empty'
              WHEN data_lines > accepted_lines THEN 'rejected' ELSE 'ok' END AS status
  FROM statement_exports e LEFT JOIN per_file p ON e.export_id = p.export_id
)
"""

STATEMENT_FILE_VALIDATION_SQL = STATEMENT_LINES + _PER_FILE_COUNTS + """
SELECT export_id, line_count, blank_lines, data_lines, accepted_lines, rejected_lines, has_bom, has_crlf,
       final_newline, status
FROM validation"""

ACCOUNT_STATEMENT_SUMMARY_SQL = STATEMENT_LINES + _PER_FILE_COUNTS + """
SELECT account_id, count(*) AS exports, count(DISTINCT file_name) AS file_names,
       min(delivered_at) AS first_delivered_at, max(delivered_at) AS last_delivered_at,
       sum(data_lines) AS data_lines, sum(accepted_lines) AS accepted_lines, sum(rejected_lines) AS rejected_lines
FROM validation WHERE account_id IS NOT NULL GROUP BY account_id"""

STATEMENT_HEADER_VARIANTS_SQL = STATEMENT_LINES + f"""
, headers AS (
  SELECT h.export_id, {_trim('h.line')} AS header, e.account_id, e.delivered_at
  FROM headed h JOIN statement_exports e ON e.export_id = h.export_id
  WHERE h.line_no = h.header_no
)
SELECT header, CAST(1 + length(header) - length(replace(header, ',', '')) AS INTEGER) AS fields,
       count(*) AS files, count(DISTINCT account_id) AS accounts,
       min(delivered_at) AS first_delivered_at, max(delivered_at) AS last_delivered_at
FROM headers GROUP BY header"""

STATEMENT_HEADERLESS_FILES_SQL = STATEMENT_LINES + f"""
, h AS (
  SELECT export_id, line, string_split(line, ',') AS f FROM headed WHERE line_no = header_no
)
SELECT export_id, line AS lost_line FROM h
WHERE regexp_matches(line, '^[^,]*,[^,]*,,*[^,]')
  AND {_day(_trim('f[1]'))} IS NOT NULL
  AND ({_number(_trim('f[4]'))} IS NOT NULL OR {_number(_trim('f[5]'))} IS NOT NULL)"""

STATEMENT_REPEATED_HEADER_ROWS_SQL = STATEMENT_LINES + f"""
, h AS (SELECT export_id, {_trim('line')} AS header FROM headed WHERE line_no = header_no)
SELECT d.export_id, d.line_no, d.line FROM data d JOIN h ON d.export_id = h.export_id
WHERE {_trim('d.line')} = h.header"""

STATEMENT_AMOUNT_TOKEN_AUDIT_SQL = STATEMENT_LINES + f"""
, tokens AS (
  SELECT export_id, line_no, 3 AS position, {_trim('f[4]')} AS token FROM checked WHERE accepted
  UNION ALL
  SELECT export_id, line_no, 4 AS position, {_trim('f[5]')} AS token FROM checked WHERE accepted
), valued AS (SELECT *, {_number('token')} AS v FROM tokens WHERE token <> '')
SELECT export_id, line_no, CAST(position AS INTEGER) AS position, token,
       CASE WHEN v IS NULL THEN 'malformed' ELSE 'nonfinite' END AS outcome
FROM valued WHERE v IS NULL OR isnan(v) OR isinf(v)"""

STATEMENT_QUOTED_COMMA_SHIFT_SQL = STATEMENT_LINES + f"""
, fields AS (
  SELECT export_id, line_no, line, unnest(f[1:7]) AS field, generate_subscripts(f[1:7], 1) - 1 AS position
  FROM checked WHERE accepted
), flagged AS (
  SELECT *, {_trim('field')} AS t FROM fields
)
SELECT export_id, line_no, line, CAST(min(position) AS INTEGER) AS first_position FROM flagged
WHERE starts_with(t, '"') AND (length(t) - length(replace(t, '"', ''))) % 2 = 1
GROUP BY export_id, line_no, line"""

TRANSACTION_TYPE_TOTALS_SQL = STATEMENT_LINES + """
SELECT transaction_type, count(*) AS transactions, sum(amount_received) AS total_received,
       sum(amount_paid) AS total_paid
FROM tx GROUP BY transaction_type"""

ACCOUNT_MONTHLY_CASH_FLOW_SQL = STATEMENT_LINES + """
SELECT account_id, strftime(day, '%Y-%m') AS month, count(*) AS transactions,
       sum(amount_received) AS total_received, sum(amount_paid) AS total_paid,
       sum(amount_received) - sum(amount_paid) AS net
FROM tx GROUP BY account_id, strftime(day, '%Y-%m')"""

ACCOUNT_DAILY_TOTALS_SQL = STATEMENT_LINES + """
SELECT account_id, day, count(*) AS transactions, sum(amount_received) AS total_received,
       sum(amount_paid) AS total_paid
FROM tx GROUP BY account_id, day"""

ACCOUNT_RUNNING_BALANCE_SQL = STATEMENT_LINES + """
SELECT export_id, line_no, account_id, day, amount_received - amount_paid AS net,
       sum(amount_received - amount_paid) OVER (PARTITION BY account_id ORDER BY day, export_id, line_no
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_net
FROM tx WHERE account_id IS NOT NULL AND day IS NOT NULL"""

TOP_PAYMENTS_PER_ACCOUNT_SQL = STATEMENT_LINES + """
SELECT * FROM (
  SELECT account_id, CAST(row_number() OVER (PARTITION BY account_id
                                             ORDER BY amount_paid DESC, export_id, line_no) AS INTEGER) AS rank,
         export_id, line_no, date, transaction_type, amount_paid
  FROM tx WHERE account_id IS NOT NULL AND amount_paid > 0 AND NOT isnan(amount_paid) AND NOT isinf(amount_paid)
) WHERE rank <= 5"""

TOP_TRANSACTION_TYPES_SQL = STATEMENT_LINES + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY sum(amount_paid) DESC, transaction_type) AS INTEGER) AS rank,
         transaction_type, sum(amount_paid) AS total_paid, count(*) AS transactions
  FROM tx WHERE NOT isnan(amount_paid) AND NOT isinf(amount_paid) GROUP BY transaction_type
) WHERE rank <= 20"""

RECURRING_PAYMENTS_SQL = STATEMENT_LINES + """
SELECT account_id, transaction_type, amount_paid,
       CAST(count(DISTINCT strftime(day, '%Y-%m')) AS INTEGER) AS months,
       min(strftime(day, '%Y-%m')) AS first_month, max(strftime(day, '%Y-%m')) AS last_month
FROM tx
WHERE account_id IS NOT NULL AND day IS NOT NULL AND amount_paid > 0 AND NOT isinf(amount_paid) AND NOT isnan(amount_paid)
GROUP BY account_id, transaction_type, amount_paid
HAVING count(DISTINCT strftime(day, '%Y-%m')) >= 3"""

ACCOUNT_TRANSACTIONS_DEDUPLICATED_SQL = STATEMENT_LINES + """
, per_file AS (
  SELECT account_id, date, transaction_type, amount_received, amount_paid, reference, export_id, count(*) AS n
  FROM tx WHERE account_id IS NOT NULL
  GROUP BY account_id, date, transaction_type, amount_received, amount_paid, reference, export_id
)
SELECT account_id, date, transaction_type, amount_received, amount_paid, reference,
       CAST(max(n) AS INTEGER) AS copies
FROM per_file GROUP BY account_id, date, transaction_type, amount_received, amount_paid, reference"""

ACCOUNT_MONTHLY_CHANGE_SQL = STATEMENT_LINES + """
, monthly AS (
  SELECT account_id, strftime(day, '%Y-%m') AS month, sum(amount_received) AS total_received,
         sum(amount_paid) AS total_paid
  FROM tx WHERE account_id IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2
)
SELECT account_id, month, total_received, total_paid,
       lag(month) OVER w AS previous_month,
       total_paid - lag(total_paid) OVER w AS paid_change,
       total_received - lag(total_received) OVER w AS received_change
FROM monthly WINDOW w AS (PARTITION BY account_id ORDER BY month)"""

ACCOUNT_WEEKLY_MOVING_TOTALS_SQL = STATEMENT_LINES + """
, daily AS (
  SELECT account_id, day, sum(amount_received) AS day_received, sum(amount_paid) AS day_paid
  FROM tx WHERE account_id IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2
)
SELECT a.account_id, a.day, a.day_received, a.day_paid,
       sum(b.day_received) AS week_received, sum(b.day_paid) AS week_paid
FROM daily a JOIN daily b ON a.account_id = b.account_id AND b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day
GROUP BY a.account_id, a.day, a.day_received, a.day_paid"""

TRANSACTION_TYPE_FIRST_LAST_USE_SQL = STATEMENT_LINES + """
SELECT account_id, transaction_type, min(day) AS first_day, max(day) AS last_day,
       count(DISTINCT day) AS days, count(*) AS row_count
FROM tx WHERE account_id IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2"""

TRANSACTIONS_OUTSIDE_PERIOD_SQL = STATEMENT_LINES + """
SELECT export_id, line_no, date, day, period_from, period_to FROM tx
WHERE day IS NOT NULL AND period_from IS NOT NULL AND period_to IS NOT NULL
  AND (day < period_from OR day > period_to)"""

DUPLICATE_TRANSACTION_LINES_SQL = STATEMENT_LINES + """
SELECT export_id, line, CAST(count(*) AS INTEGER) AS copies, min(line_no) AS first_line_no
FROM tx GROUP BY export_id, line HAVING count(*) >= 2"""

BANK_TOTALS_SQL = STATEMENT_LINES + """
, acc AS (SELECT bank_code, count(*) AS accounts FROM bank_accounts GROUP BY 1),
exp AS (SELECT a.bank_code, count(*) AS exports FROM statement_exports e
        JOIN bank_accounts a ON e.account_id = a.account_id GROUP BY 1),
mon AS (SELECT a.bank_code, count(*) AS transactions, sum(amount_received) AS total_received,
               sum(amount_paid) AS total_paid
        FROM tx JOIN bank_accounts a ON tx.account_id = a.account_id GROUP BY 1)
SELECT b.bank_code, b.bank_name, coalesce(accounts, 0) AS accounts, coalesce(exports, 0) AS exports,
       coalesce(transactions, 0) AS transactions, coalesce(total_received, 0.0) AS total_received,
       coalesce(total_paid, 0.0) AS total_paid
FROM banks b LEFT JOIN acc USING (bank_code) LEFT JOIN exp USING (bank_code) LEFT JOIN mon USING (bank_code)"""

BANK_MONTHLY_ROLLUP_SQL = STATEMENT_LINES + """
, rows AS (
  SELECT a.bank_code, strftime(tx.day, '%Y-%m') AS month, amount_received, amount_paid
  FROM tx LEFT JOIN bank_accounts a ON tx.account_id = a.account_id
), rolled AS (
  SELECT CASE GROUPING(bank_code, month) WHEN 0 THEN 'bank_month' WHEN 1 THEN 'bank' ELSE 'all' END AS level,
         bank_code, month, count(*) AS transactions, sum(amount_received) AS total_received,
         sum(amount_paid) AS total_paid
  FROM rows GROUP BY ROLLUP (bank_code, month)
)
SELECT level, r.bank_code, b.bank_name, month, transactions, total_received, total_paid
FROM rolled r LEFT JOIN banks b ON r.bank_code = b.bank_code"""

CASH_FLOW_CUBE_BY_HOLDER_CURRENCY_SQL = STATEMENT_LINES + f"""
, rows AS (
  SELECT a.holder_kind,
         nullif(translate({_trim('a.currency')}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '')
           AS currency,
         CAST(year(tx.day) AS INTEGER) AS year, amount_received, amount_paid
  FROM tx JOIN bank_accounts a ON tx.account_id = a.account_id
)
SELECT CAST(GROUPING(holder_kind) AS VARCHAR) || CAST(GROUPING(currency) AS VARCHAR) || CAST(GROUPING(year) AS VARCHAR)
         AS grouping,
       holder_kind, currency, year, count(*) AS transactions, sum(amount_received) AS total_received,
       sum(amount_paid) AS total_paid
FROM rows GROUP BY CUBE (holder_kind, currency, year)"""

STATEMENT_INGEST_WITH_ACCOUNTS_SQL = STATEMENT_LINES + """
SELECT export_id, line_no, tx.account_id, date, transaction_type, amount_received, amount_paid,
       a.bank_code, b.bank_name, a.currency, a.account_no
FROM tx LEFT JOIN bank_accounts a ON tx.account_id = a.account_id LEFT JOIN banks b ON a.bank_code = b.bank_code"""

ACCOUNT_NUMBER_COLLISIONS_SQL = """
WITH n AS (
  SELECT account_id, bank_code, branch_no, account_no,
         regexp_replace(regexp_replace(account_no, '[^0-9]', '', 'g'), '^0+', '') AS normalized_no
  FROM bank_accounts
), g AS (SELECT *, count(*) OVER (PARTITION BY bank_code, branch_no, normalized_no) AS group_size FROM n)
SELECT account_id, bank_code, branch_no, account_no, normalized_no, group_size FROM g WHERE group_size >= 2"""

ACCOUNTS_WITHOUT_EXPORTS_SQL = """
SELECT account_id, bank_code, opened_on, closed_on FROM bank_accounts a
WHERE NOT EXISTS (SELECT 1 FROM statement_exports e WHERE e.account_id = a.account_id)"""

ORPHAN_EXPORTS_SQL = """
SELECT export_id, account_id, file_name,
       CASE WHEN account_id IS NULL THEN 'no_account' ELSE 'unknown_account' END AS reason
FROM statement_exports e
WHERE account_id IS NULL OR NOT EXISTS (SELECT 1 FROM bank_accounts a WHERE a.account_id = e.account_id)"""

EXPORTS_OUTSIDE_ACCOUNT_LIFE_SQL = """
SELECT export_id, e.account_id, period_from, period_to, opened_on, closed_on
FROM statement_exports e JOIN bank_accounts a ON e.account_id = a.account_id
WHERE period_from IS NOT NULL AND period_to IS NOT NULL
  AND (period_from < opened_on OR (closed_on IS NOT NULL AND period_to > closed_on))"""

TRANSACTIONS_OUTSIDE_ACCOUNT_LIFE_SQL = STATEMENT_LINES + """
SELECT export_id, line_no, tx.account_id, day, opened_on, closed_on
FROM tx JOIN bank_accounts a ON tx.account_id = a.account_id
WHERE day IS NOT NULL AND (day < opened_on OR (closed_on IS NOT NULL AND day > closed_on))"""

MISSING_STATEMENT_MONTHS_SQL = """
WITH spans AS (
  SELECT account_id,
         date_trunc('month', greatest(opened_on, DATE '2019-01-01')) AS s,
         date_trunc('month', least(coalesce(closed_on, DATE '2026-12-31'), DATE '2026-12-31')) AS e
  FROM bank_accounts
), months AS (
  SELECT account_id, unnest(generate_series(s, e, INTERVAL 1 MONTH)) AS m FROM spans WHERE s <= e
)
SELECT account_id, strftime(m, '%Y-%m') AS month FROM months
WHERE NOT EXISTS (
  SELECT 1 FROM statement_exports x
  WHERE x.account_id = months.account_id AND x.period_from IS NOT NULL AND x.period_to IS NOT NULL
    AND x.period_from <= last_day(m) AND x.period_to >= m
)"""

OVERDUE_STATEMENT_ALERTS_SQL = MISSING_STATEMENT_MONTHS_SQL.split(")\nSELECT")[0] + """
), covers AS (
  SELECT months.account_id, m, CAST(last_day(m) + 30 AS TIMESTAMP) AT TIME ZONE 'UTC' AS due_at,
         min(delivered_at) AS covered_at
  FROM months LEFT JOIN statement_exports x
    ON x.account_id = months.account_id AND x.period_from <= last_day(m) AND x.period_to >= m
  GROUP BY months.account_id, m
)
SELECT account_id, strftime(m, '%Y-%m') AS month, due_at, covered_at AS withdrawn_at FROM covers
WHERE due_at <= (SELECT max(delivered_at) FROM statement_exports) AND (covered_at IS NULL OR covered_at >= due_at)"""

LATE_DELIVERIES_SQL = """
SELECT export_id, account_id, period_to, delivered_at,
       CAST(date_diff('day', period_to, CAST(delivered_at AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS days_late
FROM statement_exports
WHERE period_to IS NOT NULL
  AND date_diff('day', period_to, CAST(delivered_at AT TIME ZONE 'UTC' AS DATE)) >= 30"""

DELIVERY_CHANNEL_MONTHLY_SQL = f"""
SELECT channel, strftime(CAST(delivered_at AT TIME ZONE 'UTC' AS DATE), '%Y-%m') AS month, count(*) AS files,
       count(*) FILTER (WHERE regexp_full_match(
           CASE WHEN starts_with(content, chr(65279)) THEN substr(content, 2) ELSE content END, '{PAD}*'))
         AS empty_files,
       sum(length(content)) AS total_chars, count(DISTINCT account_id) AS accounts,
       count(*) FILTER (WHERE account_id IS NULL) AS unknown_account_files
FROM statement_exports GROUP BY 1, 2"""

DUPLICATE_FILE_CONTENTS_SQL = f"""
WITH e AS (SELECT * FROM statement_exports WHERE NOT regexp_full_match(content, '{PAD}*')),
g AS (
  SELECT content, count(*) AS copies, arg_min(export_id, (delivered_at, export_id)) AS original_export_id,
         (count(DISTINCT account_id) = 1 AND count(account_id) = count(*)) AS same_account
  FROM e GROUP BY content HAVING count(*) >= 2
)
SELECT e.export_id, original_export_id, copies, same_account FROM e JOIN g ON e.content = g.content"""

REDELIVERED_STATEMENTS_SQL = """
SELECT account_id, file_name, period_from, period_to, count(*) AS deliveries,
       count(DISTINCT content) AS distinct_contents,
       arg_min(export_id, (delivered_at, export_id)) AS first_export_id,
       arg_max(export_id, (delivered_at, export_id)) AS latest_export_id,
       min(delivered_at) AS first_delivered_at, max(delivered_at) AS latest_delivered_at
FROM statement_exports GROUP BY account_id, file_name, period_from, period_to HAVING count(*) >= 2"""

STATEMENT_PERIOD_OVERLAPS_SQL = """
WITH e AS (
  SELECT * FROM statement_exports
  WHERE account_id IS NOT NULL AND period_from IS NOT NULL AND period_to IS NOT NULL
)
SELECT a.export_id, a.account_id, count(*) AS overlapping
FROM e a JOIN e b ON a.account_id = b.account_id AND a.export_id <> b.export_id
  AND a.period_from <= b.period_to AND b.period_from <= a.period_to
  AND a.period_from <= a.period_to AND b.period_from <= b.period_to
  AND NOT (a.file_name = b.file_name AND a.period_from = b.period_from AND a.period_to = b.period_to)
GROUP BY a.export_id, a.account_id"""

STATEMENT_BALANCE_RECONCILIATION_SQL = STATEMENT_LINES + """
, b AS (
  SELECT export_id, line_no, balance, amount_received - amount_paid AS net,
         lag(line_no) OVER (PARTITION BY export_id ORDER BY line_no) AS previous_line_no,
         lag(balance) OVER (PARTITION BY export_id ORDER BY line_no) AS previous_balance
  FROM tx WHERE balance IS NOT NULL
), seg AS (
  SELECT b.export_id, b.line_no, b.balance AS reported_balance, b.previous_line_no,
         b.previous_balance + (SELECT sum(t.amount_received - t.amount_paid) FROM tx t
                               WHERE t.export_id = b.export_id AND t.line_no > b.previous_line_no
                                 AND t.line_no <= b.line_no) AS expected_balance
  FROM b WHERE previous_line_no IS NOT NULL
)
SELECT export_id, line_no, reported_balance, expected_balance, CAST(previous_line_no AS INTEGER) AS previous_line_no
FROM seg
WHERE isnan(reported_balance) OR isinf(reported_balance) OR isnan(expected_balance) OR isinf(expected_balance)
   OR abs(reported_balance - expected_balance) > 0.005"""

STATEMENT_OPENING_CLOSING_BALANCES_SQL = STATEMENT_LINES + """
SELECT export_id,
       arg_min(balance, line_no) FILTER (WHERE balance IS NOT NULL) AS first_balance,
       arg_max(balance, line_no) FILTER (WHERE balance IS NOT NULL) AS last_balance,
       CAST(count(balance) AS INTEGER) AS balance_lines,
       sum(amount_received - amount_paid) AS net
FROM tx GROUP BY export_id"""

ACCOUNT_DAILY_CLOSING_BALANCE_SQL = STATEMENT_LINES + """
SELECT account_id, day,
       arg_max(balance, (delivered_at, export_id, line_no)) AS closing_balance,
       arg_max(export_id, (delivered_at, export_id, line_no)) AS export_id,
       arg_max(line_no, (delivered_at, export_id, line_no)) AS line_no,
       CAST(count(*) AS INTEGER) AS reports
FROM tx WHERE account_id IS NOT NULL AND balance IS NOT NULL AND day IS NOT NULL
GROUP BY account_id, day"""

OVERDRAWN_ACCOUNT_DAYS_SQL = STATEMENT_LINES + """
, daily AS (
  SELECT account_id, day, arg_max(balance, (delivered_at, export_id, line_no)) AS closing_balance
  FROM tx WHERE account_id IS NOT NULL AND balance IS NOT NULL AND day IS NOT NULL
  GROUP BY account_id, day
), flagged AS (
  SELECT *, coalesce(closing_balance < 0 AND NOT isnan(closing_balance), false) AS neg FROM daily
), runs AS (
  SELECT *, sum(CASE WHEN neg THEN 0 ELSE 1 END) OVER (PARTITION BY account_id ORDER BY day
                                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM flagged
)
SELECT account_id, day, closing_balance,
       CAST(sum(CASE WHEN neg THEN 1 ELSE 0 END) OVER (PARTITION BY account_id, run ORDER BY day
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS run_days
FROM runs QUALIFY neg"""

CROSS_ACCOUNT_TRANSFERS_SQL = ACCOUNT_TRANSACTIONS_DEDUPLICATED_SQL.replace(
    "SELECT account_id, date, transaction_type, amount_received, amount_paid, reference,\n       CAST(max(n)",
    ", dedup AS (SELECT account_id, date, transaction_type, amount_received, amount_paid, reference,\n       CAST(max(n)",
    1,
) + f"""
), d AS (SELECT *, {_day('date')} AS day FROM dedup)
SELECT DISTINCT a.account_id AS from_account, b.account_id AS to_account, a.day, a.amount_paid AS amount, a.reference
FROM d a JOIN d b ON a.day = b.day AND a.reference = b.reference AND a.amount_paid = b.amount_received
WHERE a.day IS NOT NULL AND a.reference <> '' AND a.amount_paid > 0 AND NOT isinf(a.amount_paid)
  AND NOT isnan(a.amount_paid) AND a.account_id <> b.account_id"""

TRANSACTIONS_BY_MONTH_SQL = STATEMENT_LINES + """
SELECT export_id, line_no, account_id, strftime(day, '%Y-%m') AS month, date, transaction_type,
       amount_received, amount_paid
FROM tx"""

WHOLE_FILE_TRANSACTIONS_SQL = STATEMENT_LINES + """
SELECT export_id, line_no, date, transaction_type, amount_received, amount_paid FROM tx
WHERE export_id NOT IN (SELECT export_id FROM checked WHERE NOT accepted)"""

REJECTED_LINES_WITH_DELIVERY_SQL = STATEMENT_LINES + """
SELECT export_id, line_no, line, delivered_at FROM checked WHERE NOT accepted"""

ARRIVED_TRANSFERS_SQL = STATEMENT_LINES + """
, paid AS (
  SELECT account_id, day, amount_paid AS amount, reference, min(delivered_at) AS known_at FROM tx
  WHERE amount_paid > 0 AND NOT isinf(amount_paid) AND NOT isnan(amount_paid) GROUP BY ALL
), received AS (
  SELECT account_id, day, amount_received AS amount, reference, min(delivered_at) AS known_at FROM tx GROUP BY ALL
)
SELECT p.account_id AS from_account, r.account_id AS to_account, day, amount, reference,
       greatest(p.known_at, r.known_at) AS matched_at
FROM paid p JOIN received r USING (day, amount, reference)
WHERE reference <> '' AND p.account_id <> r.account_id"""

FIRST_SEEN_TRANSACTIONS_SQL = STATEMENT_LINES + """
SELECT account_id, date, transaction_type, amount_received, amount_paid, reference,
       arg_min(export_id, (delivered_at, export_id, line_no)) AS first_export_id,
       arg_min(line_no, (delivered_at, export_id, line_no)) AS first_line_no,
       min(delivered_at) AS first_delivered_at
FROM tx WHERE account_id IS NOT NULL
GROUP BY account_id, date, transaction_type, amount_received, amount_paid, reference"""

LATEST_DELIVERY_TRANSACTIONS_SQL = STATEMENT_LINES + """
, chosen AS (
  SELECT arg_max(export_id, (delivered_at, export_id)) AS export_id
  FROM statement_exports GROUP BY account_id, file_name, period_from, period_to
)
SELECT export_id, line_no, account_id, date, transaction_type, amount_received, amount_paid
FROM tx WHERE export_id IN (SELECT export_id FROM chosen)"""

STATEMENT_DATE_ORDER_BREAKS_SQL = STATEMENT_LINES + """
, ordered AS (
  SELECT export_id, account_id, line_no,
         day < lag(day) OVER (PARTITION BY export_id ORDER BY line_no) AS broken
  FROM tx WHERE day IS NOT NULL
)
SELECT export_id, account_id, count(*) AS breaks, min(line_no) AS first_break_line_no
FROM ordered WHERE broken GROUP BY export_id, account_id"""

_SIGNATURE = "date, transaction_type, amount_received, amount_paid, reference"
_STATEMENT = "account_id, file_name, period_from, period_to"

_DEDUPLICATED = STATEMENT_LINES + f"""
, per_file AS (
  SELECT account_id, {_SIGNATURE}, export_id, count(*) AS n FROM tx WHERE account_id IS NOT NULL GROUP BY ALL
), dedup0 AS (
  SELECT account_id, {_SIGNATURE}, max(n) AS copies FROM per_file GROUP BY ALL
), dedup AS (SELECT *, {_day('date')} AS day FROM dedup0)
, closing AS (
  SELECT account_id, day, arg_max(balance, (delivered_at, export_id, line_no)) AS balance,
         arg_max(export_id, (delivered_at, export_id, line_no)) AS export_id
  FROM tx WHERE account_id IS NOT NULL AND balance IS NOT NULL AND day IS NOT NULL GROUP BY account_id, day
)"""

NEAR_DUPLICATE_STATEMENTS_SQL = STATEMENT_LINES + f"""
, s AS (SELECT DISTINCT export_id, {_SIGNATURE} FROM tx),
sizes AS (SELECT export_id, count(*) AS size FROM s GROUP BY export_id),
common AS (
  SELECT a.export_id, b.export_id AS other_export_id, count(*) AS shared
  FROM s a JOIN s b USING ({_SIGNATURE}) WHERE a.export_id < b.export_id GROUP BY 1, 2
), pairs AS (
  SELECT common.*, shared / (x.size + y.size - shared) AS similarity
  FROM common JOIN sizes x ON x.export_id = common.export_id JOIN sizes y ON y.export_id = other_export_id
)
SELECT p.export_id, other_export_id, CAST(shared AS INTEGER) AS shared, similarity,
       a.account_id IS NOT DISTINCT FROM b.account_id AND a.file_name = b.file_name
       AND a.period_from IS NOT DISTINCT FROM b.period_from AND a.period_to IS NOT DISTINCT FROM b.period_to AS same_statement
FROM pairs p JOIN statement_exports a ON a.export_id = p.export_id JOIN statement_exports b ON b.export_id = other_export_id
WHERE similarity >= 0.8"""

STATEMENT_REDELIVERY_CHANGES_SQL = STATEMENT_LINES + f"""
, links AS (
  SELECT export_id, account_id,
         lag(export_id) OVER (PARTITION BY {_STATEMENT} ORDER BY delivered_at, export_id) AS previous_export_id
  FROM statement_exports
), n AS (SELECT export_id, {_SIGNATURE}, count(*) AS copies FROM tx GROUP BY ALL),
later AS (SELECT l.*, {_SIGNATURE}, copies FROM links l JOIN n USING (export_id) WHERE previous_export_id IS NOT NULL),
earlier AS (SELECT l.*, {_SIGNATURE}, copies FROM links l JOIN n ON n.export_id = previous_export_id)
SELECT export_id, {_SIGNATURE}, previous_export_id, account_id,
       CAST(sum(before) AS INTEGER) AS previous_copies, CAST(sum(now) AS INTEGER) AS copies
FROM (SELECT *, 0 AS before, copies AS now FROM later UNION ALL SELECT *, copies AS before, 0 AS now FROM earlier)
GROUP BY export_id, {_SIGNATURE}, previous_export_id, account_id HAVING sum(before) <> sum(now)"""

ACCOUNT_BALANCE_GAPS_SQL = _DEDUPLICATED + """
, chained AS (
  SELECT *, lag(day) OVER w AS previous_day, lag(balance) OVER w AS previous_balance, lag(export_id) OVER w AS previous_export_id
  FROM closing WINDOW w AS (PARTITION BY account_id ORDER BY day)
), compared AS (
  SELECT c.account_id, c.day, balance AS closing_balance,
         previous_balance + (SELECT sum(copies * (amount_received - amount_paid)) FROM dedup d
                             WHERE d.account_id = c.account_id AND d.day > previous_day AND d.day <= c.day) AS expected_balance,
         previous_day, export_id, previous_export_id
  FROM chained c WHERE previous_day IS NOT NULL
)
SELECT * FROM compared
WHERE NOT isfinite(closing_balance) OR NOT isfinite(expected_balance) OR abs(closing_balance - expected_balance) > 0.005"""

ACCOUNT_MONTH_END_BALANCES_SQL = _DEDUPLICATED + """
, months AS (SELECT CAST(unnest(generate_series(DATE '2019-01-01', DATE '2026-12-01', INTERVAL 1 MONTH)) AS DATE) AS first_day)
SELECT c.account_id, strftime(first_day, '%Y-%m') AS month, arg_max(balance, day) AS balance, max(day) AS balance_day
FROM closing c JOIN months ON day <= last_day(first_day) LEFT JOIN bank_accounts a ON a.account_id = c.account_id
WHERE closed_on IS NULL OR last_day(first_day) <= closed_on
GROUP BY c.account_id, first_day"""

ACCOUNT_STATEMENTS_CONSOLIDATED_SQL = _DEDUPLICATED + f"""
SELECT account_id, strftime(day, '%Y-%m') AS month, {_SIGNATURE} FROM dedup, range(copies)"""

ORPHAN_EXPORT_ACCOUNTS_SQL = """
WITH numbered AS (
  SELECT e.export_id, a.account_id, unnest(list_distinct(regexp_extract_all(file_name, '[0-9]{9,}'))) AS number
  FROM statement_exports e LEFT JOIN bank_accounts a USING (account_id)
), found AS (
  SELECT o.export_id, p.account_id, count(DISTINCT p.export_id) AS evidence
  FROM numbered o JOIN numbered p USING (number) WHERE o.account_id IS NULL AND p.account_id IS NOT NULL GROUP BY 1, 2
)
SELECT e.export_id, f.account_id AS candidate_account_id, coalesce(evidence, 0) AS evidence
FROM statement_exports e LEFT JOIN bank_accounts a USING (account_id) LEFT JOIN found f ON f.export_id = e.export_id
WHERE a.account_id IS NULL"""

CHECKED_FILES_SQL = STATEMENT_LINES + """
, counts AS (SELECT export_id, count(*) AS n, count(*) FILTER (NOT accepted) AS bad FROM checked GROUP BY export_id),
files_checked AS (
  SELECT export_id, account_id, CASE WHEN n IS NULL THEN 'empty' WHEN bad > 0 THEN 'rejected' ELSE 'ok' END AS status
  FROM statement_exports LEFT JOIN counts USING (export_id)
)
SELECT export_id, line_no, tx.account_id, date, transaction_type, amount_received, amount_paid, status
FROM tx JOIN files_checked USING (export_id) WHERE status = 'ok'
UNION ALL
SELECT export_id, NULL, account_id, NULL, NULL, NULL, NULL, status FROM files_checked WHERE status <> 'ok'"""

TRANSACTION_HISTORY_SQL = STATEMENT_LINES + f"""
, latest AS (
  SELECT *, lead(delivered_at) OVER (PARTITION BY {_STATEMENT} ORDER BY delivered_at, export_id) AS following
  FROM statement_exports
), d AS (
  SELECT export_id, account_id AS account, delivered_at AS since, row_number() OVER w AS seq, first_value(export_id) OVER w AS statement
  FROM latest WHERE following IS NULL OR following <> delivered_at
  WINDOW w AS (PARTITION BY {_STATEMENT} ORDER BY delivered_at, export_id)
), n AS (
  SELECT statement, seq, export_id, account, since, {_SIGNATURE}, CAST(count(*) AS INTEGER) AS copies
  FROM tx JOIN d USING (export_id) GROUP BY ALL
), starts AS (
  SELECT * FROM (
    SELECT *, lag(seq) OVER (PARTITION BY statement, {_SIGNATURE}, copies ORDER BY seq) AS before FROM n
  ) WHERE before IS DISTINCT FROM seq - 1
), ends AS (
  SELECT s.statement, s.seq, {_SIGNATURE}, min(d.since) AS valid_to
  FROM starts s JOIN d ON d.statement = s.statement AND d.seq > s.seq
  WHERE (d.statement, d.seq, {_SIGNATURE}, copies) NOT IN (SELECT (statement, seq, {_SIGNATURE}, copies) FROM n)
  GROUP BY ALL
)
SELECT export_id, {_SIGNATURE}, account AS account_id, copies, since AS valid_from, valid_to
FROM starts LEFT JOIN ends USING (statement, seq, {_SIGNATURE})"""

ACCOUNT_MONTHLY_REPORT_SQL = f"""
WITH d AS (SELECT *, {_day('date')} AS booked FROM ({ACCOUNT_TRANSACTIONS_DEDUPLICATED_SQL})),
t AS ({CROSS_ACCOUNT_TRANSFERS_SQL}),
s AS (
  SELECT account_id, strftime(booked, '%Y-%m') AS month, copies, copies * amount_received AS received, copies * amount_paid AS paid,
         (account_id, booked, amount_paid, reference) IN (SELECT (from_account, day, amount, reference) FROM t) AS sent,
         (account_id, booked, amount_received, reference) IN (SELECT (to_account, day, amount, reference) FROM t) AS got
  FROM d WHERE booked IS NOT NULL
), totals AS (
  SELECT account_id, month, sum(copies) AS transactions, sum(received) FILTER (NOT got) AS income,
         sum(paid) FILTER (NOT sent) AS spending, sum(received) FILTER (got) AS transferred_in,
         sum(paid) FILTER (sent) AS transferred_out
  FROM s GROUP BY ALL
)
SELECT account_id, month, CAST(coalesce(transactions, 0) AS BIGINT), coalesce(income, 0.0), coalesce(spending, 0.0),
       coalesce(transferred_in, 0.0), coalesce(transferred_out, 0.0), balance, coalesce(missing, false)
FROM totals FULL JOIN ({ACCOUNT_MONTH_END_BALANCES_SQL}) b USING (account_id, month)
FULL JOIN (SELECT *, true AS missing FROM ({MISSING_STATEMENT_MONTHS_SQL})) m USING (account_id, month)"""
