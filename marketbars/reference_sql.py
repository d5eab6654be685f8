"""DuckDB SQL stating what the jobs in ``marketbars.jobs`` return.

Each constant is a standalone query over views named after the tables
(``snapshot_rows``, ``tickers``, ``run_requests``, ``payloads``), with the
same default parameters as the matching job.  The tests run both and
compare the results; approximate jobs (HyperLogLog, percentiles) have no
entry because their exact answer is not theirs to give.
"""

from __future__ import annotations

from marketbars.functions.text import DECIMAL_PATTERN, ISO_DATE_PATTERN, WHOLE_PATTERN, WS_CLASS


def _ws(x: str) -> str:
    return f"regexp_replace({x}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


def _num(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({_ws(x)}, '{DECIMAL_PATTERN}') THEN TRY_CAST({_ws(x)} AS DOUBLE) END)"


def _whole(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({_ws(x)}, '{WHOLE_PATTERN}') THEN TRY_CAST({_ws(x)} AS BIGINT) END)"


def _iso(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{ISO_DATE_PATTERN}') THEN TRY_CAST({x} AS DATE) END)"


def _norm(x: str) -> str:
    return f"NULLIF(upper({_ws(x)}), '')"


def _fmt(x: str) -> str:
    return f"coalesce(printf('%.2f', {x}), 'n/a')"


def _utc_date(ts: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(epoch_us({ts}) / 86400000000) AS INTEGER))"


def _line(sym: str, d: str, c: str, v: str) -> str:
    return (
        f"{sym} || ' on ' || strftime({d}, '%Y-%m-%d') || ' closed at ' || {_fmt(c)}"
        f" || ' USD; change from the previous month ' || {_fmt(v)} || ' %'"
    )


TEXT_COLS = "date_from, open, high, low, close, volume, monthly_variation, process_date, symbol"

_TYPED = f"""typed AS (
  SELECT symbol, {_iso('date_from')} AS date_from, {_num('open')} AS open, {_num('high')} AS high,
         {_num('low')} AS low, {_num('close')} AS close, {_whole('volume')} AS volume,
         {_num('monthly_variation')} AS monthly_variation, {_iso('process_date')} AS process_date
  FROM snapshot_rows
  WHERE symbol IS NOT NULL AND {_iso('date_from')} IS NOT NULL AND {_iso('process_date')} IS NOT NULL
)"""

_LATEST_STORED = f"(SELECT max({_iso('process_date')}) FROM snapshot_rows)"

_LPS = """lps AS (
  SELECT process_date, symbol, date_from AS last_date_from, close AS last_close,
         monthly_variation AS last_monthly_variation
  FROM (SELECT *, rank() OVER (PARTITION BY process_date, symbol ORDER BY date_from DESC) AS r
        FROM (SELECT DISTINCT process_date, symbol, date_from, close, monthly_variation FROM typed) d) x
  WHERE r = 1
)"""

SNAPSHOT_TYPED_SCAN_SQL = f"WITH {_TYPED} SELECT * FROM typed"

SNAPSHOT_FOR_DATE_SQL = f"WITH {_TYPED} SELECT * FROM typed WHERE process_date = {_LATEST_STORED}"

DUPLICATE_AUDIT_SQL = f"""
SELECT t AS total_rows, d AS distinct_rows, t > d AS has_duplicates
FROM (SELECT count(*) AS t FROM snapshot_rows) a,
     (SELECT count(*) AS d FROM (SELECT DISTINCT {TEXT_COLS} FROM snapshot_rows) x) b
"""

DUPLICATE_AUDIT_PER_DATE_SQL = f"""
WITH t AS (SELECT process_date, count(*) AS total_rows, count(DISTINCT symbol) AS symbols
           FROM snapshot_rows GROUP BY process_date),
     d AS (SELECT process_date, count(*) AS distinct_rows
           FROM (SELECT DISTINCT {TEXT_COLS} FROM snapshot_rows) x GROUP BY process_date)
SELECT t.process_date, t.total_rows, d.distinct_rows, t.total_rows > d.distinct_rows AS has_duplicates, t.symbols
FROM t JOIN d ON t.process_date IS NOT DISTINCT FROM d.process_date
"""

FORMAT_TWO_DECIMALS_SQL = f"""
SELECT value, printf('%.2f', value) AS text
FROM (SELECT DISTINCT {_num('monthly_variation')} AS value FROM snapshot_rows) v
WHERE value IS NOT NULL
"""

_REPORT = f"""report AS (
  SELECT r.symbol, r.d AS last_date_from, r.c AS last_close, r.v AS last_monthly_variation
  FROM (SELECT symbol, {_iso('date_from')} AS d, {_num('close')} AS c, {_num('monthly_variation')} AS v
        FROM snapshot_rows WHERE symbol IS NOT NULL AND {_iso('date_from')} IS NOT NULL) r
  JOIN (SELECT symbol, max({_iso('date_from')}) AS m FROM snapshot_rows
        WHERE symbol IS NOT NULL GROUP BY symbol) m
    ON r.symbol = m.symbol AND r.d = m.m
)"""

LATEST_VALUES_REPORT_SQL = f"WITH {_REPORT} SELECT * FROM report"

LATEST_VALUES_DIGEST_SQL = f"""
WITH {_REPORT}
SELECT symbol, {_line('symbol', 'last_date_from', 'last_close', 'last_monthly_variation')} AS line FROM report
"""

LATEST_PER_SNAPSHOT_SQL = f"WITH {_TYPED}, {_LPS} SELECT * FROM lps"

DIGEST_BODY_SQL = f"""
WITH {_TYPED}, {_LPS},
lines AS (SELECT DISTINCT process_date, symbol,
          {_line('symbol', 'last_date_from', 'last_close', 'last_monthly_variation')} AS line FROM lps)
SELECT process_date, 'Market update: latest values of selected stocks' AS subject,
       string_agg(line, chr(10) ORDER BY symbol, line) AS body, count(*) AS n_lines
FROM lines GROUP BY process_date
"""

_WANTED = f"""wanted AS (
  SELECT DISTINCT list_id, {_norm('symbol')} AS symbol FROM tickers
  WHERE active AND {_norm('symbol')} IS NOT NULL
)"""

DIGEST_PER_WATCHLIST_SQL = f"""
WITH {_TYPED}, {_LPS}, {_WANTED},
lines AS (SELECT DISTINCT symbol,
          {_line('symbol', 'last_date_from', 'last_close', 'last_monthly_variation')} AS line
          FROM lps WHERE process_date = {_LATEST_STORED}),
hits AS (SELECT DISTINCT w.list_id, l.symbol, l.line FROM wanted w JOIN lines l ON w.symbol = l.symbol)
SELECT list_id, string_agg(line, chr(10) ORDER BY symbol, line) AS body, count(*) AS n_lines
FROM hits GROUP BY list_id
"""

STORED_VARIATION_CHECK_SQL = f"""
WITH {_TYPED},
d AS (SELECT DISTINCT * FROM typed),
rep AS (SELECT DISTINCT process_date, symbol FROM d GROUP BY process_date, symbol, date_from HAVING count(*) > 1),
k AS (SELECT d.* FROM d WHERE NOT EXISTS
      (SELECT 1 FROM rep WHERE rep.process_date = d.process_date AND rep.symbol = d.symbol)),
w AS (SELECT *, lag(close) OVER (PARTITION BY process_date, symbol ORDER BY date_from) AS prev FROM k),
e AS (SELECT *, CASE WHEN prev IS NULL OR close IS NULL OR prev = 0 THEN NULL
                     ELSE (close - prev) / prev * 100 END AS expected FROM w)
SELECT process_date, symbol, date_from, monthly_variation AS stored, expected FROM e
WHERE (monthly_variation IS NULL) <> (expected IS NULL)
   OR (monthly_variation IS NOT NULL AND expected IS NOT NULL
       AND abs(monthly_variation - expected) > 1e-9 * abs(expected))
"""

BAR_REVISIONS_SQL = f"""
WITH {_TYPED}
SELECT symbol, date_from, count(DISTINCT process_date) AS n_process_dates,
       count(DISTINCT close) AS n_versions, min(close) AS min_close, max(close) AS max_close
FROM typed GROUP BY symbol, date_from HAVING count(DISTINCT close) >= 2
"""

MONTH_GAPS_SQL = f"""
WITH {_TYPED},
m AS (SELECT symbol, year(date_from) * 12 + month(date_from) - 1 AS mi,
             min(date_from) AS f, max(date_from) AS l
      FROM typed WHERE process_date = {_LATEST_STORED} GROUP BY 1, 2),
w AS (SELECT *, lag(mi) OVER (PARTITION BY symbol ORDER BY mi) AS pm,
                lag(l) OVER (PARTITION BY symbol ORDER BY mi) AS pl FROM m)
SELECT symbol, pl AS gap_after, f AS next_date_from, CAST(mi - pm - 1 AS INTEGER) AS missing_months
FROM w WHERE mi - pm > 1
"""

STALE_SYMBOLS_SQL = f"""
WITH {_TYPED}, p AS (SELECT {_LATEST_STORED} AS p)
SELECT symbol, max(date_from) AS last_date_from,
       CAST(year(any_value(p.p)) * 12 + month(any_value(p.p))
            - (year(max(date_from)) * 12 + month(max(date_from))) AS INTEGER) AS months_behind
FROM typed, p WHERE typed.process_date = p.p
GROUP BY symbol
HAVING max(date_from) < CAST(date_trunc('month', any_value(p.p)) - INTERVAL 1 MONTH AS DATE)
"""

SNAPSHOT_DIFF_SQL = f"""
WITH {_TYPED},
dates AS (SELECT DISTINCT process_date AS d FROM typed ORDER BY d DESC LIMIT 2),
params AS (SELECT min(d) AS a, max(d) AS b FROM dates),
r AS (SELECT symbol, date_from, open, high, low, close, volume,
             process_date = a AS ia, process_date = b AS ib
      FROM typed, params WHERE process_date IN (a, b)),
t AS (SELECT symbol, date_from, open, high, low, close, volume, bool_or(ia) AS ia, bool_or(ib) AS ib
      FROM r GROUP BY ALL),
k AS (SELECT symbol, date_from, bool_or(ia) AS ha, bool_or(ib) AS hb, bool_or(ia <> ib) AS differs,
             max(CASE WHEN ia THEN close END) AS close_a, max(CASE WHEN ib THEN close END) AS close_b
      FROM t GROUP BY symbol, date_from)
SELECT symbol, date_from,
       CASE WHEN hb AND NOT ha THEN 'added' WHEN ha AND NOT hb THEN 'removed'
            WHEN differs THEN 'changed' END AS change, close_a, close_b
FROM k WHERE (hb AND NOT ha) OR (ha AND NOT hb) OR differs
"""

DELETE_PROCESS_DATE_SQL = f"""
SELECT {TEXT_COLS} FROM snapshot_rows
WHERE process_date IS NULL OR process_date <> strftime({_LATEST_STORED}, '%Y-%m-%d')
"""

SNAPSHOT_RETENTION_SQL = f"""
WITH keep AS (SELECT DISTINCT process_date FROM snapshot_rows
              WHERE {_iso('process_date')} IS NOT NULL ORDER BY process_date DESC LIMIT 30)
SELECT {TEXT_COLS} FROM snapshot_rows WHERE process_date IN (SELECT process_date FROM keep)
"""

SNAPSHOT_DEDUP_SQL = f"SELECT DISTINCT {TEXT_COLS} FROM snapshot_rows"

TICKER_ENTRY_VALIDATION_SQL = f"""
WITH t AS (SELECT *, {_norm('symbol')} AS s, coalesce(active, false) AS a FROM tickers)
SELECT ticker_id, list_id, s AS symbol,
       CASE WHEN s IS NULL THEN 'blank' WHEN NOT a THEN 'inactive'
            WHEN row_number() OVER (PARTITION BY list_id, s, (s IS NOT NULL AND a)
                                    ORDER BY added_at, ticker_id) > 1 THEN 'repeated'
            ELSE 'ok' END AS status
FROM t
"""

FETCH_LIST_BUILD_SQL = f"""
WITH {_WANTED}
SELECT symbol, count(*) AS n_lists,
       'https://marketdata.example/query?function=TIME_SERIES_MONTHLY&symbol=' || url_encode(symbol) AS request_url
FROM wanted GROUP BY symbol
"""

WATCHLIST_COVERAGE_SQL = f"""
WITH {_TYPED}, {_WANTED}
SELECT list_id, symbol FROM wanted w
WHERE NOT EXISTS (SELECT 1 FROM typed t WHERE t.process_date = {_LATEST_STORED} AND t.symbol = w.symbol)
"""

_RESOLVED = f"""resolved AS (
  SELECT run_id, deployment_id, started_at,
    CASE WHEN conf IS NULL THEN 'default'
         WHEN NOT coalesce(json_valid(conf), false) OR json_type(conf) <> 'OBJECT' THEN 'invalid'
         WHEN json_type(conf, '$.process_date') IS NULL THEN 'default'
         WHEN json_type(conf, '$.process_date') = 'NULL' THEN 'default'
         WHEN json_type(conf, '$.process_date') = 'VARCHAR'
              AND {_iso(_ws("json_extract_string(conf, '$.process_date')"))} IS NOT NULL THEN 'override'
         ELSE 'invalid' END AS source,
    {_iso(_ws("json_extract_string(conf, '$.process_date')"))} AS given
  FROM run_requests
)"""

RESOLVE_PROCESS_DATE_SQL = f"""
WITH {_RESOLVED}
SELECT run_id,
       CASE source WHEN 'default' THEN {_utc_date('started_at')} WHEN 'override' THEN given END AS process_date,
       source
FROM resolved
"""

EFFECTIVE_RUN_PER_DATE_SQL = f"""
WITH {_RESOLVED},
v AS (SELECT run_id, deployment_id, started_at,
             CASE source WHEN 'default' THEN {_utc_date('started_at')} ELSE given END AS process_date
      FROM resolved WHERE source <> 'invalid'),
r AS (SELECT *, row_number() OVER (PARTITION BY deployment_id, process_date
                                   ORDER BY started_at DESC, run_id DESC) AS rn,
             count(*) OVER (PARTITION BY deployment_id, process_date) AS runs FROM v)
SELECT deployment_id, process_date, run_id, runs, runs - 1 AS reruns FROM r WHERE rn = 1
"""

LATE_REPLIES_SQL = f"""
SELECT fetch_id, symbol, process_date, fetched_at,
       CAST({_utc_date('fetched_at')} - process_date AS INTEGER) AS days_late
FROM payloads WHERE {_utc_date('fetched_at')} > process_date
"""

REFERENCE_SQL = {
    "snapshot_typed_scan": SNAPSHOT_TYPED_SCAN_SQL,
    "snapshot_for_date": SNAPSHOT_FOR_DATE_SQL,
    "duplicate_audit": DUPLICATE_AUDIT_SQL,
    "duplicate_audit_per_date": DUPLICATE_AUDIT_PER_DATE_SQL,
    "format_two_decimals": FORMAT_TWO_DECIMALS_SQL,
    "latest_values_report": LATEST_VALUES_REPORT_SQL,
    "latest_values_digest": LATEST_VALUES_DIGEST_SQL,
    "latest_per_snapshot": LATEST_PER_SNAPSHOT_SQL,
    "digest_body": DIGEST_BODY_SQL,
    "digest_per_watchlist": DIGEST_PER_WATCHLIST_SQL,
    "stored_variation_check": STORED_VARIATION_CHECK_SQL,
    "bar_revisions": BAR_REVISIONS_SQL,
    "month_gaps": MONTH_GAPS_SQL,
    "stale_symbols": STALE_SYMBOLS_SQL,
    "snapshot_diff": SNAPSHOT_DIFF_SQL,
    "delete_process_date": DELETE_PROCESS_DATE_SQL,
    "snapshot_retention": SNAPSHOT_RETENTION_SQL,
    "snapshot_dedup": SNAPSHOT_DEDUP_SQL,
    "ticker_entry_validation": TICKER_ENTRY_VALIDATION_SQL,
    "fetch_list_build": FETCH_LIST_BUILD_SQL,
    "watchlist_coverage": WATCHLIST_COVERAGE_SQL,
    "resolve_process_date": RESOLVE_PROCESS_DATE_SQL,
    "effective_run_per_date": EFFECTIVE_RUN_PER_DATE_SQL,
    "late_replies": LATE_REPLIES_SQL,
}


# ------------------------------------------------------------ replies
#
# Replies are taken apart with json_each, which keeps member order and
# repeated keys: the last occurrence of a key wins, values bind by position.

_REPLIES = f"""valid AS (
  SELECT * FROM payloads
  WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
),
top AS (
  SELECT v.fetch_id, e.key, e.value, e.type, e.rowid AS pos FROM valid v, json_each(v.payload) e
),
series AS (
  SELECT fetch_id, value, type FROM (
    SELECT *, row_number() OVER (PARTITION BY fetch_id ORDER BY pos DESC) AS rn
    FROM top WHERE key = 'Monthly Time Series') s
  WHERE rn = 1
),
obj_series AS (SELECT * FROM series WHERE type = 'OBJECT'),
entries AS (
  SELECT s.fetch_id, e.key, e.value, e.type, e.rowid AS pos FROM obj_series s, json_each(s.value) e
),
latest AS (
  SELECT fetch_id, key, value, type FROM (
    SELECT *, row_number() OVER (PARTITION BY fetch_id, key ORDER BY pos DESC) AS rn FROM entries) x
  WHERE rn = 1
),
obj_bars AS (SELECT * FROM latest WHERE type = 'OBJECT'),
members AS (
  SELECT b.fetch_id, b.key, m.type AS mtype, m.value ->> '$' AS mtext, m.rowid AS mpos
  FROM obj_bars b, json_each(b.value) m
),
bar_facts AS (
  SELECT l.fetch_id, l.key,
         l.type = 'OBJECT' AND {_iso('l.key')} IS NOT NULL
           AND coalesce(m.n, 0) = 5 AND coalesce(m.scalars, false) AS good,
         m.raw
  FROM latest l LEFT JOIN (
    SELECT fetch_id, key, count(*) AS n,
           bool_and(mtype NOT IN ('NULL', 'OBJECT', 'ARRAY')) AS scalars,
           list(mtext ORDER BY mpos) AS raw
    FROM members GROUP BY fetch_id, key) m
  ON l.fetch_id = m.fetch_id AND l.key = m.key
),
reply_facts AS (
  SELECT fetch_id, count(*) AS n_keys, bool_and(good) AS all_good FROM bar_facts GROUP BY fetch_id
),
status AS (
  SELECT p.fetch_id, p.symbol, p.process_date, p.fetched_at, p.http_status, p.error,
    CASE WHEN p.payload IS NULL THEN 'request_error'
         WHEN v.fetch_id IS NULL THEN 'malformed'
         WHEN s.fetch_id IS NULL THEN 'missing_series'
         WHEN s.type <> 'OBJECT' THEN 'malformed'
         WHEN NOT coalesce(r.all_good, true) THEN 'malformed'
         WHEN coalesce(r.n_keys, 0) = 0 THEN 'empty'
         ELSE 'ok' END AS status,
    coalesce(r.n_keys, 0) AS n_keys
  FROM payloads p
  LEFT JOIN valid v ON p.fetch_id = v.fetch_id
  LEFT JOIN series s ON p.fetch_id = s.fetch_id
  LEFT JOIN reply_facts r ON p.fetch_id = r.fetch_id
),
bars AS (
  SELECT st.fetch_id, st.symbol, st.process_date, st.fetched_at, CAST(b.key AS DATE) AS date_from,
         {_num('b.raw[1]')} AS open, {_num('b.raw[2]')} AS high, {_num('b.raw[3]')} AS low,
         {_num('b.raw[4]')} AS close, {_whole('b.raw[5]')} AS volume, b.raw
  FROM status st JOIN bar_facts b ON st.fetch_id = b.fetch_id
  WHERE st.status = 'ok'
),
varied AS (
  SELECT *, lag(close) OVER (PARTITION BY fetch_id ORDER BY date_from) AS previous_close FROM bars
),
vbars AS (
  SELECT *, CASE WHEN previous_close IS NULL OR close IS NULL OR previous_close = 0 THEN NULL
                 ELSE (close - previous_close) / previous_close * 100 END AS monthly_variation
  FROM varied
)"""

_LATEST_OK = "(SELECT max(process_date) FROM status WHERE status = 'ok')"

_CHOSEN = """chosen AS (
  SELECT fetch_id FROM (
    SELECT fetch_id, row_number() OVER (PARTITION BY process_date, symbol
                                        ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM status WHERE status = 'ok') c
  WHERE rn = 1
)"""

_LOADED = """loaded AS (
  SELECT b.symbol, b.date_from, b.open, b.high, b.low, b.close, b.volume, b.monthly_variation, b.process_date
  FROM vbars b JOIN chosen c ON b.fetch_id = c.fetch_id
)"""

PAYLOAD_STATUS_SQL = f"""
WITH {_REPLIES}
SELECT fetch_id, symbol, process_date, fetched_at, status,
       CAST(CASE WHEN status = 'ok' THEN n_keys ELSE 0 END AS INTEGER) AS n_bars
FROM status
"""

PAYLOAD_BARS_TYPED_SQL = f"""
WITH {_REPLIES}
SELECT fetch_id, symbol, process_date, date_from, open, high, low, close, volume FROM bars
"""

MONTHLY_VARIATION_SQL = f"""
WITH {_REPLIES}
SELECT fetch_id, symbol, date_from, close, previous_close, monthly_variation FROM vbars
"""

BAR_VALUE_QUARANTINE_SQL = f"""
WITH {_REPLIES},
fields AS (
  SELECT fetch_id, symbol, date_from, 'open' AS field, raw[1] AS raw, open IS NULL AS bad FROM bars
  UNION ALL SELECT fetch_id, symbol, date_from, 'high', raw[2], high IS NULL FROM bars
  UNION ALL SELECT fetch_id, symbol, date_from, 'low', raw[3], low IS NULL FROM bars
  UNION ALL SELECT fetch_id, symbol, date_from, 'close', raw[4], close IS NULL FROM bars
  UNION ALL SELECT fetch_id, symbol, date_from, 'volume', raw[5], volume IS NULL FROM bars
)
SELECT fetch_id, symbol, date_from, field, raw FROM fields WHERE bad
"""

OHLC_CONSISTENCY_SQL = f"""
WITH {_REPLIES},
rules AS (
  SELECT fetch_id, symbol, date_from, unnest([
    CASE WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL
         THEN 'missing_value' END,
    CASE WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'non_positive_price' END,
    CASE WHEN low > open OR low > close THEN 'low_above_body' END,
    CASE WHEN high < open OR high < close THEN 'high_below_body' END,
    CASE WHEN low > high THEN 'low_above_high' END,
    CASE WHEN volume < 0 THEN 'negative_volume' END]) AS rule
  FROM bars
)
SELECT fetch_id, symbol, date_from, rule FROM rules WHERE rule IS NOT NULL
"""

FETCH_ATTEMPTS_SQL = f"""
WITH {_REPLIES},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY process_date, symbol ORDER BY fetched_at DESC, fetch_id DESC) AS rn,
         row_number() OVER (PARTITION BY process_date, symbol, status = 'ok'
                            ORDER BY fetched_at DESC, fetch_id DESC) AS rn_ok
  FROM status
)
SELECT process_date, symbol, count(*) AS attempts, count(*) FILTER (WHERE status = 'ok') AS ok_replies,
       max(CASE WHEN status = 'ok' AND rn_ok = 1 THEN fetch_id END) AS selected_fetch_id,
       max(CASE WHEN rn = 1 THEN status END) AS last_status,
       max(CASE WHEN rn = 1 THEN error END) AS last_error
FROM ranked GROUP BY process_date, symbol
"""

FETCH_STATUS_SUMMARY_SQL = f"""
WITH {_REPLIES}
SELECT process_date, status, count(*) AS replies, count(DISTINCT symbol) AS symbols
FROM status GROUP BY process_date, status
"""

REPLY_QUARANTINE_SQL = f"""
WITH {_REPLIES}
SELECT fetch_id, symbol, process_date, fetched_at, http_status, status, error FROM status WHERE status <> 'ok'
"""

FAILED_SYMBOLS_PER_DATE_SQL = f"""
WITH {_REPLIES}
SELECT process_date, symbol FROM status GROUP BY process_date, symbol
HAVING NOT bool_or(status = 'ok')
"""

DAILY_SNAPSHOT_LOAD_SQL = f"""
WITH {_REPLIES}, {_CHOSEN}, {_LOADED}
SELECT * FROM loaded WHERE process_date = {_LATEST_OK}
"""

DAILY_LOAD_AUDIT_SQL = f"""
WITH {_REPLIES}, {_CHOSEN}, {_LOADED},
l AS (SELECT * FROM loaded WHERE process_date = {_LATEST_OK})
SELECT t AS total_rows, d AS distinct_rows, t > d AS has_duplicates
FROM (SELECT count(*) AS t FROM l) a, (SELECT count(*) AS d FROM (SELECT DISTINCT * FROM l) x) b
"""

SNAPSHOT_REBUILD_ALL_SQL = f"""
WITH {_REPLIES}, {_CHOSEN}, {_LOADED}
SELECT process_date, symbol, date_from, open, high, low, close, volume, monthly_variation FROM loaded
"""

POINT_IN_TIME_HISTORY_SQL = f"""
WITH {_REPLIES},
pick AS (
  SELECT fetch_id FROM (
    SELECT fetch_id, row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM status
    WHERE status = 'ok' AND process_date <= {_LATEST_OK}
      AND {_utc_date('fetched_at')} <= {_LATEST_OK}) x
  WHERE rn = 1
)
SELECT b.symbol, b.fetch_id, b.date_from, b.open, b.high, b.low, b.close, b.volume, b.monthly_variation
FROM vbars b JOIN pick p ON b.fetch_id = p.fetch_id
"""

SNAPSHOT_RECONCILIATION_SQL = f"""
WITH {_REPLIES}, {_CHOSEN}, {_LOADED}, {_TYPED},
p AS (SELECT {_LATEST_OK} AS p),
stored AS (SELECT DISTINCT t.symbol, t.date_from, t.open, t.high, t.low, t.close, t.volume, t.monthly_variation
           FROM typed t, p WHERE t.process_date = p.p),
rebuilt AS (SELECT l.symbol, l.date_from, l.open, l.high, l.low, l.close, l.volume FROM loaded l, p
            WHERE l.process_date = p.p),
keys AS (SELECT symbol, date_from FROM stored UNION SELECT symbol, date_from FROM rebuilt),
facts AS (
  SELECT k.symbol, k.date_from,
         (SELECT count(*) FROM stored s WHERE s.symbol = k.symbol AND s.date_from = k.date_from) AS stored_rows,
         EXISTS (SELECT 1 FROM rebuilt r WHERE r.symbol = k.symbol AND r.date_from = k.date_from) AS has_r,
         EXISTS (SELECT 1 FROM stored s JOIN rebuilt r
                   ON s.symbol = r.symbol AND s.date_from = r.date_from
                  AND s.open IS NOT DISTINCT FROM r.open AND s.high IS NOT DISTINCT FROM r.high
                  AND s.low IS NOT DISTINCT FROM r.low AND s.close IS NOT DISTINCT FROM r.close
                  AND s.volume IS NOT DISTINCT FROM r.volume
                 WHERE s.symbol = k.symbol AND s.date_from = k.date_from) AS matched
  FROM keys k
)
SELECT symbol, date_from,
       CASE WHEN stored_rows > 0 AND NOT has_r THEN 'only_stored'
            WHEN has_r AND stored_rows = 0 THEN 'only_rebuilt'
            ELSE 'different' END AS state,
       stored_rows
FROM facts WHERE NOT (stored_rows > 0 AND has_r AND matched)
"""

SNAPSHOT_BACKFILL_RANGE_SQL = f"""
WITH {_REPLIES}, {_CHOSEN}, {_LOADED}, {_TYPED},
r AS (SELECT max(process_date) AS b, max(process_date) - 6 AS a FROM payloads),
fresh AS (SELECT l.* FROM loaded l, r WHERE l.process_date BETWEEN r.a AND r.b),
kept AS (SELECT t.* FROM typed t WHERE t.process_date NOT IN (SELECT DISTINCT process_date FROM fresh))
SELECT symbol, date_from, open, high, low, close, volume, monthly_variation, process_date FROM kept
UNION ALL
SELECT symbol, date_from, open, high, low, close, volume, monthly_variation, process_date FROM fresh
"""

LATEST_CLOSE_STREAM_SQL = f"""
WITH {_REPLIES},
ranked AS (
  SELECT fetch_id, symbol, process_date, row_number() OVER (PARTITION BY symbol
                                           ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM status WHERE status = 'ok'
),
lastbar AS (
  SELECT fetch_id, date_from, close FROM (
    SELECT fetch_id, date_from, close, row_number() OVER (PARTITION BY fetch_id ORDER BY date_from DESC) AS rb
    FROM bars) x
  WHERE rb = 1
)
SELECT r.symbol, r.fetch_id, r.process_date, l.date_from AS last_date_from, l.close AS last_close
FROM ranked r JOIN lastbar l ON r.fetch_id = l.fetch_id WHERE r.rn = 1
"""

TICKER_ENTRY_QUARANTINE_SQL = f"SELECT * FROM ({TICKER_ENTRY_VALIDATION_SQL}) v WHERE status <> 'ok'"

SNAPSHOT_SCAN_QUARANTINE_SQL = f"""
SELECT {TEXT_COLS} FROM snapshot_rows
WHERE NOT coalesce(symbol IS NOT NULL AND {_iso('date_from')} IS NOT NULL AND {_iso('process_date')} IS NOT NULL, false)
"""

DAILY_MARKET_REPORT_SQL = f"""
WITH {_REPLIES}, {_CHOSEN}, {_LOADED}, {_RESOLVED},
v AS (SELECT run_id, started_at,
             CASE source WHEN 'default' THEN {_utc_date('started_at')} ELSE given END AS process_date
      FROM resolved WHERE source <> 'invalid'),
run AS (SELECT process_date FROM v
        WHERE process_date IN (SELECT process_date FROM status WHERE status = 'ok')
        ORDER BY started_at DESC, run_id DESC LIMIT 1),
l AS (SELECT * FROM loaded WHERE process_date = (SELECT process_date FROM run)),
lat AS (SELECT *, rank() OVER (PARTITION BY symbol ORDER BY date_from DESC) AS rk FROM l)
SELECT DISTINCT process_date, symbol, {_line('symbol', 'date_from', 'close', 'monthly_variation')} AS line
FROM lat WHERE rk = 1
"""

REFERENCE_SQL.update({
    "typed_snapshot_copy": SNAPSHOT_TYPED_SCAN_SQL,
    "daily_market_report": DAILY_MARKET_REPORT_SQL,
    "latest_close_stream": LATEST_CLOSE_STREAM_SQL,
    "ticker_entry_quarantine": TICKER_ENTRY_QUARANTINE_SQL,
    "snapshot_scan_quarantine": SNAPSHOT_SCAN_QUARANTINE_SQL,
    "payload_status": PAYLOAD_STATUS_SQL,
    "payload_bars_typed": PAYLOAD_BARS_TYPED_SQL,
    "monthly_variation": MONTHLY_VARIATION_SQL,
    "bar_value_quarantine": BAR_VALUE_QUARANTINE_SQL,
    "ohlc_consistency": OHLC_CONSISTENCY_SQL,
    "fetch_attempts": FETCH_ATTEMPTS_SQL,
    "fetch_status_summary": FETCH_STATUS_SUMMARY_SQL,
    "fetch_status_stream": FETCH_STATUS_SUMMARY_SQL,
    "reply_quarantine": REPLY_QUARANTINE_SQL,
    "failed_symbols_per_date": FAILED_SYMBOLS_PER_DATE_SQL,
    "daily_snapshot_load": DAILY_SNAPSHOT_LOAD_SQL,
    "daily_load_audit": DAILY_LOAD_AUDIT_SQL,
    "snapshot_rebuild_all": SNAPSHOT_REBUILD_ALL_SQL,
    "snapshot_stream_load": SNAPSHOT_REBUILD_ALL_SQL,
    "point_in_time_history": POINT_IN_TIME_HISTORY_SQL,
    "snapshot_reconciliation": SNAPSHOT_RECONCILIATION_SQL,
    "snapshot_backfill_range": SNAPSHOT_BACKFILL_RANGE_SQL,
})
