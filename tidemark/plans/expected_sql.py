"""SQL (DuckDB dialect) stating what the jobs return, for tests.

Each constant is one query over the input tables registered as views under
their names (bar_files, universe, company_profiles, ticks, tick_messages).
They restate the job definitions independently of Spark and are compared
with the jobs' output in the tests.  Shared steps are written once as CTE
text and composed.
"""

RUN_TS = "TIMESTAMP '2026-03-02 18:00:00'"

# Bare NaN tokens are not JSON; they are marked so they read as "no number".
RAW_BAR_FIELDS = r"""
bf_src AS (
  SELECT path, body, timezone('UTC', landed_at) AS landed_at,
         regexp_replace(body, ':(\s*)NaN', ':\1"__nan__"', 'g') AS j
  FROM bar_files
),
bf_obj AS (
  SELECT *, CASE WHEN json_valid(j) THEN json_type(j) = 'OBJECT' ELSE false END AS ok FROM bf_src
),
bf_keys AS (
  SELECT *, CASE WHEN ok THEN json_keys(j) ELSE []::VARCHAR[] END AS ks FROM bf_obj
),
bf_vals AS (
  SELECT path, body, landed_at, ok,
    json_extract(j, '$."' || list_filter(ks, lambda k: replace(lower(k), ' ', '_') = 'date')[1] || '"') AS v_date,
    json_extract(j, '$."' || list_filter(ks, lambda k: replace(lower(k), ' ', '_') = 'open')[1] || '"') AS v_open,
    json_extract(j, '$."' || list_filter(ks, lambda k: replace(lower(k), ' ', '_') = 'high')[1] || '"') AS v_high,
    json_extract(j, '$."' || list_filter(ks, lambda k: replace(lower(k), ' ', '_') = 'low')[1] || '"') AS v_low,
    json_extract(j, '$."' || list_filter(ks, lambda k: replace(lower(k), ' ', '_') = 'close')[1] || '"') AS v_close,
    json_extract(j, '$."' || list_filter(ks, lambda k: replace(lower(k), ' ', '_') = 'volume')[1] || '"') AS v_volume,
    json_extract(j, '$."' || list_filter(ks, lambda k: replace(lower(k), ' ', '_') = 'symbol')[1] || '"') AS v_symbol,
    json_extract(j, '$."' || list_filter(ks, lambda k: replace(lower(k), ' ', '_') = 'ingested_at')[1] || '"') AS v_ingested_at
  FROM bf_keys
),
raw_bars AS (
  SELECT path, body, landed_at,
    CASE WHEN json_type(v_symbol) = 'VARCHAR' THEN json_extract_string(v_symbol, '$') END AS symbol,
    CASE WHEN json_type(v_date) = 'VARCHAR' THEN json_extract_string(v_date, '$') END AS date,
    CASE WHEN json_type(v_open) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract_string(v_open, '$') AS DOUBLE)
         WHEN json_type(v_open) = 'VARCHAR' AND regexp_full_match(json_extract_string(v_open, '$'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN TRY_CAST(trim(json_extract_string(v_open, '$')) AS DOUBLE) END AS open,
    CASE WHEN json_type(v_high) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract_string(v_high, '$') AS DOUBLE)
         WHEN json_type(v_high) = 'VARCHAR' AND regexp_full_match(json_extract_string(v_high, '$'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN TRY_CAST(trim(json_extract_string(v_high, '$')) AS DOUBLE) END AS high,
    CASE WHEN json_type(v_low) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract_string(v_low, '$') AS DOUBLE)
         WHEN json_type(v_low) = 'VARCHAR' AND regexp_full_match(json_extract_string(v_low, '$'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN TRY_CAST(trim(json_extract_string(v_low, '$')) AS DOUBLE) END AS low,
    CASE WHEN json_type(v_close) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract_string(v_close, '$') AS DOUBLE)
         WHEN json_type(v_close) = 'VARCHAR' AND regexp_full_match(json_extract_string(v_close, '$'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN TRY_CAST(trim(json_extract_string(v_close, '$')) AS DOUBLE) END AS close,
    CASE WHEN json_type(v_volume) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
         THEN TRY_CAST(trunc(TRY_CAST(json_extract_string(v_volume, '$') AS DECIMAL(38, 9))) AS BIGINT) END AS volume,
    CASE WHEN json_type(v_ingested_at) = 'VARCHAR' THEN json_extract_string(v_ingested_at, '$') END AS ingested_at,
    NOT ok AS is_corrupt
  FROM bf_vals
)"""

PATH_KEYS = r"""
  TRY_CAST(regexp_extract(path, 'load=([^/]*)/([^/]*)/([^/]*)\.json$', 1) AS DATE) AS load_date,
  nullif(regexp_extract(path, 'load=([^/]*)/([^/]*)/([^/]*)\.json$', 2), '') AS path_symbol,
  TRY_CAST(regexp_extract(path, 'load=([^/]*)/([^/]*)/([^/]*)\.json$', 3) AS DATE) AS file_date"""

TYPED_BARS = RAW_BAR_FIELDS + rf""",
typed_bars AS (
  SELECT path, landed_at, symbol, date, open, high, low, close, volume, is_corrupt,
    CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS trade_date,
    TRY_CAST(ingested_at AS TIMESTAMP) AS ingested_at, {PATH_KEYS}
  FROM raw_bars
)"""


def _silver_from(source: str) -> str:
    return f"""
silver AS (
  SELECT symbol, trade_date, open, high, low, close, volume, ingested_at, {RUN_TS} AS processed_at,
         CAST(year(trade_date) AS INTEGER) AS year, CAST(month(trade_date) AS INTEGER) AS month
  FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC NULLS LAST, path DESC) AS rn
    FROM {source}
    WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND close > 0
  ) WHERE rn = 1
)"""


SILVER = TYPED_BARS + "," + _silver_from("typed_bars")


def _half_up(x: str, places: int) -> str:
    """Rounds the shortest decimal text of a double half away from zero."""
    return f"CAST(round(TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 20)), {places}) AS DOUBLE)"


DAILY = SILVER + f""",
daily AS (
  SELECT symbol, trade_date, open, high, low, close, volume,
    CASE WHEN prev <> 0 THEN (close - prev) / prev END AS daily_return,
    high - low AS price_range,
    {_half_up('(high + low + close) / 3', 4)} AS vwap_approx,
    year, month, {RUN_TS} AS processed_at
  FROM (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev FROM silver)
)"""

ROLLING = DAILY + f""",
rolling_parts AS (
  SELECT symbol, trade_date, close, daily_return,
    stddev_samp(daily_return) OVER w7 * sqrt(252) AS v7,
    stddev_samp(daily_return) OVER w30 * sqrt(252) AS v30,
    avg(volume) OVER w7 AS a7, avg(volume) OVER w30 AS a30,
    avg(CASE WHEN daily_return > 0 THEN daily_return ELSE 0 END) OVER w14 AS g,
    avg(CASE WHEN daily_return < 0 THEN -daily_return ELSE 0 END) OVER w14 AS l
  FROM daily
  WINDOW w7 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
         w14 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
         w30 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
),
rolling AS (
  SELECT symbol, trade_date, close, daily_return,
    {_half_up('v7', 6)} AS vol_7d, {_half_up('v30', 6)} AS vol_30d,
    CAST({_half_up('a7', 0)} AS BIGINT) AS avg_vol_7d, CAST({_half_up('a30', 0)} AS BIGINT) AS avg_vol_30d,
    CASE WHEN l = 0 THEN 100.0 ELSE {_half_up('100 - 100 / (1 + g / l)', 2)} END AS rsi_14,
    {RUN_TS} AS processed_at
  FROM rolling_parts
)"""

BAR_FILE_SCAN_SQL = "WITH " + RAW_BAR_FIELDS + """
SELECT path, symbol, date, open, high, low, close, volume, ingested_at, is_corrupt FROM raw_bars"""

SILVER_OHLCV_SQL = "WITH " + SILVER + "\nSELECT * FROM silver"

GOLD_DAILY_OHLCV_SQL = "WITH " + DAILY + "\nSELECT * FROM daily"

GOLD_ROLLING_METRICS_SQL = "WITH " + ROLLING + "\nSELECT * FROM rolling"

RSI_SIGNAL_SQL = "WITH " + ROLLING + """
SELECT symbol, trade_date, rsi_14,
  CASE WHEN rsi_14 > 70 THEN 'overbought' WHEN rsi_14 < 30 THEN 'oversold' ELSE 'neutral' END AS signal
FROM rolling"""

VWAP_BARS_MONTHLY_SQL = "WITH " + SILVER + """
SELECT symbol, year, month,
  CASE WHEN sum(CASE WHEN ok THEN volume END) <> 0
       THEN sum(CASE WHEN ok THEN (high + low + close) / 3 * volume END) / sum(CASE WHEN ok THEN volume END) END AS vwap,
  sum(volume) AS total_volume, count(*) AS days
FROM (SELECT *, volume IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AS ok FROM silver)
GROUP BY symbol, year, month"""

DQ_QUARANTINE_SQL = "WITH " + TYPED_BARS + """
SELECT path, symbol, trade_date, open, high, low, close, volume, ingested_at, reasons, len(reasons) = 0 AS is_valid
FROM (
  SELECT *, list_filter([
      CASE WHEN is_corrupt THEN 'corrupt' END,
      CASE WHEN symbol IS NULL THEN 'missing_symbol' END,
      CASE WHEN trade_date IS NULL THEN 'bad_date' END,
      CASE WHEN coalesce(close > 0, false) THEN NULL ELSE 'bad_close' END,
      CASE WHEN coalesce(open <= 0 OR high <= 0 OR low <= 0, false) THEN 'non_positive_price' END,
      CASE WHEN coalesce(high < low, false) THEN 'high_below_low' END], lambda x: x IS NOT NULL) AS reasons
  FROM typed_bars
)"""

BRONZE_OBJECTS = rf"""
objects AS (
  SELECT path, body, timezone('UTC', landed_at) AS landed_at, {PATH_KEYS}
  FROM bar_files
)"""

BRONZE_FILE_INVENTORY_SQL = "WITH " + BRONZE_OBJECTS + """
SELECT path_symbol AS symbol, count(*) AS files, CAST(sum(octet_length(encode(body))) AS BIGINT) AS total_bytes,
  count(DISTINCT load_date) AS loads, min(file_date) AS first_trade_date, max(file_date) AS last_trade_date,
  min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM objects GROUP BY path_symbol"""

BAR_LANDING_LATEST_SQL = "WITH " + BRONZE_OBJECTS + """
SELECT symbol, trade_date, load_date, landed_at, body, loads FROM (
  SELECT path_symbol AS symbol, file_date AS trade_date, load_date, landed_at, body,
    count(*) OVER (PARTITION BY path_symbol, file_date) AS loads,
    row_number() OVER (PARTITION BY path_symbol, file_date ORDER BY load_date DESC NULLS LAST, path DESC) AS rn
  FROM objects WHERE path_symbol IS NOT NULL AND file_date IS NOT NULL
) WHERE rn = 1"""

BRONZE_KEYED_READ_SQL = "WITH " + BRONZE_OBJECTS + """
SELECT path, load_date, landed_at, body,
  coalesce(load_date = max(load_date) OVER (), false) AS is_latest
FROM objects WHERE path_symbol = 'XQIDX' AND file_date = DATE '2025-06-02'"""

BRONZE_DUPLICATE_KEYS_SQL = "WITH " + TYPED_BARS + """
SELECT symbol, trade_date, count(*) AS copies, count(DISTINCT close) AS distinct_closes,
  min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
FROM typed_bars GROUP BY symbol, trade_date HAVING count(*) > 1"""

BRONZE_COMPLETENESS_PROFILE_SQL = "WITH " + RAW_BAR_FIELDS + """,
n AS (SELECT count(*) AS total_rows,
  count(*) FILTER (WHERE symbol IS NULL) AS symbol, count(*) FILTER (WHERE date IS NULL) AS date,
  count(*) FILTER (WHERE open IS NULL) AS open, count(*) FILTER (WHERE high IS NULL) AS high,
  count(*) FILTER (WHERE low IS NULL) AS low, count(*) FILTER (WHERE close IS NULL) AS close,
  count(*) FILTER (WHERE volume IS NULL) AS volume, count(*) FILTER (WHERE ingested_at IS NULL) AS ingested_at
  FROM raw_bars)
SELECT column_name, null_rows, total_rows, CASE WHEN total_rows > 0 THEN null_rows / total_rows END AS null_share
FROM (UNPIVOT n ON symbol, date, open, high, low, close, volume, ingested_at INTO NAME column_name VALUE null_rows)"""

RECORD_HASH_SQL = """
SELECT symbol, snapshot_date, ingested_at,
  md5(concat_ws('|', coalesce(shortName, ''), coalesce(sector, ''), coalesce(industry, ''),
                coalesce(exchange, ''), coalesce(currency, ''), coalesce(country, ''))) AS record_hash
FROM company_profiles"""

COMPANY_SNAPSHOTS = """
snaps AS (
  SELECT * FROM (
    SELECT symbol, shortName AS short_name, longName AS long_name, sector, industry, exchange, currency, country,
      state, city, TRY_CAST(fullTimeEmployees AS INTEGER) AS full_time_employees, marketCap AS market_cap,
      longBusinessSummary AS business_summary, website, TRY_CAST(snapshot_date AS DATE) AS snapshot_date,
      md5(concat_ws('|', coalesce(shortName, ''), coalesce(sector, ''), coalesce(industry, ''),
                    coalesce(exchange, ''), coalesce(currency, ''), coalesce(country, ''))) AS record_hash,
      row_number() OVER (PARTITION BY symbol, snapshot_date ORDER BY TRY_CAST(ingested_at AS TIMESTAMP) DESC NULLS LAST,
        record_hash DESC, marketCap DESC NULLS LAST) AS rn
    FROM company_profiles WHERE TRY_CAST(snapshot_date AS DATE) IS NOT NULL
  ) WHERE rn = 1
)"""


def _history_from(where: str = "") -> str:
    return f"""
starts AS (
  SELECT * FROM (
    SELECT *, lag(record_hash) OVER (PARTITION BY symbol ORDER BY snapshot_date) AS prev FROM snaps {where}
  ) WHERE prev IS NULL OR prev <> record_hash
),
history AS (
  SELECT symbol, short_name, long_name, sector, industry, exchange, currency, country, state, city,
    full_time_employees, market_cap, business_summary, website, snapshot_date AS effective_from,
    lead(snapshot_date) OVER (PARTITION BY symbol ORDER BY snapshot_date) AS effective_to,
    lead(snapshot_date) OVER (PARTITION BY symbol ORDER BY snapshot_date) IS NULL AS is_current,
    record_hash, snapshot_date, {RUN_TS} AS processed_at
  FROM starts
)"""


COMPANY_HISTORY_SCD2_SQL = "WITH " + COMPANY_SNAPSHOTS + "," + _history_from() + "\nSELECT * FROM history"

COMPANY_DIM_CURRENT_SQL = "WITH " + COMPANY_SNAPSHOTS + "," + _history_from() + "\nSELECT * FROM history WHERE is_current"

SCD2_CLASSIFY_SQL = "WITH " + COMPANY_SNAPSHOTS + "," + _history_from("WHERE snapshot_date < DATE '2026-02-02'") + """
SELECT s.symbol,
  CASE WHEN h.record_hash IS NULL THEN 'new' WHEN h.record_hash <> s.record_hash THEN 'changed' ELSE 'unchanged' END AS change,
  h.record_hash AS old_hash, s.record_hash AS new_hash
FROM (SELECT * FROM snaps WHERE snapshot_date = DATE '2026-02-02') s
LEFT JOIN (SELECT * FROM history WHERE is_current) h ON s.symbol = h.symbol"""

GOLD_PORTFOLIO_ANALYTICS_SQL = "WITH " + ROLLING + "," + COMPANY_SNAPSHOTS + "," + _history_from() + f""",
portfolio AS (
  SELECT d.symbol, d.trade_date, c.sector, c.industry, d.close, d.daily_return, d.volume,
    r.vol_30d, r.rsi_14, r.avg_vol_30d, c.market_cap, {RUN_TS} AS processed_at
  FROM daily d
  LEFT JOIN rolling r ON d.symbol = r.symbol AND d.trade_date = r.trade_date
  LEFT JOIN (SELECT * FROM history WHERE is_current) c ON d.symbol = c.symbol
)
SELECT * FROM portfolio"""

SECTOR_EXPOSURE_SQL = GOLD_PORTFOLIO_ANALYTICS_SQL.replace("\nSELECT * FROM portfolio", """
SELECT trade_date, sector, symbols, sector_cap,
  CASE WHEN sector_cap IS NOT NULL AND sum(sector_cap) OVER (PARTITION BY trade_date) <> 0
       THEN sector_cap / sum(sector_cap) OVER (PARTITION BY trade_date) END AS share
FROM (SELECT trade_date, sector, count(*) AS symbols, CAST(sum(market_cap) AS BIGINT) AS sector_cap
      FROM portfolio GROUP BY trade_date, sector)""")

UNIVERSE_LOOKBACK_SQL = "WITH " + SILVER + """
SELECT s.symbol, s.trade_date, s.open, s.high, s.low, s.close, s.volume FROM silver s
WHERE s.trade_date >= DATE '2026-03-02' - INTERVAL 365 DAY AND s.trade_date < DATE '2026-03-02'
  AND s.symbol IN (SELECT symbol FROM universe WHERE added_on <= DATE '2026-03-02'
                   AND (removed_on IS NULL OR removed_on > DATE '2026-03-02'))"""

STALE_SYMBOLS_SQL = "WITH " + SILVER + """
SELECT u.symbol, l.last_trade_date, CAST(DATE '2026-03-02' - l.last_trade_date AS INTEGER) AS lag_days,
  CASE WHEN DATE '2026-03-02' - l.last_trade_date <= 3 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT symbol FROM universe WHERE added_on <= DATE '2026-03-02' AND (removed_on IS NULL OR removed_on > DATE '2026-03-02')) u
LEFT JOIN (SELECT symbol, max(trade_date) AS last_trade_date FROM silver GROUP BY symbol) l ON u.symbol = l.symbol"""

MAX_DRAWDOWN_SQL = "WITH " + SILVER + """,
dd AS (
  SELECT symbol, trade_date, close, peak, close / peak - 1 AS drawdown FROM (
    SELECT *, max(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
    FROM silver)
),
worst AS (
  SELECT symbol, arg_min(trade_date, (drawdown, trade_date)) AS trough_date, min(drawdown) AS max_drawdown,
    count(*) AS days, arg_max(close, trade_date) AS last_close
  FROM dd GROUP BY symbol
)
SELECT w.symbol, w.max_drawdown,
  (SELECT min(p.trade_date) FROM dd p WHERE p.symbol = w.symbol AND p.trade_date <= w.trough_date
     AND p.close = (SELECT peak FROM dd t WHERE t.symbol = w.symbol AND t.trade_date = w.trough_date)) AS peak_date,
  w.trough_date, w.days, w.last_close
FROM worst w"""

TOP_MOVERS_DAILY_SQL = "WITH " + DAILY + """
SELECT trade_date, side, CAST(rank AS INTEGER) AS rank, symbol, daily_return, close FROM (
  SELECT trade_date, 'gainer' AS side, row_number() OVER (PARTITION BY trade_date ORDER BY daily_return DESC, symbol) AS rank,
         symbol, daily_return, close FROM daily WHERE daily_return IS NOT NULL
  UNION ALL
  SELECT trade_date, 'loser', row_number() OVER (PARTITION BY trade_date ORDER BY daily_return ASC, symbol),
         symbol, daily_return, close FROM daily WHERE daily_return IS NOT NULL
) WHERE rank <= 5"""

BAR_GAPS_SQL = "WITH " + SILVER + """,
cal AS (SELECT DISTINCT trade_date FROM silver),
span AS (SELECT symbol, min(trade_date) AS lo, max(trade_date) AS hi FROM silver GROUP BY symbol)
SELECT s.symbol, c.trade_date AS missing_date
FROM span s JOIN cal c ON c.trade_date > s.lo AND c.trade_date < s.hi
WHERE NOT EXISTS (SELECT 1 FROM silver x WHERE x.symbol = s.symbol AND x.trade_date = c.trade_date)"""

RECON_STRICT_SQL = "WITH " + DAILY + "," + BRONZE_OBJECTS + """,
raw_keys AS (SELECT DISTINCT path_symbol AS symbol, file_date AS trade_date FROM objects)
SELECT r.symbol, r.trade_date,
  CASE WHEN s.symbol IS NULL THEN 'silver' ELSE 'gold' END AS missing_from
FROM raw_keys r
LEFT JOIN silver s ON r.symbol = s.symbol AND r.trade_date = s.trade_date
LEFT JOIN daily g ON r.symbol = g.symbol AND r.trade_date = g.trade_date
WHERE s.symbol IS NULL OR g.symbol IS NULL"""

BARS_AS_OF_LOAD_SQL = SILVER_OHLCV_SQL.replace(
    "FROM bar_files\n)", "FROM bar_files WHERE landed_at <= TIMESTAMPTZ '2025-06-30 23:59:59+00'\n)", 1
)

CLEAN_TICKS = """
clean_ticks AS (
  SELECT DISTINCT symbol, timezone('UTC', event_timestamp) AS event_timestamp, price, bid, ask, volume, exchange, trade_condition
  FROM ticks WHERE symbol IS NOT NULL AND event_timestamp IS NOT NULL AND price > 0 AND NOT isnan(price)
)"""

TICK_HOURLY_COUNTS_SQL = """
SELECT symbol, CAST(timezone('UTC', event_timestamp) AS DATE) AS date,
  CAST(hour(timezone('UTC', event_timestamp)) AS INTEGER) AS hour, count(*) AS ticks
FROM ticks GROUP BY ALL"""

TICKS_TO_MINUTE_BARS_SQL = "WITH " + CLEAN_TICKS + """
SELECT symbol, date_trunc('minute', event_timestamp) AS window_start,
  date_trunc('minute', event_timestamp) + INTERVAL 1 MINUTE AS window_end,
  arg_min(price, (event_timestamp, -price)) AS open, max(price) AS high, min(price) AS low,
  arg_max(price, (event_timestamp, price)) AS close, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS trades
FROM clean_ticks GROUP BY symbol, date_trunc('minute', event_timestamp)"""

VWAP_TICKS_DAILY_SQL = "WITH " + CLEAN_TICKS + """
SELECT symbol, CAST(event_timestamp AS DATE) AS date,
  CASE WHEN sum(volume) <> 0 THEN sum(price * volume) / sum(volume) END AS vwap,
  CAST(sum(volume) AS BIGINT) AS volume, count(*) AS trades,
  CASE WHEN sum(volume) FILTER (WHERE trade_condition = 'REGULAR') <> 0
       THEN sum(price * volume) FILTER (WHERE trade_condition = 'REGULAR')
            / sum(volume) FILTER (WHERE trade_condition = 'REGULAR') END AS regular_vwap
FROM clean_ticks GROUP BY ALL"""

TICK_SPREAD_STATS_SQL = "WITH " + CLEAN_TICKS + """
SELECT symbol, date_trunc('hour', event_timestamp) AS hour_start, count(*) AS quotes,
  count(*) FILTER (WHERE bid > ask) AS crossed,
  avg(ask - bid) FILTER (WHERE bid <= ask) AS mean_spread,
  avg(CASE WHEN (ask + bid) / 2 <> 0 THEN (ask - bid) / ((ask + bid) / 2) END) FILTER (WHERE bid <= ask) AS mean_rel_spread
FROM clean_ticks GROUP BY ALL"""

TICK_GAPS_SQL = "WITH " + CLEAN_TICKS + """
SELECT symbol, prev AS gap_start, event_timestamp AS gap_end,
  (epoch_us(event_timestamp) - epoch_us(prev)) / 1000000.0 AS gap_seconds
FROM (
  SELECT symbol, event_timestamp,
    lag(event_timestamp) OVER (PARTITION BY symbol, CAST(event_timestamp AS DATE) ORDER BY event_timestamp) AS prev
  FROM (SELECT DISTINCT symbol, event_timestamp FROM clean_ticks WHERE trade_condition = 'REGULAR')
) WHERE prev IS NOT NULL AND (epoch_us(event_timestamp) - epoch_us(prev)) / 1000000.0 > 300"""

DQ_SUITE_SILVER_SQL = "WITH " + SILVER + f""",
agg AS (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE symbol IS NULL) AS n_symbol, count(*) FILTER (WHERE close IS NULL) AS n_close,
    count(*) FILTER (WHERE trade_date IS NULL) AS n_trade_date,
    count(*) FILTER (WHERE least(open, high, low, close) <= 0) AS n_range,
    count(*) FILTER (WHERE high < low) AS n_hl,
    max(trade_date) AS latest,
    count(*) - count(DISTINCT (symbol, trade_date)) AS n_dup
  FROM silver
)
SELECT check_name, 'silver.ohlcv' AS table_name, status, CAST(rows_affected AS BIGINT) AS rows_affected,
       CAST(total AS BIGINT) AS total_rows, details, {RUN_TS} AS run_timestamp
FROM (
  SELECT 'completeness_silver.ohlcv_symbol' AS check_name, n_symbol AS rows_affected, CASE WHEN n_symbol = 0 THEN 'PASS' ELSE 'FAIL' END AS status, total,
         printf('%d NULL symbol values', n_symbol) AS details FROM agg
  UNION ALL SELECT 'completeness_silver.ohlcv_close', n_close, CASE WHEN n_close = 0 THEN 'PASS' ELSE 'FAIL' END, total,
         printf('%d NULL close values', n_close) FROM agg
  UNION ALL SELECT 'completeness_silver.ohlcv_trade_date', n_trade_date, CASE WHEN n_trade_date = 0 THEN 'PASS' ELSE 'FAIL' END, total,
         printf('%d NULL trade_date values', n_trade_date) FROM agg
  UNION ALL SELECT 'range_silver.ohlcv_positive_prices', n_range, CASE WHEN n_range = 0 THEN 'PASS' ELSE 'FAIL' END, total,
         printf('%d rows with a price <= 0', n_range) FROM agg
  UNION ALL SELECT 'integrity_silver.ohlcv_high_gte_low', n_hl, CASE WHEN n_hl = 0 THEN 'PASS' ELSE 'FAIL' END, total,
         printf('%d rows with high < low', n_hl) FROM agg
  UNION ALL SELECT 'freshness_silver.ohlcv', 0,
     CASE WHEN latest IS NOT NULL AND DATE '2026-03-02' - latest <= 3 THEN 'PASS' ELSE 'FAIL' END, total,
     coalesce(printf('latest trade_date %s, %d days before %s', CAST(latest AS VARCHAR), DATE '2026-03-02' - latest, '2026-03-02'), 'no rows') FROM agg
  UNION ALL SELECT 'duplicates_silver.ohlcv_symbol_trade_date', n_dup, CASE WHEN n_dup = 0 THEN 'PASS' ELSE 'FAIL' END, total,
         printf('%d surplus rows over distinct keys', n_dup) FROM agg
)"""

DQ_GATE_SQL = DQ_SUITE_SILVER_SQL.replace("WITH ", "WITH suite AS (WITH ", 1) + """)
SELECT bool_and(status = 'PASS') AS gate_open,
  coalesce(list_sort(list(check_name) FILTER (WHERE status <> 'PASS')), []::VARCHAR[]) AS failed_checks,
  count(*) FILTER (WHERE status = 'PASS') AS passed, count(*) FILTER (WHERE status <> 'PASS') AS failed
FROM suite"""

RECONCILIATION_RUN_SQL = "WITH " + DAILY + "," + BRONZE_OBJECTS + f""",
b AS (SELECT count(*) AS n FROM (SELECT DISTINCT path_symbol, file_date FROM objects)),
s AS (SELECT count(*) AS n,
        CAST(round(sum(CAST(close * volume AS DECIMAL(38, 6))) FILTER (WHERE volume IS NOT NULL), 2) AS DOUBLE) AS chk FROM silver),
g AS (SELECT count(*) AS n,
        CAST(round(sum(CAST(close * volume AS DECIMAL(38, 6))) FILTER (WHERE volume IS NOT NULL), 2) AS DOUBLE) AS chk FROM daily)
SELECT 'ohlcv' AS dataset, b.n AS bronze_count, s.n AS silver_count, g.n AS gold_count,
  CAST(NULL AS DOUBLE) AS silver_checksum, CAST(NULL AS DOUBLE) AS gold_checksum,
  CASE WHEN s.n > 0 AND g.n > 0 AND g.n > s.n THEN 'FAIL'
       WHEN b.n > 0 AND s.n > 0 AND (b.n - s.n) / b.n > 0.101 THEN 'WARN' ELSE 'PASS' END AS status,
  nullif(concat_ws('; ',
    CASE WHEN b.n > 0 AND s.n > 0 AND (b.n - s.n) / b.n > 0.101
         THEN printf('bronze to silver loss %.2f%% over %.1f%%', (b.n - s.n) / b.n * 100, 10.1) END,
    CASE WHEN s.n > 0 AND g.n > 0 AND g.n > s.n THEN printf('gold has %d rows, more than silver''s %d', g.n, s.n) END), '') AS issues,
  {RUN_TS} AS run_timestamp
FROM b, s, g
UNION ALL
SELECT 'ohlcv_checksum', NULL, NULL, NULL, s.chk, g.chk,
  CASE WHEN s.chk IS NOT NULL AND g.chk IS NOT NULL AND s.chk <> 0 AND g.chk <> 0
        AND abs(s.chk - g.chk) / greatest(abs(s.chk), 1) > 0.001 THEN 'FAIL' ELSE 'PASS' END,
  CASE WHEN s.chk IS NOT NULL AND g.chk IS NOT NULL AND s.chk <> 0 AND g.chk <> 0
        AND abs(s.chk - g.chk) / greatest(abs(s.chk), 1) > 0.001
       THEN printf('checksum differs by %.4f%%', abs(s.chk - g.chk) / greatest(abs(s.chk), 1) * 100) END, {RUN_TS}
FROM s, g"""

COMPANY_CHANGE_LOG_SQL = "WITH " + COMPANY_SNAPSHOTS + "," + _history_from() + """,
pairs AS (
  SELECT symbol, effective_from AS changed_on,
    short_name, sector, industry, exchange, currency, country,
    lag(short_name) OVER w AS o_short_name, lag(sector) OVER w AS o_sector, lag(industry) OVER w AS o_industry,
    lag(exchange) OVER w AS o_exchange, lag(currency) OVER w AS o_currency, lag(country) OVER w AS o_country,
    lag(effective_from) OVER w AS prev_from
  FROM history WINDOW w AS (PARTITION BY symbol ORDER BY effective_from)
)
SELECT symbol, changed_on, attribute, old_value, new_value FROM (
  SELECT symbol, changed_on, 'short_name' AS attribute, o_short_name AS old_value, short_name AS new_value FROM pairs WHERE prev_from IS NOT NULL
  UNION ALL SELECT symbol, changed_on, 'sector', o_sector, sector FROM pairs WHERE prev_from IS NOT NULL
  UNION ALL SELECT symbol, changed_on, 'industry', o_industry, industry FROM pairs WHERE prev_from IS NOT NULL
  UNION ALL SELECT symbol, changed_on, 'exchange', o_exchange, exchange FROM pairs WHERE prev_from IS NOT NULL
  UNION ALL SELECT symbol, changed_on, 'currency', o_currency, currency FROM pairs WHERE prev_from IS NOT NULL
  UNION ALL SELECT symbol, changed_on, 'country', o_country, country FROM pairs WHERE prev_from IS NOT NULL
) WHERE old_value IS DISTINCT FROM new_value"""

SCD2_HISTORY_AUDIT_SQL = "WITH " + COMPANY_SNAPSHOTS + "," + _history_from() + """,
ordered AS (
  SELECT *, lag(effective_to) OVER (PARTITION BY symbol ORDER BY effective_from, effective_to NULLS LAST) AS prev_to,
         row_number() OVER (PARTITION BY symbol ORDER BY effective_from, effective_to NULLS LAST) AS n
  FROM history
),
nonempty AS (SELECT * FROM history WHERE effective_to IS NULL OR effective_to > effective_from),
ov AS (
  SELECT a.symbol, count(*) AS overlaps FROM nonempty a JOIN nonempty b
    ON a.symbol = b.symbol AND (a.effective_from, a.effective_to) < (b.effective_from, b.effective_to)
   AND a.effective_from < coalesce(b.effective_to, DATE '9999-12-31') AND b.effective_from < coalesce(a.effective_to, DATE '9999-12-31')
  GROUP BY a.symbol
)
SELECT o.symbol, count(*) AS versions, count(*) FILTER (WHERE is_current) AS current_versions,
  coalesce(any_value(ov.overlaps), 0) AS overlaps,
  count(*) FILTER (WHERE n > 1 AND effective_from IS DISTINCT FROM prev_to) AS gaps,
  min(effective_from) AS first_from, max(effective_from) AS last_from
FROM ordered o LEFT JOIN ov ON o.symbol = ov.symbol GROUP BY o.symbol"""

POINT_IN_TIME_SECTOR_SQL = "WITH " + DAILY + "," + COMPANY_SNAPSHOTS + "," + _history_from() + """,
pit AS (
  SELECT d.symbol, d.trade_date, d.close, d.daily_return, h.sector, h.industry, h.short_name, h.record_hash
  FROM daily d LEFT JOIN history h ON d.symbol = h.symbol AND h.effective_from <= d.trade_date
   AND (h.effective_to IS NULL OR d.trade_date < h.effective_to)
)
SELECT * FROM pit"""

SECTOR_DAILY_RETURNS_SQL = POINT_IN_TIME_SECTOR_SQL.replace("\nSELECT * FROM pit", """
SELECT trade_date, sector, count(*) AS symbols, avg(daily_return) AS mean_return,
  min(daily_return) AS min_return, max(daily_return) AS max_return
FROM pit WHERE sector IS NOT NULL AND daily_return IS NOT NULL GROUP BY trade_date, sector""")

SECTOR_LATEST_SUMMARY_SQL = GOLD_PORTFOLIO_ANALYTICS_SQL.replace("\nSELECT * FROM portfolio", """
SELECT sector, count(*) AS symbols, CAST(sum(market_cap) AS BIGINT) AS total_market_cap, avg(rsi_14) AS mean_rsi_14,
  avg(vol_30d) AS mean_vol_30d, count(*) FILTER (WHERE rsi_14 > 70) AS overbought, count(*) FILTER (WHERE rsi_14 < 30) AS oversold
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS rn FROM portfolio) WHERE rn = 1
GROUP BY sector""")

SYMBOL_LATEST_SNAPSHOT_SQL = GOLD_PORTFOLIO_ANALYTICS_SQL.replace("\nSELECT * FROM portfolio", """
SELECT symbol, trade_date, close, daily_return, vol_30d, rsi_14,
  CASE WHEN rsi_14 > 70 THEN 'overbought' WHEN rsi_14 < 30 THEN 'oversold' ELSE 'neutral' END AS signal,
  sector, CAST(DATE '2026-03-02' - trade_date AS INTEGER) AS lag_days
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS rn FROM portfolio
  WHERE trade_date < DATE '2026-03-02' AND symbol IN (SELECT symbol FROM universe WHERE added_on <= DATE '2026-03-02'
        AND (removed_on IS NULL OR removed_on > DATE '2026-03-02'))
) WHERE rn = 1""")

INGEST_RUN_SUMMARY_SQL = "WITH " + BRONZE_OBJECTS + """,
loads AS (SELECT load_date, count(*) AS files, count(DISTINCT path_symbol) AS symbols_landed FROM objects GROUP BY load_date),
landed AS (SELECT DISTINCT load_date, path_symbol AS symbol FROM objects WHERE path_symbol IS NOT NULL),
expected AS (
  SELECT l.load_date, u.symbol FROM loads l JOIN universe u
    ON u.added_on <= l.load_date AND (u.removed_on IS NULL OR u.removed_on > l.load_date)
)
SELECT l.load_date, l.files, l.symbols_landed,
  (SELECT count(*) FROM expected e WHERE e.load_date = l.load_date) AS symbols_expected,
  coalesce((SELECT list_sort(list(e.symbol)) FROM expected e WHERE e.load_date = l.load_date
            AND NOT EXISTS (SELECT 1 FROM landed x WHERE x.load_date = e.load_date AND x.symbol = e.symbol)), []::VARCHAR[]) AS missing_symbols,
  (SELECT count(*) FROM expected e WHERE e.load_date = l.load_date
     AND NOT EXISTS (SELECT 1 FROM landed x WHERE x.load_date = e.load_date AND x.symbol = e.symbol)) AS missing_count,
  coalesce((SELECT list_sort(list(x.symbol)) FROM landed x WHERE x.load_date = l.load_date
            AND x.symbol NOT IN (SELECT symbol FROM universe)), []::VARCHAR[]) AS unlisted_symbols
FROM loads l"""

COMPANY_INGEST_SUMMARY_SQL = """
WITH snaps AS (
  SELECT snapshot_date, count(*) AS n_rows, count(DISTINCT symbol) AS fetched,
    count(DISTINCT CASE WHEN shortName IS NULL AND trailingPegRatio IS NULL THEN symbol END) AS sparse
  FROM company_profiles GROUP BY snapshot_date
),
expected AS (
  SELECT s.snapshot_date, u.symbol FROM snaps s JOIN universe u
    ON CAST(u.added_on AS VARCHAR) <= s.snapshot_date AND (u.removed_on IS NULL OR CAST(u.removed_on AS VARCHAR) > s.snapshot_date)
)
SELECT s.snapshot_date,
  (SELECT count(*) FROM expected e WHERE e.snapshot_date = s.snapshot_date) AS expected,
  s.fetched,
  coalesce((SELECT list_sort(list(e.symbol)) FROM expected e WHERE e.snapshot_date = s.snapshot_date
     AND NOT EXISTS (SELECT 1 FROM company_profiles p WHERE p.snapshot_date = e.snapshot_date AND p.symbol = e.symbol)), []::VARCHAR[]) AS missing_symbols,
  s.sparse, s.n_rows - s.fetched AS surplus_rows
FROM snaps s"""

BAR_REVISIONS_SQL = "WITH " + TYPED_BARS + """,
valid AS (SELECT * FROM typed_bars WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND close > 0)
SELECT symbol, trade_date, count(DISTINCT load_date) AS loads,
  arg_min(load_date, (load_date, path)) AS first_load,
  arg_min(close, (load_date, path)) AS first_close,
  arg_max(close, (ingested_at IS NOT NULL, ingested_at, path)) AS final_close,
  arg_max(close, (ingested_at IS NOT NULL, ingested_at, path)) - arg_min(close, (load_date, path)) AS close_change,
  arg_max_null(volume, (ingested_at IS NOT NULL, ingested_at, path)) IS DISTINCT FROM arg_min_null(volume, (load_date, path)) AS volume_changed
FROM valid GROUP BY symbol, trade_date HAVING count(DISTINCT load_date) >= 2"""

SILVER_PARTITION_REFRESH_SQL = "WITH " + TYPED_BARS.replace("FROM bar_files\n)", "FROM bar_files WHERE TRY_CAST(regexp_extract(path, 'load=([^/]*)/', 1) AS DATE) <= DATE '2025-12-01'\n)", 1) + "," + _silver_from("typed_bars") + """
SELECT * FROM silver WHERE (year, month) IN (
  SELECT DISTINCT (year(file_date), month(file_date)) FROM typed_bars WHERE load_date = DATE '2025-12-01')"""

TICK_DAILY_VS_BARS_SQL = "WITH " + SILVER + "," + CLEAN_TICKS + """,
per_day AS (
  SELECT symbol, CAST(event_timestamp AS DATE) AS trade_date, arg_max(price, (event_timestamp, price)) AS tick_close,
    CAST(sum(volume) AS BIGINT) AS tick_volume
  FROM clean_ticks WHERE trade_condition = 'REGULAR' GROUP BY ALL
)
SELECT p.symbol, p.trade_date, p.tick_close, s.close AS bar_close, p.tick_close - s.close AS diff,
  (p.tick_close - s.close) / s.close AS rel_diff, p.tick_volume, s.volume AS bar_volume
FROM per_day p JOIN silver s ON p.symbol = s.symbol AND p.trade_date = s.trade_date"""

RETURN_CORRELATION_SQL = "WITH " + DAILY + """,
r AS (SELECT symbol, trade_date, daily_return FROM daily WHERE daily_return IS NOT NULL
      AND symbol IN (SELECT symbol FROM universe))
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS overlap,
  CASE WHEN stddev_samp(a.daily_return) > 0 AND stddev_samp(b.daily_return) > 0
       THEN corr(a.daily_return, b.daily_return) END AS corr
FROM r a JOIN r b ON a.trade_date = b.trade_date AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol HAVING count(*) >= 60"""

LATE_TICK_REPORT_SQL = """
WITH t AS (
  SELECT filename AS seq, file_row_number AS pos, symbol, timezone('UTC', event_timestamp) AS ev
  FROM read_parquet(getvariable('ticks_path'), filename = true, file_row_number = true)
),
p AS (SELECT *, max(ev) OVER (PARTITION BY seq ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS progress FROM t),
late AS (SELECT symbol, ev, (epoch_us(progress) - epoch_us(ev)) / 1000000.0 AS behind FROM p WHERE progress IS NOT NULL)
SELECT symbol, count(*) AS late_rows, max(behind) AS max_lateness_seconds, min(ev) AS first_late_event
FROM late WHERE behind > 600 GROUP BY symbol"""

REPLAYED_SILVER = TYPED_BARS + """,
runs AS (
  SELECT max(load_date) AS run_date FROM typed_bars WHERE load_date IS NOT NULL GROUP BY date_trunc('month', load_date)
),
run_silver AS (
  SELECT * FROM (
    SELECT r.run_date, t.*, row_number() OVER (PARTITION BY r.run_date, t.symbol, t.trade_date
                                            ORDER BY t.ingested_at DESC NULLS LAST, t.path DESC) AS rn
    FROM runs r JOIN typed_bars t ON t.load_date <= r.run_date
    WHERE t.symbol IS NOT NULL AND t.trade_date IS NOT NULL AND t.close > 0
  ) WHERE rn = 1
)"""

DQ_TREND_SQL = "WITH " + REPLAYED_SILVER + """,
agg AS (
  SELECT r.run_date, count(s.symbol) AS total,
    count(*) FILTER (WHERE s.symbol IS NOT NULL AND least(s.open, s.high, s.low, s.close) <= 0) AS n_range,
    count(*) FILTER (WHERE s.high < s.low) AS n_hl, max(s.trade_date) AS latest
  FROM runs r LEFT JOIN run_silver s ON r.run_date = s.run_date GROUP BY r.run_date
),
checks AS (
  SELECT run_date, 'completeness_silver.ohlcv_symbol' AS check_name, 0 AS rows_affected, 'PASS' AS status, total FROM agg
  UNION ALL SELECT run_date, 'completeness_silver.ohlcv_close', 0, 'PASS', total FROM agg
  UNION ALL SELECT run_date, 'completeness_silver.ohlcv_trade_date', 0, 'PASS', total FROM agg
  UNION ALL SELECT run_date, 'range_silver.ohlcv_positive_prices', n_range, CASE WHEN n_range = 0 THEN 'PASS' ELSE 'FAIL' END, total FROM agg
  UNION ALL SELECT run_date, 'integrity_silver.ohlcv_high_gte_low', n_hl, CASE WHEN n_hl = 0 THEN 'PASS' ELSE 'FAIL' END, total FROM agg
  UNION ALL SELECT run_date, 'freshness_silver.ohlcv', 0,
    CASE WHEN latest IS NOT NULL AND run_date - latest <= 3 THEN 'PASS' ELSE 'FAIL' END, total FROM agg
  UNION ALL SELECT run_date, 'duplicates_silver.ohlcv_symbol_trade_date', 0, 'PASS', total FROM agg
)
SELECT run_date, check_name, status, CAST(rows_affected AS BIGINT) AS rows_affected, CAST(total AS BIGINT) AS total_rows,
  CAST(lag(rows_affected) OVER w AS BIGINT) AS prev_rows_affected,
  avg(CASE WHEN status = 'PASS' THEN 1.0 ELSE 0.0 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pass_rate
FROM checks WINDOW w AS (PARTITION BY check_name ORDER BY run_date)"""

RECONCILIATION_TREND_SQL = "WITH " + REPLAYED_SILVER + """,
bronze AS (
  SELECT r.run_date, count(DISTINCT (t.path_symbol, t.file_date)) AS n
  FROM runs r JOIN typed_bars t ON t.load_date <= r.run_date GROUP BY r.run_date
),
silver_n AS (
  SELECT r.run_date, count(s.symbol) AS n,
    CAST(round(sum(CAST(s.close * s.volume AS DECIMAL(38, 6))) FILTER (WHERE s.volume IS NOT NULL), 2) AS DOUBLE) AS chk
  FROM runs r LEFT JOIN run_silver s ON r.run_date = s.run_date GROUP BY r.run_date
),
res AS (
  SELECT b.run_date, 'ohlcv' AS dataset,
    CASE WHEN s.n > 0 AND s.n > s.n THEN 'FAIL'
         WHEN b.n > 0 AND s.n > 0 AND (b.n - s.n) / b.n > 0.101 THEN 'WARN' ELSE 'PASS' END AS status,
    b.n AS bronze_count, s.n AS silver_count, s.n AS gold_count,
    CAST(NULL AS DOUBLE) AS silver_checksum, CAST(NULL AS DOUBLE) AS gold_checksum
  FROM bronze b JOIN silver_n s ON b.run_date = s.run_date
  UNION ALL
  SELECT run_date, 'ohlcv_checksum', 'PASS', NULL, NULL, NULL, chk, chk FROM silver_n
)
SELECT run_date, dataset, status, bronze_count, silver_count, gold_count, silver_checksum, gold_checksum,
  lag(status) OVER w AS prev_status,
  avg(CASE WHEN status = 'PASS' THEN 1.0 ELSE 0.0 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pass_rate
FROM res WINDOW w AS (PARTITION BY dataset ORDER BY run_date)"""

GOLD_INCREMENTAL_REFRESH_SQL = "WITH " + TYPED_BARS.replace(
    "FROM bar_files\n)", "FROM bar_files WHERE TRY_CAST(regexp_extract(path, 'load=([^/]*)/', 1) AS DATE) <= DATE '2026-02-27'\n)", 1
) + ",\n" + (
    _silver_from("typed_bars") + ROLLING.split(_silver_from("typed_bars"), 1)[1]
) + """,
starts AS (SELECT path_symbol AS symbol, min(file_date) AS d0 FROM typed_bars WHERE load_date = DATE '2026-02-27' GROUP BY path_symbol)
SELECT r.* FROM rolling r JOIN starts s ON r.symbol = s.symbol WHERE r.trade_date >= s.d0"""

ROLLING_BETA_SQL = "WITH " + DAILY + """,
j AS (
  SELECT d.symbol, d.trade_date,
    CASE WHEN d.daily_return IS NOT NULL AND i.daily_return IS NOT NULL THEN d.daily_return END AS x,
    CASE WHEN d.daily_return IS NOT NULL AND i.daily_return IS NOT NULL THEN i.daily_return END AS m
  FROM daily d LEFT JOIN (SELECT trade_date, daily_return FROM daily WHERE symbol = 'XQIDX') i ON d.trade_date = i.trade_date
),
s AS (
  SELECT symbol, trade_date, count(m) OVER w AS pairs, covar_samp(x, m) OVER w AS cov,
    var_samp(m) OVER w AS vm, var_samp(x) OVER w AS vx
  FROM j WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
)
SELECT symbol, trade_date, pairs,
  CASE WHEN pairs >= 2 AND vm > 0 THEN cov / vm END AS beta,
  CASE WHEN pairs >= 2 AND vm > 0 AND vx > 0 THEN cov / sqrt(vm * vx) END AS corr
FROM s"""

SECTOR_ROTATION_MONTHLY_SQL = SECTOR_EXPOSURE_SQL.replace("WITH ", "WITH exposure AS (WITH ", 1) + """),
monthly AS (
  SELECT CAST(year(trade_date) AS INTEGER) AS year, CAST(month(trade_date) AS INTEGER) AS month, sector,
    count(share) AS days, avg(share) AS mean_share
  FROM exposure GROUP BY ALL HAVING avg(share) IS NOT NULL
)
SELECT year, month, sector, days, mean_share,
  lag(mean_share) OVER (PARTITION BY sector ORDER BY year, month) AS prev_mean_share,
  mean_share - lag(mean_share) OVER (PARTITION BY sector ORDER BY year, month) AS share_change
FROM monthly"""

COMPANY_PROFILE_LANDING_SQL = """
SELECT symbol, shortName, longName, sector, industry, exchange, currency, country, state, city,
  fullTimeEmployees, marketCap, longBusinessSummary, website, ipoYear, snapshot_date, ingested_at,
  shortName IS NULL AND trailingPegRatio IS NULL AS is_sparse
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY TRY_CAST(ingested_at AS TIMESTAMP) DESC NULLS LAST,
                                ingested_at DESC NULLS LAST, snapshot_date DESC NULLS LAST) AS rn
  FROM company_profiles
) WHERE rn = 1"""


def _action_value(field: str) -> str:
    v = f"""json_extract(j, '$."' || list_filter(ks, lambda k: replace(lower(k), ' ', '_') = '{field}')[1] || '"')"""
    return f"""CASE WHEN json_type({v}) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
           OR regexp_full_match(json_extract_string({v}, '$'), '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')
         THEN TRY_CAST(trim(json_extract_string({v}, '$')) AS DOUBLE) END AS {field}"""


def _with_actions(source: str) -> str:
    """Typed raw bars of ``source`` with their dividends and splits, and the actions found in them."""
    typed = (
        TYPED_BARS.replace("FROM bar_files\n)", f"FROM {source}\n)")
        .replace("SELECT path, body, landed_at, ok,", f"SELECT path, body, landed_at, ok,\n    {_action_value('dividends')},\n    {_action_value('stock_splits')},")
        .replace("NOT ok AS is_corrupt", "dividends, stock_splits, NOT ok AS is_corrupt")
        .replace("volume, is_corrupt,", "volume, dividends, stock_splits, is_corrupt,")
    )

    def latest(field: str) -> str:
        return f"""
{field}_latest AS (
  SELECT symbol, trade_date, {field} FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC NULLS LAST, path DESC) AS rn
    FROM typed_bars WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND {field} >= 0 AND isfinite({field})
  ) WHERE rn = 1
)"""

    return typed + "," + latest("dividends") + "," + latest("stock_splits") + """,
actions AS (
  SELECT symbol, trade_date, CASE WHEN dividends > 0 THEN dividends END AS dividend,
         CASE WHEN stock_splits NOT IN (0, 1) THEN stock_splits END AS split_ratio
  FROM dividends_latest FULL JOIN stock_splits_latest USING (symbol, trade_date)
  WHERE dividends > 0 OR stock_splits NOT IN (0, 1)
)"""


BAR_CORPORATE_ACTIONS_SQL = "WITH " + _with_actions(
    "(SELECT * FROM bar_files UNION ALL BY NAME SELECT * FROM unadjusted_bar_files)") + "\nSELECT * FROM actions"

ADJUSTED_BAR_HISTORY_SQL = "WITH " + _with_actions("unadjusted_bar_files") + "," + _silver_from("typed_bars") + """,
factors AS (
  SELECT a.symbol, a.trade_date AS action_date, coalesce(a.split_ratio, 1) AS split,
    CASE WHEN a.dividend < b.close THEN 1 - a.dividend / b.close ELSE 1 END / coalesce(a.split_ratio, 1) AS price
  FROM actions a ASOF LEFT JOIN silver b ON a.symbol = b.symbol AND a.trade_date > b.trade_date
),
adjusted AS (
  SELECT s.symbol, s.trade_date, s.close AS traded_close, s.open, s.high, s.low, s.volume,
    coalesce(product(f.price), 1) AS p, coalesce(product(f.split), 1) AS v
  FROM silver s LEFT JOIN factors f ON f.symbol = s.symbol AND f.action_date > s.trade_date
  GROUP BY ALL
)
SELECT symbol, trade_date, open * p AS open, high * p AS high, low * p AS low, traded_close * p AS close,
  volume * v AS volume, traded_close,
  traded_close * p / lag(traded_close * p) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS daily_return
FROM adjusted"""

TICK_PUBLISH_REJECTS_SQL = """
WITH rejected AS (
  SELECT CAST(timezone('UTC', event_timestamp) AS DATE) AS date, list_filter([
    CASE WHEN price IS NULL THEN 'null_price' END, CASE WHEN bid IS NULL THEN 'null_bid' END,
    CASE WHEN ask IS NULL THEN 'null_ask' END, CASE WHEN volume IS NULL THEN 'null_volume' END,
    CASE WHEN exchange IS NULL THEN 'null_exchange' END, CASE WHEN trade_condition IS NULL THEN 'null_trade_condition' END,
    CASE WHEN trade_condition NOT IN ('REGULAR', 'EXTENDED_HOURS', 'AFTER_HOURS', 'PRE_MARKET') THEN 'unknown_trade_condition' END
  ], lambda r: r IS NOT NULL) AS reasons
  FROM ticks
),
days AS (SELECT date, count(*) AS day_rejected FROM rejected WHERE len(reasons) > 0 GROUP BY date)
SELECT date, reason, count(*) AS ticks, any_value(day_rejected) AS day_rejected
FROM (SELECT date, unnest(reasons) AS reason FROM rejected) JOIN days USING (date)
GROUP BY date, reason"""

# Follows each symbol row by row, carrying whether a trade is open.
RSI_SIGNAL_BACKTEST_SQL = "WITH RECURSIVE " + ROLLING + """,
signals AS MATERIALIZED (
  SELECT symbol, trade_date, close, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS n,
    CASE WHEN rsi_14 > 70 THEN 'overbought' WHEN rsi_14 < 30 THEN 'oversold' ELSE 'neutral' END AS signal
  FROM rolling
),
followed AS (
  SELECT symbol, n, trade_date, close, signal, signal = 'oversold' AS held, CAST(signal = 'oversold' AS INTEGER) AS trade, false AS sold
  FROM signals WHERE n = 15
  UNION ALL
  SELECT s.symbol, s.n, s.trade_date, s.close, s.signal,
    CASE WHEN f.held AND NOT f.sold THEN true ELSE s.signal = 'oversold' END,
    f.trade + CASE WHEN (f.held AND NOT f.sold) OR s.signal <> 'oversold' THEN 0 ELSE 1 END,
    f.held AND NOT f.sold AND s.signal = 'overbought'
  FROM followed f JOIN signals s ON s.symbol = f.symbol AND s.n = f.n + 1
)
SELECT symbol, min(trade_date) AS entry_date, arg_min(close, n) AS entry_close, max(trade_date) AS exit_date,
  arg_max(close, n) AS exit_close, count(*) - 1 AS bars_held, arg_max(close, n) / arg_min(close, n) - 1 AS trade_return,
  min(close) / arg_min(close, n) - 1 AS worst_return, NOT bool_or(sold) AS is_open
FROM followed WHERE held GROUP BY symbol, trade"""


def _gold_at(time: str) -> str:
    source = f"(SELECT * FROM bar_files WHERE timezone('UTC', landed_at) <= TIMESTAMP '{time}')"
    return "(WITH " + DAILY.replace("FROM bar_files\n)", f"FROM {source}\n)") + "\nSELECT * FROM daily)"


GOLD_VERSION_DIFF_SQL = f"""
WITH old AS {_gold_at('2026-02-20 23:59:59')}, new AS {_gold_at('2026-02-27 23:59:59')},
compared AS (
  SELECT n.symbol, n.trade_date, o.symbol IS NULL AS added, o.close AS old_close, n.close AS new_close,
    o.daily_return AS old_return, n.daily_return AS new_return,
    list_filter([
      CASE WHEN o.open IS DISTINCT FROM n.open THEN 'open' END, CASE WHEN o.high IS DISTINCT FROM n.high THEN 'high' END,
      CASE WHEN o.low IS DISTINCT FROM n.low THEN 'low' END, CASE WHEN o.close IS DISTINCT FROM n.close THEN 'close' END,
      CASE WHEN o.volume IS DISTINCT FROM n.volume THEN 'volume' END,
      CASE WHEN o.daily_return IS DISTINCT FROM n.daily_return THEN 'daily_return' END
    ], lambda c: c IS NOT NULL) AS differing
  FROM new n LEFT JOIN old o ON o.symbol = n.symbol AND o.trade_date = n.trade_date
)
SELECT symbol, trade_date, CASE WHEN added THEN 'added' ELSE 'revised' END AS change,
  CASE WHEN added THEN []::VARCHAR[] ELSE differing END AS changed_columns, old_close, new_close, old_return, new_return
FROM compared WHERE added OR len(differing) > 0"""

DAILY_RUN_REPORT_SQL = f"""
WITH checks AS ({DQ_SUITE_SILVER_SQL}), recon AS ({RECONCILIATION_RUN_SQL}),
checked AS ({DQ_QUARANTINE_SQL}), lost AS ({RECON_STRICT_SQL}),
counts AS (SELECT * FROM recon WHERE dataset = 'ohlcv')
SELECT {RUN_TS} AS run_timestamp, bronze_count, silver_count, gold_count,
  (SELECT count(*) FROM checked WHERE NOT is_valid) AS quarantined, (SELECT count(*) FROM lost) AS lost_keys,
  (SELECT count(*) FROM checks WHERE status = 'PASS') AS checks_passed,
  (SELECT count(*) FROM checks WHERE status <> 'PASS') AS checks_failed,
  (SELECT coalesce(list(check_name ORDER BY check_name), []) FROM checks WHERE status <> 'PASS') AS failed_checks,
  (SELECT CASE WHEN bool_or(status = 'FAIL') THEN 'FAIL' WHEN bool_or(status = 'WARN') THEN 'WARN' ELSE 'PASS' END FROM recon) AS recon_status,
  CASE WHEN bronze_count > 0 AND bronze_count = silver_count AND silver_count = gold_count THEN 'PASS' ELSE 'FAIL' END AS strict_status
FROM counts"""

WATCHLIST_INGEST_RUN_SQL = f"""
WITH checked AS ({DQ_QUARANTINE_SQL}),
profiles AS ({COMPANY_PROFILE_LANDING_SQL.replace("FROM company_profiles", "FROM (SELECT * FROM company_profiles WHERE snapshot_date <= '2026-03-02')")}),
landed AS (
  SELECT * FROM (
    SELECT path, path_symbol, file_date, row_number() OVER (PARTITION BY path_symbol, file_date ORDER BY load_date DESC, path DESC) AS rn
    FROM (SELECT path, {PATH_KEYS} FROM bar_files) WHERE load_date <= DATE '2026-03-02'
  ) WHERE rn = 1 AND file_date >= DATE '2026-03-02' - 365 AND file_date < DATE '2026-03-02'
),
bars AS (
  SELECT path_symbol AS symbol, count(*) AS n, min(file_date) AS first_date, max(file_date) AS last_date,
    count(*) FILTER (WHERE path IN (SELECT path FROM checked WHERE NOT is_valid)) AS bad
  FROM landed GROUP BY path_symbol
)
SELECT u.symbol,
  CASE WHEN b.symbol IS NOT NULL AND p.symbol IS NOT NULL THEN 'complete'
       WHEN b.symbol IS NULL AND p.symbol IS NULL THEN 'failed' ELSE 'partial' END AS status,
  coalesce(b.n, 0) AS bars_landed, b.first_date, b.last_date, coalesce(b.bad, 0) AS bars_quarantined,
  TRY_CAST(p.ingested_at AS TIMESTAMP) AS profile_ingested_at
FROM universe u LEFT JOIN bars b ON b.symbol = u.symbol LEFT JOIN profiles p ON p.symbol = u.symbol
WHERE u.added_on <= DATE '2026-03-02' AND (u.removed_on IS NULL OR u.removed_on > DATE '2026-03-02')"""

BAR_VERSION_HISTORY_SQL = "WITH " + TYPED_BARS + """,
ranked AS (
  SELECT *, struct_pack(i := coalesce(ingested_at, TIMESTAMP '0001-01-01'), p := path) AS place
  FROM typed_bars WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND close > 0
),
winners AS (
  SELECT * FROM (
    SELECT *, max(place) OVER (PARTITION BY symbol, trade_date ORDER BY landed_at) AS so_far FROM ranked
  ) WHERE place = so_far
)
SELECT symbol, trade_date, landed_at AS known_from,
  lead(landed_at) OVER (PARTITION BY symbol, trade_date ORDER BY landed_at) AS known_to,
  open, high, low, close, volume, ingested_at, path
FROM winners"""

_WITHOUT_LATE = _history_from("WHERE snapshot_date <> DATE '2025-09-02'").replace("starts", "starts_before").replace("history AS", "history_before AS")

COMPANY_HISTORY_LATE_SNAPSHOT_SQL = "WITH " + COMPANY_SNAPSHOTS + "," + _history_from() + "," + _WITHOUT_LATE + """
SELECT a.*, CASE WHEN b.symbol IS NULL THEN 'added' WHEN b IS DISTINCT FROM a THEN 'changed' ELSE 'kept' END AS effect
FROM history a LEFT JOIN history_before b ON a.symbol = b.symbol AND a.effective_from = b.effective_from
UNION ALL
SELECT b.*, 'removed' FROM history_before b ANTI JOIN history a ON a.symbol = b.symbol AND a.effective_from = b.effective_from"""

BAR_LAYER_AUDIT_SQL = "WITH " + SILVER + """,
latest AS (
  SELECT path_symbol AS symbol, file_date AS trade_date, open, high, low, close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY path_symbol, file_date ORDER BY load_date DESC NULLS LAST, path DESC) AS rn
    FROM typed_bars WHERE path_symbol IS NOT NULL AND file_date IS NOT NULL
  ) WHERE rn = 1
),
compared AS (
  SELECT coalesce(r.symbol, s.symbol) AS symbol, coalesce(r.trade_date, s.trade_date) AS trade_date,
    CASE WHEN s.symbol IS NULL THEN 'lost' WHEN r.symbol IS NULL THEN 'extra' ELSE 'changed' END AS difference,
    CASE WHEN s.symbol IS NULL OR r.symbol IS NULL THEN []::VARCHAR[] ELSE list_filter([
      CASE WHEN r.open IS DISTINCT FROM s.open THEN 'open' END, CASE WHEN r.high IS DISTINCT FROM s.high THEN 'high' END,
      CASE WHEN r.low IS DISTINCT FROM s.low THEN 'low' END, CASE WHEN r.close IS DISTINCT FROM s.close THEN 'close' END,
      CASE WHEN r.volume IS DISTINCT FROM s.volume THEN 'volume' END], lambda c: c IS NOT NULL) END AS changed_columns,
    r.close AS raw_close, s.close AS silver_close
  FROM latest r FULL JOIN silver s ON r.symbol = s.symbol AND r.trade_date = s.trade_date
)
SELECT * FROM compared WHERE difference <> 'changed' OR len(changed_columns) > 0"""

INGEST_REPAIR_PLAN_SQL = "WITH " + SILVER + "," + BRONZE_OBJECTS + """,
cal AS (
  SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS place FROM (SELECT DISTINCT trade_date FROM silver)
  WHERE trade_date >= DATE '2026-03-02' - INTERVAL 365 DAY AND trade_date < DATE '2026-03-02'
),
missing AS (
  SELECT u.symbol, c.trade_date, c.place - row_number() OVER (PARTITION BY u.symbol ORDER BY c.place) AS run,
    EXISTS (SELECT 1 FROM objects o WHERE o.path_symbol = u.symbol AND o.file_date = c.trade_date) AS rejected
  FROM universe u CROSS JOIN cal c
  WHERE u.added_on <= DATE '2026-03-02' AND (u.removed_on IS NULL OR u.removed_on > DATE '2026-03-02')
    AND NOT EXISTS (SELECT 1 FROM silver s WHERE s.symbol = u.symbol AND s.trade_date = c.trade_date)
)
SELECT symbol, min(trade_date) AS start_date, CAST(max(trade_date) + INTERVAL 1 DAY AS DATE) AS end_date,
  count(*) AS missing_days, count(*) FILTER (WHERE rejected) AS rejected_days
FROM missing GROUP BY symbol, run"""

PORTFOLIO_RISK_CONTRIBUTIONS_SQL = "WITH " + DAILY + "," + COMPANY_SNAPSHOTS + "," + _history_from() + """,
dates AS (SELECT DISTINCT trade_date FROM daily WHERE trade_date < DATE '2026-03-02' ORDER BY trade_date DESC LIMIT 252),
members AS (
  SELECT symbol, market_cap, market_cap / sum(market_cap) OVER () AS weight FROM history
  WHERE is_current AND market_cap > 0
    AND symbol IN (SELECT symbol FROM universe WHERE added_on <= DATE '2026-03-02' AND (removed_on IS NULL OR removed_on > DATE '2026-03-02'))
    AND symbol IN (SELECT symbol FROM daily WHERE daily_return IS NOT NULL AND trade_date IN (FROM dates))
),
filled AS (
  SELECT m.*, trade_date, coalesce(d.daily_return, 0) AS r FROM members m CROSS JOIN dates LEFT JOIN daily d USING (symbol, trade_date)
),
whole AS (SELECT trade_date, sum(weight * r) AS p FROM filled GROUP BY trade_date)
SELECT symbol, market_cap, weight, stddev_samp(r) * sqrt(252) AS volatility,
  CASE WHEN var_samp(p) > 0 THEN weight * covar_samp(r, p) / var_samp(p) END AS risk_share,
  stddev_samp(p) * sqrt(252) AS portfolio_volatility
FROM filled JOIN whole USING (trade_date) GROUP BY symbol, market_cap, weight"""
