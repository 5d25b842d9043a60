"""Reference SQL (DuckDB dialect) stating what the table-level queries return.

Each constant is one query over the stored tables registered as views under their own names.
They are written independently of the Spark plans, with exact integer arithmetic for every
rounding, and serve as tests of the DataFrame jobs. The run clock is the default one of
``marketlake.plans.runs``.
"""

from __future__ import annotations

NOW = "TIMESTAMP '2026-01-02 09:00:00'"

# Unicode white space at either end of a text.
_TRIM = r"regexp_replace({x}, '^[\s\p{{Z}}\x{{0b}}\x{{1c}}-\x{{1f}}\x{{85}}]+|[\s\p{{Z}}\x{{0b}}\x{{1c}}-\x{{1f}}\x{{85}}]+$', '', 'g')"


def _num_text(x: str) -> str:
    return _TRIM.format(x=f"replace(replace({x}, ',', ''), 'N/A', '')")


def _ratio(x: str) -> str:
    t = _num_text(x)
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN "
            f"(SELECT CASE WHEN abs(r) < 100000000 THEN r::DECIMAL(10,2) END FROM "
            f"(SELECT round(TRY_CAST({t} AS DECIMAL(38,12)), 2) AS r)) END)")


def _whole(x: str) -> str:
    t = _num_text(x)
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN "
            f"TRY_CAST(trunc(TRY_CAST({t} AS DECIMAL(38,6))) AS BIGINT) END)")


LATEST_SNAPSHOT_SQL = """
SELECT stock_code, id, stock_name, market_type, roe, per, pbr, market_cap, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY ingested_at DESC, id DESC) AS rn
      FROM listing_snapshots WHERE stock_code IS NOT NULL)
WHERE rn = 1
"""

ONE_SECTOR_PER_STOCK_SQL = """
SELECT stock_code, min(sector_name) AS sector, count(DISTINCT sector_name)::INTEGER AS sectors
FROM sector_memberships GROUP BY stock_code
"""

CLEAN_NUMERIC_SQL = f"""
SELECT DISTINCT id, {_ratio('roe')} AS roe, {_ratio('per')} AS per, {_ratio('pbr')} AS pbr,
       {_whole('market_cap')} AS market_cap
FROM listing_snapshots
"""

_DIM_CORE = f"""
latest AS ({LATEST_SNAPSHOT_SQL}),
dim_core AS (
  SELECT stock_code, stock_name, market_type, {_ratio('roe')} AS roe, {_ratio('per')} AS per,
         {_ratio('pbr')} AS pbr, {_whole('market_cap')} AS market_cap
  FROM latest)"""

BUILD_DIM_STOCK_SQL = f"""
WITH {_DIM_CORE},
sec AS (SELECT stock_code, min(sector_name) AS sector FROM sector_memberships GROUP BY stock_code)
SELECT d.stock_code, d.stock_name, d.market_type, s.sector, d.roe, d.per, d.pbr, d.market_cap,
       {NOW} AS updated_at
FROM dim_core d LEFT JOIN sec s USING (stock_code)
"""

LATEST_BARS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY stock_code, trade_date ORDER BY ingested_at DESC, id DESC) AS rn,
         count(DISTINCT id) OVER (PARTITION BY stock_code, trade_date) AS n_ids
  FROM price_fetches)
SELECT stock_code, trade_date, id, ingested_at, open, high, low, close, volume, source,
       n_ids::INTEGER AS versions
FROM ranked WHERE rn = 1
"""

_FACT = """
newest AS (
  SELECT stock_code, trade_date, open, high, low, close, volume
  FROM (SELECT *, row_number() OVER (PARTITION BY stock_code, trade_date ORDER BY ingested_at DESC, id DESC) AS rn
        FROM price_fetches) WHERE rn = 1),
lagged AS (
  SELECT *, lag(close) OVER (PARTITION BY stock_code ORDER BY trade_date) AS prev FROM newest),
fact AS (
  SELECT stock_code, trade_date, open, high, low, close, volume,
         CASE WHEN prev > 0 AND close IS NOT NULL THEN
           TRY_CAST(CAST(sign(close::HUGEINT - prev)
                         * ((abs(close::HUGEINT - prev) * 20000 + prev) // (2 * prev::HUGEINT))
                    AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4))
         END AS change_rate
  FROM lagged)"""

BUILD_FACT_DAILY_PRICE_SQL = f"""
WITH {_FACT}
SELECT * FROM fact
"""


def _mean(x: str) -> str:
    s = f"sum(CAST({x} * 100 AS HUGEINT))"
    n = f"count({x})"
    return (f"CASE WHEN {n} > 0 THEN CAST(CAST(sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) "
            f"AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END")


_SUMMARY_AGGS = f"""
  count(DISTINCT stock_code)::INTEGER AS total_stocks,
  {_mean('per')} AS avg_per, {_mean('pbr')} AS avg_pbr, {_mean('roe')} AS avg_roe,
  sum(volume)::BIGINT AS total_volume, sum(market_cap)::BIGINT AS total_market_cap"""

BUILD_MARKET_SUMMARY_SQL = f"""
WITH {_FACT}, {_DIM_CORE}
SELECT trade_date, market_type, {_SUMMARY_AGGS}, {NOW} AS updated_at
FROM fact JOIN dim_core USING (stock_code)
WHERE market_type IS NOT NULL
GROUP BY trade_date, market_type
"""

SECTOR_DAILY_SUMMARY_SQL = f"""
WITH {_FACT}, {_DIM_CORE},
sec AS (SELECT stock_code, min(sector_name) AS sector FROM sector_memberships GROUP BY stock_code),
dim AS (SELECT d.*, s.sector FROM dim_core d LEFT JOIN sec s USING (stock_code))
SELECT trade_date, sector, {_SUMMARY_AGGS}
FROM fact JOIN dim USING (stock_code)
WHERE sector IS NOT NULL
GROUP BY trade_date, sector
"""

FACT_WITH_STOCK_SQL = f"""
WITH {_FACT}, {_DIM_CORE},
sec AS (SELECT stock_code, min(sector_name) AS sector FROM sector_memberships GROUP BY stock_code)
SELECT f.stock_code, f.trade_date, f.close, f.volume, f.change_rate, d.stock_name, d.market_type, s.sector
FROM fact f JOIN dim_core d USING (stock_code) LEFT JOIN sec s USING (stock_code)
"""

ORPHAN_BARS_SQL = f"""
WITH {_FACT}, {_DIM_CORE}
SELECT f.stock_code,
       CASE WHEN d.stock_code IS NULL THEN 'unknown_stock' ELSE 'no_market' END AS reason,
       count(*)::BIGINT AS bars, min(f.trade_date) AS first_date, max(f.trade_date) AS last_date
FROM fact f LEFT JOIN dim_core d USING (stock_code)
WHERE d.stock_code IS NULL OR d.market_type IS NULL
GROUP BY f.stock_code, reason
"""

STALE_LISTINGS_SQL = f"""
WITH latest AS ({LATEST_SNAPSHOT_SQL}),
crawls AS (SELECT DISTINCT CAST(ingested_at AS DATE) AS d FROM listing_snapshots)
SELECT l.stock_code, l.stock_name, l.ingested_at AS last_seen,
       (SELECT count(*) FROM crawls c WHERE c.d > CAST(l.ingested_at AS DATE))::INTEGER AS crawls_missed
FROM latest l
WHERE CAST(l.ingested_at AS DATE) < (SELECT max(d) FROM crawls)
"""

PRICE_REVISIONS_SQL = """
WITH keyed AS (
  SELECT stock_code, trade_date,
         count(DISTINCT (open, high, low, close, volume)) AS n,
         arg_min({'c': close}, (ingested_at, id)).c AS first_close, min(ingested_at) AS first_ingested_at,
         arg_max({'c': close}, (ingested_at, id)).c AS last_close, max(ingested_at) AS last_ingested_at
  FROM price_fetches GROUP BY stock_code, trade_date)
SELECT stock_code, trade_date, n::INTEGER AS versions, first_close, last_close,
       first_ingested_at, last_ingested_at
FROM keyed WHERE n >= 2
"""

QUALITY_GATE_SQL = """
SELECT CAST(checked_at AS DATE) AS check_date, table_name, count(*)::INTEGER AS checks,
       bool_and(coalesce(status = 'PASS', false)) AS passed,
       coalesce(list_sort(list(DISTINCT check_name) FILTER (WHERE NOT coalesce(status = 'PASS', false))),
                []::VARCHAR[]) AS failed_checks
FROM check_log WHERE checked_at IS NOT NULL
GROUP BY 1, 2
"""

def nan(x: str) -> str:
    """NaN test that also catches NaN payloads DuckDB's ``isnan`` does not report."""
    return f"(isnan({x}) OR lower(CAST({x} AS VARCHAR)) LIKE '%nan%')"


_FLAT = f"""
dated AS (
  SELECT *, CASE WHEN regexp_matches(ts, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ]|$)')
                 THEN TRY_CAST(substr(ts, 1, 10) AS DATE) END AS trade_date
  FROM downloaded_bars),
flagged AS (
  SELECT *, CASE WHEN trade_date IS NULL THEN 'bad_ts'
                 WHEN Open IS NULL OR High IS NULL OR Low IS NULL OR Close IS NULL OR Volume IS NULL
                   OR {nan('Open')} OR {nan('High')} OR {nan('Low')} OR {nan('Close')} OR {nan('Volume')}
                 THEN 'missing_value' END AS reason
  FROM dated)"""

BARS_FROM_FLAT_SQL = f"""
WITH {_FLAT}
SELECT ticker, split_part(ticker, '.', 1) AS stock_code, trade_date,
       TRY_CAST(trunc(Open) AS BIGINT) AS open, TRY_CAST(trunc(High) AS BIGINT) AS high, TRY_CAST(trunc(Low) AS BIGINT) AS low,
       TRY_CAST(trunc(Close) AS BIGINT) AS close, TRY_CAST(trunc(Volume) AS BIGINT) AS volume, fetched_at
FROM flagged WHERE reason IS NULL
"""

PRICE_REJECTS_SQL = f"""
WITH {_FLAT}
SELECT ticker, ts, fetched_at, reason FROM flagged WHERE reason IS NOT NULL
"""

TRAILING_BARS_SQL = f"""
WITH {_FLAT},
per_date AS (
  SELECT ticker, CAST(fetched_at AS DATE) AS run_date, trade_date, count(*)::BIGINT AS rows
  FROM dated WHERE trade_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT ticker, run_date, trade_date, rows FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, run_date ORDER BY trade_date DESC) AS rk FROM per_date)
WHERE rk <= 5
"""

_TICKER = "stock_code || CASE WHEN market_type = 'KOSPI' THEN '.KS' ELSE '.KQ' END"

TARGET_UNIVERSE_SQL = f"""
WITH {_DIM_CORE}
SELECT stock_code, market_type, market_cap, {_TICKER} AS ticker, rk::INTEGER AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY market_cap DESC NULLS LAST, stock_code) AS rk FROM dim_core)
WHERE rk <= 100
"""

TARGET_UNIVERSE_FALLBACK_SQL = f"""
SELECT stock_code, market_type, {_TICKER} AS ticker FROM default_universe
"""

INGEST_DAILY_BARS_SQL = f"""
WITH {_DIM_CORE}, {_FLAT},
ranked_dim AS (
  SELECT stock_code, market_type FROM (
    SELECT *, row_number() OVER (ORDER BY market_cap DESC NULLS LAST, stock_code) AS rk FROM dim_core)
  WHERE rk <= 100),
universe AS (
  SELECT stock_code, {_TICKER} AS ticker FROM ranked_dim
  UNION ALL
  SELECT stock_code, {_TICKER} AS ticker FROM default_universe WHERE NOT EXISTS (SELECT 1 FROM dim_core)),
picked AS (
  SELECT f.*, u.stock_code AS code FROM flagged f JOIN universe u ON f.ticker = u.ticker),
run_dates AS (
  SELECT ticker, rd, trade_date FROM (
    SELECT ticker, rd, trade_date, row_number() OVER (PARTITION BY ticker, rd ORDER BY trade_date DESC) AS rk
    FROM (SELECT DISTINCT ticker, CAST(fetched_at AS DATE) AS rd, trade_date FROM picked
          WHERE trade_date IS NOT NULL))
  WHERE rk <= 5)
SELECT p.code AS stock_code, p.trade_date, TRY_CAST(trunc(Open) AS BIGINT) AS open, TRY_CAST(trunc(High) AS BIGINT) AS high,
       TRY_CAST(trunc(Low) AS BIGINT) AS low, TRY_CAST(trunc(Close) AS BIGINT) AS close, TRY_CAST(trunc(Volume) AS BIGINT) AS volume,
       'primary' AS source, p.fetched_at AS ingested_at
FROM picked p JOIN run_dates r
  ON p.ticker = r.ticker AND CAST(p.fetched_at AS DATE) = r.rd AND p.trade_date = r.trade_date
WHERE p.reason IS NULL
"""

_DIM_FULL = f"""
WITH {_DIM_CORE},
sec AS (SELECT stock_code, min(sector_name) AS sector FROM sector_memberships GROUP BY stock_code),
dim AS (SELECT d.stock_code, d.stock_name, d.market_type, s.sector, d.roe, d.per, d.pbr,
               d.market_cap, {NOW} AS updated_at
        FROM dim_core d LEFT JOIN sec s USING (stock_code))"""

LIST_STOCKS_SQL = f"""
{_DIM_FULL}
SELECT stock_code, stock_name, market_type, sector, roe::DOUBLE AS roe, per::DOUBLE AS per,
       pbr::DOUBLE AS pbr, market_cap, updated_at
FROM dim ORDER BY market_cap DESC NULLS LAST, stock_code LIMIT 50
"""

GET_STOCK_SQL = f"""
{_DIM_FULL}
SELECT stock_code, stock_name, market_type, sector, roe::DOUBLE AS roe, per::DOUBLE AS per,
       pbr::DOUBLE AS pbr, market_cap, updated_at
FROM dim WHERE stock_code = '000011'
"""

STOCK_PRICES_SQL = f"""
WITH {_FACT}
SELECT stock_code, trade_date, open, high, low, close, volume, change_rate::DOUBLE AS change_rate
FROM fact WHERE stock_code = '000011' ORDER BY trade_date DESC LIMIT 30
"""

MARKET_SUMMARIES_SQL = f"""
WITH s AS ({BUILD_MARKET_SUMMARY_SQL})
SELECT trade_date, market_type, total_stocks, avg_per::DOUBLE AS avg_per, avg_pbr::DOUBLE AS avg_pbr,
       avg_roe::DOUBLE AS avg_roe, total_volume, total_market_cap, updated_at
FROM s ORDER BY trade_date DESC, market_type LIMIT 10
"""

QUALITY_LOGS_SQL = """
SELECT * FROM check_log ORDER BY checked_at DESC NULLS LAST, id DESC LIMIT 20
"""

CONTRACT_VIOLATIONS_SQL = f"""
{_DIM_FULL}
SELECT 'stock_code_null' AS rule, count(*) FILTER (WHERE stock_code IS NULL)::BIGINT AS violations FROM dim
UNION ALL SELECT 'stock_name_null', count(*) FILTER (WHERE stock_name IS NULL) FROM dim
UNION ALL SELECT 'stock_code_too_long', count(*) FILTER (WHERE length(stock_code) > 10) FROM dim
UNION ALL SELECT 'stock_name_too_long', count(*) FILTER (WHERE length(stock_name) > 100) FROM dim
UNION ALL SELECT 'market_type_too_long', count(*) FILTER (WHERE length(market_type) > 10) FROM dim
UNION ALL SELECT 'sector_too_long', count(*) FILTER (WHERE length(sector) > 100) FROM dim
UNION ALL SELECT 'stock_code_duplicate', count(*) FROM (SELECT stock_code FROM dim GROUP BY 1 HAVING count(*) > 1)
"""


def _ratio_text(nulls: str, total: str) -> str:
    return f"CASE WHEN {total} = 0 THEN '0.0000' ELSE printf('%.4f', {nulls} / {total}) END"


def _check_row(name: str, table: str, kind: str, status: str, expected: str, actual: str) -> str:
    return (f"SELECT '{name}' AS check_name, '{table}' AS table_name, '{kind}' AS check_type, "
            f"{status} AS status, '{expected}' AS expected_value, {actual} AS actual_value, "
            f"'' AS details, {NOW} AS checked_at")


def _null_check(table: str, column: str) -> str:
    nulls = f"(SELECT count(*) FILTER (WHERE {column} IS NULL) FROM {table})"
    total = f"(SELECT count(*) FROM {table})"
    status = f"CASE WHEN {nulls} <= 0.1 * {total} THEN 'PASS' ELSE 'FAIL' END"
    return _check_row(f"{table}_{column}_null_ratio", table, "null_ratio", status, "<= 0.1",
                      _ratio_text(nulls, total))


def _count_check(table: str, min_rows: int) -> str:
    total = f"(SELECT count(*) FROM {table})"
    status = f"CASE WHEN {total} >= {min_rows} THEN 'PASS' ELSE 'FAIL' END"
    return _check_row(f"{table}_row_count", table, "row_count", status, f">= {min_rows}",
                      f"CAST({total} AS VARCHAR)")


def _fresh_check(table: str, column: str, hours: int) -> str:
    newest = f"(SELECT max({column}) FROM {table})"
    age = f"(epoch_us({NOW}) - epoch_us({newest})) / 3.6e9"
    status = (f"CASE WHEN {newest} IS NULL THEN 'FAIL' WHEN {age} <= {hours} THEN 'PASS' "
              f"ELSE 'WARN' END")
    actual = f"CASE WHEN {newest} IS NULL THEN 'no data' ELSE printf('%.1fh', {age}) END"
    return _check_row(f"{table}_freshness", table, "freshness", status, f"<= {hours}h", actual)


LISTING_QUALITY_SUITE_SQL = "\nUNION ALL\n".join([
    _count_check("listing_snapshots", 100), _null_check("listing_snapshots", "stock_name"),
    _null_check("listing_snapshots", "market_type")])

PRICE_QUALITY_SUITE_SQL = "\nUNION ALL\n".join([
    _count_check("price_fetches", 10), _null_check("price_fetches", "close"),
    _fresh_check("price_fetches", "ingested_at", 48)])

CHECK_ROW_COUNT_SQL = _count_check("price_fetches", 10)
CHECK_NULL_RATIO_SQL = _null_check("price_fetches", "close")
CHECK_FRESHNESS_SQL = _fresh_check("price_fetches", "ingested_at", 48)

SUMMARY_QUALITY_SUITE_SQL = f"""
WITH s AS ({BUILD_MARKET_SUMMARY_SQL})
SELECT 'market_summary_row_count' AS check_name, 'market_summary' AS table_name,
       'row_count' AS check_type, CASE WHEN count(*) >= 1 THEN 'PASS' ELSE 'FAIL' END AS status,
       '>= 1' AS expected_value, CAST(count(*) AS VARCHAR) AS actual_value, '' AS details,
       {NOW} AS checked_at
FROM s
"""

# The default cutoff between stored history and a newly landed batch.
CUTOFF = "TIMESTAMP '2025-07-01 00:00:00'"


def _fact_over(source: str) -> str:
    """The fact CTEs with ``price_fetches`` replaced by ``source``."""
    return _FACT.replace("FROM price_fetches)", f"FROM {source})")


REFRESH_FACT_INCREMENTAL_SQL = BUILD_FACT_DAILY_PRICE_SQL

DAILY_SUMMARY_REFRESH_SQL = BUILD_MARKET_SUMMARY_SQL

REPLACE_TRADE_DATES_SQL = f"""
WITH old_rows AS (SELECT * FROM price_fetches WHERE ingested_at < {CUTOFF}),
new_rows AS (SELECT * FROM price_fetches WHERE ingested_at >= {CUTOFF}),
old AS (WITH {_fact_over('old_rows')} SELECT * FROM fact),
new AS (WITH {_fact_over('new_rows')} SELECT * FROM fact)
SELECT * FROM old WHERE trade_date NOT IN (SELECT trade_date FROM new)
UNION ALL
SELECT * FROM new
"""

APPLY_PRICE_CORRECTIONS_SQL = f"""
WITH old_rows AS (SELECT * FROM price_fetches WHERE ingested_at < {CUTOFF}),
before AS (WITH {_fact_over('old_rows')} SELECT * FROM fact),
after AS (WITH {_FACT} SELECT * FROM fact)
SELECT a.*, CASE WHEN b.stock_code IS NULL THEN 'new' ELSE 'revised' END AS change
FROM after a LEFT JOIN before b USING (stock_code, trade_date)
WHERE b.stock_code IS NULL
   OR a.open IS DISTINCT FROM b.open OR a.high IS DISTINCT FROM b.high
   OR a.low IS DISTINCT FROM b.low OR a.close IS DISTINCT FROM b.close
   OR a.volume IS DISTINCT FROM b.volume OR a.change_rate IS DISTINCT FROM b.change_rate
"""

REFRESH_SUMMARY_DATES_SQL = f"""
WITH s AS ({BUILD_MARKET_SUMMARY_SQL})
SELECT * FROM s
WHERE trade_date IN (SELECT trade_date FROM price_fetches WHERE ingested_at >= {CUTOFF})
"""

APPEND_RAW_BATCH_SQL = f"""
WITH batch AS ({INGEST_DAILY_BARS_SQL})
SELECT count(*)::BIGINT AS rows_inserted FROM batch
"""

# The price run lands the universe's bars stamped with the run clock, so they are newer than
# every stored row; among them the latest fetch of a key wins.
DAILY_PRICE_REFRESH_SQL = f"""
WITH batch AS ({INGEST_DAILY_BARS_SQL}),
combined AS (
  SELECT stock_code, trade_date, open, high, low, close, volume, 1 AS is_new,
         ingested_at AS k1, 0::BIGINT AS k2 FROM batch
  UNION ALL
  SELECT stock_code, trade_date, open, high, low, close, volume, 0, ingested_at, id FROM price_fetches),
newest AS (
  SELECT stock_code, trade_date, open, high, low, close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY stock_code, trade_date ORDER BY is_new DESC, k1 DESC, k2 DESC) AS rn
    FROM combined) WHERE rn = 1),
lagged AS {_FACT.split("lagged AS", 1)[1]}
SELECT * FROM fact
"""

FACT_GAPS_SQL = """
WITH bars AS (SELECT DISTINCT stock_code, trade_date FROM price_fetches),
days AS (SELECT trade_date, count(*) AS other_stocks FROM bars GROUP BY trade_date),
spans AS (SELECT stock_code, min(trade_date) AS a, max(trade_date) AS b FROM bars GROUP BY stock_code)
SELECT s.stock_code, d.trade_date, d.other_stocks
FROM spans s JOIN days d ON d.trade_date BETWEEN s.a AND s.b
WHERE NOT EXISTS (SELECT 1 FROM bars b WHERE b.stock_code = s.stock_code AND b.trade_date = d.trade_date)
"""

WEEKLY_MONTHLY_BARS_SQL = f"""
WITH {_FACT},
used AS (
  SELECT *, unnest(['week', 'month']) AS period FROM fact WHERE open > 0 AND high > 0 AND low > 0 AND close > 0),
rolled AS (
  SELECT stock_code, period, date_trunc(period, trade_date)::DATE AS period_start,
         arg_min(open, trade_date) AS open, max(high) AS high, min(low) AS low, arg_max(close, trade_date) AS close,
         sum(volume)::BIGINT AS volume, count(*)::INTEGER AS days
  FROM used GROUP BY ALL),
changed AS (
  SELECT *, lag(close) OVER (PARTITION BY stock_code, period ORDER BY period_start) AS prev FROM rolled)
SELECT * EXCLUDE (prev),
       TRY_CAST(CAST(sign(close::HUGEINT - prev)
                     * ((abs(close::HUGEINT - prev) * 20000 + prev) // (2 * prev::HUGEINT))
                AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) AS change_rate
FROM changed
"""

QUARANTINE_IMPOSSIBLE_BARS_SQL = f"""
WITH {_FACT},
judged AS (
  SELECT stock_code, trade_date, open, high, low, close, volume, list_filter([
    CASE WHEN close < low OR close > high THEN 'close_outside_range' END,
    CASE WHEN high < low THEN 'high_below_low' END,
    CASE WHEN least(open, high, low, close, volume) < 0 THEN 'negative_value' END,
    CASE WHEN open < low OR open > high THEN 'open_outside_range' END], lambda x: x IS NOT NULL) AS reasons
  FROM fact)
SELECT * FROM judged WHERE len(reasons) > 0
"""

COMPACT_LANDED_PRICES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id) AS copy,
         rank() OVER (PARTITION BY stock_code, trade_date ORDER BY ingested_at DESC, id DESC) AS version
  FROM price_fetches)
SELECT * EXCLUDE (copy, version) FROM ranked
WHERE copy = 1 AND (ingested_at >= TIMESTAMP '2025-07-01' OR version = 1)
"""

# At every moment when any crawl landed: the newest listing row and the newest whole sector crawl.
_HISTORY = f"""
listed AS (
  SELECT stock_code, ingested_at AS since, stock_name, market_type, {_ratio('roe')} AS roe, {_ratio('per')} AS per,
         {_ratio('pbr')} AS pbr, {_whole('market_cap')} AS market_cap
  FROM (SELECT *, row_number() OVER (PARTITION BY stock_code, ingested_at ORDER BY id DESC) AS rn
        FROM listing_snapshots WHERE stock_code IS NOT NULL) WHERE rn = 1),
crawls AS (SELECT DISTINCT ingested_at AS crawl FROM sector_crawls),
sectors AS (SELECT stock_code, ingested_at AS crawl, min(sector_name) AS sector FROM sector_crawls GROUP BY ALL),
moments AS (
  SELECT stock_code, since FROM listed
  UNION SELECT stock_code, crawl FROM (SELECT DISTINCT stock_code FROM listed), crawls),
placed AS (SELECT m.stock_code, m.since, c.crawl FROM moments m ASOF LEFT JOIN crawls c ON m.since >= c.crawl),
states AS (
  SELECT p.stock_code, p.since, l.stock_name, l.market_type, s.sector, l.roe, l.per, l.pbr, l.market_cap
  FROM placed p ASOF JOIN listed l ON p.stock_code = l.stock_code AND p.since >= l.since
  LEFT JOIN sectors s ON s.stock_code = p.stock_code AND s.crawl = p.crawl),
marked AS (
  SELECT *, lag([stock_name, market_type, sector, roe::VARCHAR, per::VARCHAR, pbr::VARCHAR, market_cap::VARCHAR])
              OVER (PARTITION BY stock_code ORDER BY since) AS before
  FROM states),
history AS (
  SELECT stock_code, since AS valid_from, lead(since) OVER (PARTITION BY stock_code ORDER BY since) AS valid_to,
         stock_name, market_type, sector, roe, per, pbr, market_cap
  FROM marked
  WHERE before IS DISTINCT FROM
        [stock_name, market_type, sector, roe::VARCHAR, per::VARCHAR, pbr::VARCHAR, market_cap::VARCHAR])"""

DIMENSION_HISTORY_SQL = f"""
WITH {_HISTORY}
SELECT * FROM history
"""

SUMMARIES_AS_OF_DATE_SQL = f"""
WITH {_FACT}, {_HISTORY},
joined AS (
  SELECT f.trade_date, f.volume, h.* FROM fact f
  ASOF JOIN history h ON f.stock_code = h.stock_code AND f.trade_date + INTERVAL 1 DAY > h.valid_from),
leveled AS (
  SELECT *, 'market' AS level, market_type AS name FROM joined
  UNION ALL SELECT *, 'sector', sector FROM joined)
SELECT trade_date, level, name, {_SUMMARY_AGGS}
FROM leveled WHERE name IS NOT NULL GROUP BY trade_date, level, name
"""

# Downloaded rows beat older history fetched at the same time; among them the greater values win.
CATCH_UP_AND_FOLLOW_PRICES_SQL = f"""
WITH batch AS ({INGEST_DAILY_BARS_SQL}),
combined AS (
  SELECT stock_code, trade_date, open, high, low, close, volume, ingested_at, 1 AS is_new, 0::BIGINT AS old_id,
         -1 - row_number() OVER () AS id FROM batch
  UNION ALL
  SELECT stock_code, trade_date, open, high, low, close, volume, ingested_at, 0, id, id FROM price_fetches),
newest AS (
  SELECT stock_code, trade_date, open, high, low, close, volume, versions FROM (
    SELECT *, row_number() OVER (PARTITION BY stock_code, trade_date ORDER BY ingested_at DESC, is_new DESC, old_id DESC,
             close DESC, volume DESC, open DESC, high DESC, low DESC) AS rn,
           count(DISTINCT id) OVER (PARTITION BY stock_code, trade_date) AS versions
    FROM combined) WHERE rn = 1),
lagged AS {_FACT.split("lagged AS", 1)[1]}
SELECT fact.*, newest.versions FROM fact JOIN newest USING (stock_code, trade_date)
"""

# The price part of the collection report.
PRICE_COLLECTION_SQL = f"""
WITH batch AS ({INGEST_DAILY_BARS_SQL.replace("'primary' AS source", "p.ticker AS source")}),
{_DIM_CORE}, {_FLAT},
ranked_dim AS (
  SELECT stock_code, market_type FROM (
    SELECT *, row_number() OVER (ORDER BY market_cap DESC NULLS LAST, stock_code) AS rk FROM dim_core)
  WHERE rk <= 100),
universe AS (
  SELECT {_TICKER} AS ticker FROM ranked_dim
  UNION SELECT {_TICKER} FROM default_universe WHERE NOT EXISTS (SELECT 1 FROM dim_core)),
expected AS (SELECT DISTINCT CAST(d.fetched_at AS DATE) AS run_date, u.ticker FROM downloaded_bars d, universe u),
landed AS (SELECT CAST(ingested_at AS DATE) AS run_date, source AS ticker, count(*) AS n FROM batch GROUP BY ALL),
ranked AS (
  SELECT *, CAST(fetched_at AS DATE) AS run_date, CASE WHEN trade_date IS NOT NULL THEN dense_rank() OVER (
    PARTITION BY ticker, CAST(fetched_at AS DATE) ORDER BY trade_date DESC NULLS LAST) END AS rk FROM flagged),
dropped AS (
  SELECT run_date, ticker, count(*) AS n FROM ranked
  WHERE trade_date IS NULL OR (rk <= 5 AND reason IS NOT NULL) GROUP BY ALL)
SELECT 'prices' AS stage, e.run_date, e.ticker AS item, coalesce(l.n, 0)::BIGINT AS landed, coalesce(d.n, 0)::BIGINT AS dropped,
       CASE WHEN l.n IS NULL THEN 'empty' WHEN d.n > 0 THEN 'partial' ELSE 'ok' END AS status
FROM expected e LEFT JOIN landed l USING (run_date, ticker) LEFT JOIN dropped d USING (run_date, ticker)
"""

# Exact figures; the job estimates the number of stocks.
PERIOD_MARKET_ACTIVITY_SQL = f"""
WITH {_FACT}, {_DIM_CORE},
days AS (
  SELECT p.period, CAST(date_trunc(p.period, trade_date) AS DATE) AS period_start, market_type, stock_code, trade_date, volume
  FROM fact JOIN dim_core USING (stock_code), (VALUES ('week'), ('month'), ('year')) p(period) WHERE market_type IS NOT NULL)
SELECT period, period_start, market_type, count(DISTINCT stock_code)::DOUBLE AS approx_stocks,
       count(DISTINCT trade_date)::INTEGER AS trading_days, sum(volume)::BIGINT AS total_volume
FROM days GROUP BY ALL
"""

LANDING_RUN_CHECKS_SQL = """
WITH rows_once AS (SELECT DISTINCT ON (id) id, stock_code, trade_date, close, ingested_at, CAST(ingested_at AS DATE) AS d FROM price_fetches),
firsts AS (SELECT stock_code, trade_date, min(d) AS d FROM rows_once GROUP BY ALL),
days AS (SELECT DISTINCT d FROM rows_once UNION SELECT CAST(g AS DATE) FROM (
  SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS g FROM rows_once) WHERE isodow(g) < 6),
figures AS (
  SELECT days.d, count(r.id) AS landed, count(r.id) FILTER (r.close IS NULL) AS nulls, max(r.trade_date) AS newest,
         max(r.ingested_at) AS newest_landing, (SELECT count(*) FROM firsts f WHERE f.d = days.d) AS new_bars
  FROM days LEFT JOIN rows_once r ON r.d = days.d GROUP BY days.d),
judged AS (
  SELECT *, list_filter([CASE WHEN nulls * 10 > landed THEN 'null_ratio' END, CASE WHEN landed < 10 THEN 'row_count' END,
    CASE WHEN landed = 0 OR newest_landing - CAST(newest AS TIMESTAMP) > INTERVAL 48 HOUR THEN 'stale' END], lambda x: x IS NOT NULL) AS problems FROM figures)
SELECT d AS run_date, landed, new_bars, nulls AS null_closes, newest AS newest_trade_date, problems,
       CASE WHEN len(problems) = 0 THEN 'PASS' WHEN problems = ['stale'] THEN 'WARN' ELSE 'FAIL' END AS status
FROM judged
"""
