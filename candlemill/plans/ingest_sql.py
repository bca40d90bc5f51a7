"""DuckDB SQL for the queries in ``ingest``."""

from candlemill.plans.inputs_sql import (
    SERIES_WINDOW,
    LOADED_BARS,
    LOADED_VERSIONS,
    MERGED_BARS,
    PRICED_BARS,
    TREND,
    finite,
)
from candlemill.schemas import SHEET_SLOTS

REQUESTS = """
SELECT download_id, tickers, fetched_at, coalesce(start_date, DATE '2018-01-01') AS start_date,
       coalesce(end_date, fetched_at::DATE) AS end_date
FROM downloads
"""

SLOT_QUOTES = " UNION ".join(
    f"""SELECT download_id, date, {slot} AS slot, close_{slot} AS close, high_{slot} AS high, low_{slot} AS low,
               open_{slot} AS open, adj_close_{slot} AS adj_close, volume_{slot} AS volume FROM quote_sheets"""
    for slot in SHEET_SLOTS
)

REQUESTED_QUOTES = f"""
SELECT download_id, fetched_at, date, slot, tickers[slot] AS ticker, close, high, low, open, adj_close, volume
FROM ({SLOT_QUOTES}) JOIN ({REQUESTS}) USING (download_id)
WHERE date >= start_date AND date < end_date AND tickers[slot] IS NOT NULL
  AND list_bool_or([NOT isnan(value) FOR value IN [close, high, low, open, adj_close, volume]])
"""

ADJUSTED_QUOTES = f"""
SELECT download_id, fetched_at, date, slot, ticker, {finite("adj_close")} AS close,
       {finite("high")} * factor AS high, {finite("low")} * factor AS low, {finite("open")} * factor AS open, volume
FROM (SELECT *, {finite("adj_close")} / nullif({finite("close")}, 0) AS factor FROM ({REQUESTED_QUOTES}))
"""

DOWNLOADED_BARS = f"""
SELECT date, ticker, open, high, low, close, volume
FROM ({ADJUSTED_QUOTES}) WHERE coalesce(open, high, low, close, volume) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, download_id DESC, slot) = 1
"""

VALIDATED_LINES = r"""
WITH split AS (
    SELECT DISTINCT file_name, line_no, line_text,
           [trim(field, ' ' || chr(13)) FOR field IN string_split(line_text, ',')] AS fields
    FROM quote_lines
)
SELECT *, CASE
    WHEN coalesce(trim(line_text, ' ' || chr(13)), '') = '' THEN 'blank'
    WHEN regexp_full_match(fields[1], '[Dd][Aa][Tt][Ee]') THEN 'header'
    WHEN len(fields) != 7 THEN 'field_count'
    WHEN NOT regexp_full_match(fields[1], '\d{4}-\d\d-\d\d') OR fields[1] < '0001'
         OR try_cast(fields[1] AS DATE) IS NULL THEN 'bad_date'
    WHEN fields[2] = '' THEN 'no_ticker'
    WHEN NOT list_bool_and([regexp_full_match(price, '|null|NaN|-?\d{1,18}(\.\d+)?') FOR price IN fields[3:6]])
         THEN 'bad_price'
    WHEN NOT regexp_full_match(fields[7], '|null|NaN|\d{1,18}') THEN 'bad_volume'
    WHEN fields[1] < '2018-01-01' OR fields[1] >= '2026-01-01' THEN 'out_of_range'
    ELSE 'accepted' END AS outcome
FROM split
"""

LOAD_PRICES = f"""
SELECT try_cast(fields[1] AS DATE) AS date, fields[2] AS ticker,
       try_cast(nullif(fields[3], 'NaN') AS DOUBLE) AS open, try_cast(nullif(fields[4], 'NaN') AS DOUBLE) AS high,
       try_cast(nullif(fields[5], 'NaN') AS DOUBLE) AS low, try_cast(nullif(fields[6], 'NaN') AS DOUBLE) AS close,
       try_cast(fields[7] AS BIGINT) AS volume, file_name, line_no
FROM ({VALIDATED_LINES}) WHERE outcome = 'accepted'
QUALIFY row_number() OVER (PARTITION BY fields[1], fields[2] ORDER BY file_name DESC, line_no DESC) = 1
"""

LANDED_FILE_AUDIT = f"""
SELECT file_name, outcome, count(*) AS line_count, min(line_no) AS first_line_no
FROM ({VALIDATED_LINES}) GROUP BY ALL
"""

CURRENT_BARS = f"""
SELECT * FROM ({LOADED_BARS})
JOIN (SELECT ticker, date, count(DISTINCT loaded_at) AS versions FROM price_bars GROUP BY ALL) USING (ticker, date)
"""

BRONZE_UPSERT = f"""
SELECT merged.*, CASE WHEN stored.loaded_at IS NULL THEN 'inserted'
                      WHEN merged.loaded_at > stored.loaded_at THEN 'updated' ELSE 'kept' END AS change
FROM ({MERGED_BARS}) AS merged LEFT JOIN ({LOADED_BARS}) AS stored USING (ticker, date)
"""

BAR_QUALITY_REPORT = f"""
WITH loaded AS (
    SELECT ticker, count(*) AS raw_rows, count(DISTINCT date) AS bars,
           raw_rows - count(DISTINCT (date, loaded_at)) AS repeated_rows,
           raw_rows - repeated_rows - bars AS superseded_rows
    FROM price_bars GROUP BY ticker
), faults AS (
    SELECT ticker, close IS NULL AS missing_close,
           open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 AS nonpositive_price,
           high < low OR open > high OR close > high OR open < low OR close < low AS bad_range,
           volume IS NULL OR volume < 0 AS bad_volume,
           date NOT IN (SELECT date FROM trading_days WHERE is_open) AS closed_day
    FROM ({LOADED_BARS})
), counted AS (
    SELECT ticker, count(*) FILTER (missing_close) AS missing_close,
           count(*) FILTER (nonpositive_price) AS nonpositive_price, count(*) FILTER (bad_range) AS bad_range,
           count(*) FILTER (bad_volume) AS bad_volume, count(*) FILTER (closed_day) AS closed_day,
           count(*) FILTER (missing_close OR nonpositive_price OR bad_range OR bad_volume OR closed_day) AS bad_bars
    FROM faults GROUP BY ticker
)
SELECT * FROM loaded JOIN counted USING (ticker)
"""

TICKER_SESSIONS = f"""
SELECT ticker, date, session_no
FROM (SELECT ticker, min(date) AS first_date, max(date) AS last_date FROM ({PRICED_BARS}) GROUP BY ticker)
JOIN (SELECT date, row_number() OVER (ORDER BY date) AS session_no FROM trading_days WHERE is_open)
  ON date BETWEEN first_date AND last_date
"""

MISSING_SESSIONS = f"""
SELECT ticker, min(date) AS gap_start, max(date) AS gap_end, count(*) AS sessions
FROM (
    SELECT ticker, date, session_no - row_number() OVER series AS run
    FROM ({TICKER_SESSIONS}) ANTI JOIN ({PRICED_BARS}) USING (ticker, date) {SERIES_WINDOW}
)
GROUP BY ticker, run
"""

CALENDAR_ALIGNED_CLOSES = f"""
SELECT wanted.ticker, wanted.date, close, bar.date AS source_date, bar.date < wanted.date AS is_filled,
       close / nullif(first_close, 0) * 100 AS rebased
FROM ({TICKER_SESSIONS}) AS wanted
ASOF JOIN (SELECT *, first(close) OVER series AS first_close FROM ({PRICED_BARS}) {SERIES_WINDOW}) AS bar
  ON wanted.ticker = bar.ticker AND wanted.date >= bar.date
"""

DOWNLOAD_COVERAGE = f"""
WITH entries AS (
    SELECT *, unnest(tickers) AS ticker, generate_subscripts(tickers, 1)::INT AS slot FROM ({REQUESTS})
), counted AS (
    SELECT entries.download_id, entries.slot, ticker, count(session.date) AS expected_days,
           count({finite("adj_close")}) AS received_days
    FROM entries
    LEFT JOIN (SELECT date FROM trading_days WHERE is_open) AS session
           ON session.date >= start_date AND session.date < end_date
    LEFT JOIN ({SLOT_QUOTES}) AS quote
           ON quote.download_id = entries.download_id AND quote.slot = entries.slot AND quote.date = session.date
    WHERE ticker IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN received_days = expected_days THEN 'complete' WHEN received_days = 0 THEN 'empty'
               ELSE 'partial' END AS status
FROM counted
"""

DOWNLOAD_RECONCILIATION = f"""
SELECT ticker, count(*) AS fresh_bars, count(*) FILTER (stored_close IS NULL) AS new_bars,
       count(*) FILTER (changed) AS changed_bars, min(date) FILTER (changed) AS first_changed,
       max(date) FILTER (changed) AS last_changed, avg(close / nullif(stored_close, 0)) AS mean_ratio
FROM (
    SELECT ticker, date, fresh.close, stored.close AS stored_close,
           abs(fresh.close - stored.close) > 1e-4 * abs(stored.close) AS changed
    FROM ({DOWNLOADED_BARS}) AS fresh LEFT JOIN ({PRICED_BARS}) AS stored USING (ticker, date)
    WHERE fresh.close IS NOT NULL
)
GROUP BY ticker
"""

SUSPECT_CLOSES = f"""
SELECT ticker, date, close, lag(close) OVER series AS previous_close, lead(close) OVER series AS next_close
FROM ({PRICED_BARS}) WHERE close > 0 {SERIES_WINDOW}
QUALIFY close >= 5 * previous_close AND close >= 5 * next_close
     OR 5 * close <= previous_close AND 5 * close <= next_close
"""

RELOAD_REQUESTS = f"""
WITH wanted_days AS (
    SELECT ticker, date, 1 AS missing, false AS restated
    FROM ({TICKER_SESSIONS}) ANTI JOIN ({PRICED_BARS}) USING (ticker, date)
    UNION ALL
    SELECT ticker, unnest(generate_series(first_date, last_changed, INTERVAL 1 DAY))::DATE, 0, true
    FROM ({DOWNLOAD_RECONCILIATION})
    JOIN (SELECT ticker, min(date) AS first_date FROM price_bars GROUP BY ticker) USING (ticker)
), marked AS (
    SELECT *, date - lag(date) OVER series > 31 AS is_apart FROM wanted_days {SERIES_WINDOW}
)
SELECT ticker, min(date) AS start_date, max(date) + 1 AS end_date, sum(missing)::BIGINT AS missing_sessions,
       bool_or(restated) AS restated
FROM (SELECT *, count(*) FILTER (is_apart) OVER series AS request FROM marked {SERIES_WINDOW})
GROUP BY ticker, request
"""

SORT_PANEL = f"""
SELECT row_number() OVER (ORDER BY ticker, date) AS position, * EXCLUDE (loaded_at) FROM ({LOADED_BARS})
"""

UNION_PANELS = f"""
SELECT *, (count(*) OVER (PARTITION BY ticker, date))::INT AS source_count
FROM (
    SELECT 'stored' AS source, * EXCLUDE (loaded_at) FROM ({LOADED_BARS})
    UNION ALL SELECT 'download', * FROM ({DOWNLOADED_BARS})
    UNION ALL SELECT 'file', * EXCLUDE (file_name, line_no) FROM ({LOAD_PRICES})
)
"""

ADJUST_FOR_ACTIONS = f"""
WITH usable AS (
    SELECT * FROM corporate_actions
    WHERE kind IN ('split', 'dividend') AND ex_date IS NOT NULL AND isfinite(amount) AND amount > 0
    QUALIFY action_id = max(action_id) OVER (PARTITION BY ticker, ex_date, kind)
), effects AS (
    SELECT usable.ticker, ex_date,
           CASE WHEN kind = 'split' THEN 1 / amount WHEN close > amount THEN 1 - amount / close ELSE 1 END AS effect
    FROM usable ASOF LEFT JOIN ({PRICED_BARS}) AS bar ON usable.ticker = bar.ticker AND ex_date > date
), factors AS (
    SELECT bar.ticker, date, coalesce(product(effect ORDER BY ex_date DESC), 1) AS factor
    FROM ({LOADED_BARS}) AS bar LEFT JOIN effects ON effects.ticker = bar.ticker AND ex_date > date GROUP BY ALL
)
SELECT date, ticker, open * factor AS open, high * factor AS high, low * factor AS low, close * factor AS close,
       volume, factor
FROM ({LOADED_BARS}) JOIN factors USING (ticker, date)
"""

BAR_VERSION_HISTORY = f"""
SELECT * EXCLUDE (loaded_at), row_number() OVER loads AS version, loaded_at AS valid_from,
       lead(loaded_at) OVER loads AS valid_to
FROM (
    SELECT * FROM ({LOADED_VERSIONS})
    QUALIFY (open, high, low, close, volume) IS DISTINCT FROM
            lag((open, high, low, close, volume)) OVER (PARTITION BY ticker, date ORDER BY loaded_at)
)
WINDOW loads AS (PARTITION BY ticker, date ORDER BY loaded_at)
"""

POINT_IN_TIME_RETURNS = f"""
WITH periods AS (
    SELECT *, lead(loaded_at, 1, 'infinity') OVER (PARTITION BY ticker, date ORDER BY loaded_at) AS replaced_at
    FROM ({LOADED_VERSIONS}) QUALIFY close IS NOT NULL
), known AS (
    SELECT ticker, date, min(loaded_at) AS known_at, arg_min(close, loaded_at) AS close_then
    FROM periods GROUP BY ALL
), viewed AS (
    SELECT known.*, max(periods.date) AS previous_date, arg_max(periods.close, periods.date) AS previous_close
    FROM known LEFT JOIN periods
      ON periods.ticker = known.ticker AND periods.date < known.date
     AND loaded_at <= known_at AND known_at < replaced_at
    GROUP BY ALL
)
SELECT ticker, date, known_at, close_then, previous_date,
       (close_then - previous_close) / nullif(previous_close, 0) * 100 AS return_then,
       daily_return_pct AS return_final
FROM viewed LEFT JOIN ({TREND}) USING (ticker, date)
"""

RESAMPLED_BARS = f"""
WITH rolled AS (
    SELECT ticker, grain, date_trunc(grain, date)::DATE AS period_start, arg_min(open, date) AS open,
           max(high) AS high, min(low) AS low, arg_max(close, date) AS close,
           try_cast(sum(volume) AS BIGINT) AS volume, count(*) AS bar_count
    FROM (SELECT *, unnest(['week', 'month']) AS grain FROM ({PRICED_BARS})) GROUP BY ALL
)
SELECT *, (close - lag(close) OVER periods) / nullif(lag(close) OVER periods, 0) * 100 AS return_pct
FROM rolled WINDOW periods AS (PARTITION BY ticker, grain ORDER BY period_start)
"""
