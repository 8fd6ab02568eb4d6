-- Reference statement (DuckDB) over views price_lines, asset_files, screen_runs.
-- Per run and ticker with bars in the run's lookback: bars, return and volatility.
WITH typed AS (
    SELECT line_id, src_file, ingested_at, date AS raw_date, ticker,
        CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
             THEN TRY_CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
        CASE
        WHEN regexp_full_match(trim(open, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trim(open, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)
        WHEN regexp_full_match(lower(trim(open, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '[+-]?nan') THEN 'NaN'::DOUBLE
        WHEN regexp_full_match(lower(trim(open, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE
        WHEN regexp_full_match(lower(trim(open, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '-inf(inity)?') THEN '-Infinity'::DOUBLE
    END AS open,
        CASE
        WHEN regexp_full_match(trim(high, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trim(high, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)
        WHEN regexp_full_match(lower(trim(high, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '[+-]?nan') THEN 'NaN'::DOUBLE
        WHEN regexp_full_match(lower(trim(high, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE
        WHEN regexp_full_match(lower(trim(high, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '-inf(inity)?') THEN '-Infinity'::DOUBLE
    END AS high,
        CASE
        WHEN regexp_full_match(trim(low, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trim(low, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)
        WHEN regexp_full_match(lower(trim(low, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '[+-]?nan') THEN 'NaN'::DOUBLE
        WHEN regexp_full_match(lower(trim(low, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE
        WHEN regexp_full_match(lower(trim(low, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '-inf(inity)?') THEN '-Infinity'::DOUBLE
    END AS low,
        CASE
        WHEN regexp_full_match(trim(close, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trim(close, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)
        WHEN regexp_full_match(lower(trim(close, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '[+-]?nan') THEN 'NaN'::DOUBLE
        WHEN regexp_full_match(lower(trim(close, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE
        WHEN regexp_full_match(lower(trim(close, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '-inf(inity)?') THEN '-Infinity'::DOUBLE
    END AS close,
        CASE
        WHEN regexp_full_match(trim(adj_close, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trim(adj_close, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)
        WHEN regexp_full_match(lower(trim(adj_close, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '[+-]?nan') THEN 'NaN'::DOUBLE
        WHEN regexp_full_match(lower(trim(adj_close, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE
        WHEN regexp_full_match(lower(trim(adj_close, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '-inf(inity)?') THEN '-Infinity'::DOUBLE
    END AS adj_close,
        CASE
        WHEN regexp_full_match(trim(volume, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trim(volume, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)
        WHEN regexp_full_match(lower(trim(volume, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '[+-]?nan') THEN 'NaN'::DOUBLE
        WHEN regexp_full_match(lower(trim(volume, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE
        WHEN regexp_full_match(lower(trim(volume, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '-inf(inity)?') THEN '-Infinity'::DOUBLE
    END AS volume
    FROM price_lines
    WHERE date IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
      AND close IS NOT NULL AND adj_close IS NOT NULL AND volume IS NOT NULL AND ticker IS NOT NULL
),
bars AS (
    SELECT * FROM typed
    WHERE date IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
      AND close IS NOT NULL AND adj_close IS NOT NULL AND volume IS NOT NULL
),
bounds AS (
    SELECT run_id, end_date, volatility_ceiling, pe_threshold, return_periods, top_k, lookback_days, tz,
        timezone(tz, end_date::TIMESTAMP) AS end_instant,
        to_timestamp(epoch(timezone(tz, end_date::TIMESTAMP)) - lookback_days * 86400) AS start_instant
    FROM screen_runs
),
run_bounds AS (
    SELECT *,
        CASE WHEN timezone(tz, (start_instant AT TIME ZONE tz)::DATE::TIMESTAMP) >= start_instant
             THEN (start_instant AT TIME ZONE tz)::DATE
             ELSE (start_instant AT TIME ZONE tz)::DATE + 1 END AS first_date,
        end_date AS last_date
    FROM bounds
),
run_bars AS (
    SELECT r.run_id, r.return_periods, b.*
    FROM bars b JOIN run_bounds r ON b.date BETWEEN r.first_date AND r.last_date
),
run_ordered AS (
    SELECT run_id, ticker, close, return_periods,
        row_number() OVER w AS pos,
        lag(close, 1) OVER w AS prev_close
    FROM run_bars
    WINDOW w AS (PARTITION BY run_id, ticker ORDER BY date, open, high, low, close, adj_close, volume)
),
run_logs AS (
    SELECT *, CASE WHEN r > 0 THEN ln(r) WHEN r < 0 THEN -ln(-r) ELSE r END AS s
    FROM (SELECT *, (close - prev_close) / prev_close AS r FROM run_ordered) o
),
run_features AS (
    SELECT run_id, ticker, count(*) AS n_bars,
        coalesce((arg_max(close, pos) - max(CASE WHEN pos = m - return_periods THEN close END))
                 / max(CASE WHEN pos = m - return_periods THEN close END), 0.0) + 0.0 AS asset_return,
        CASE WHEN sum(CASE WHEN isnan(s) OR isinf(s) THEN 1 ELSE 0 END) > 0 THEN 'NaN'::DOUBLE
             ELSE coalesce(stddev_pop(s), 0.0) END + 0.0 AS volatility
    FROM (SELECT *, count(*) OVER (PARTITION BY run_id, ticker) AS m FROM run_logs) x
    GROUP BY run_id, ticker
)
SELECT run_id, ticker, n_bars, asset_return, volatility FROM run_features
