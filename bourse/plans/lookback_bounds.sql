-- Reference statement (DuckDB) over views price_lines, asset_files, screen_runs.
-- Each run's lookback: bounding instants, first and last kept dates.
WITH bounds AS (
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
)
SELECT run_id, start_instant, end_instant, first_date, last_date,
    CAST(last_date - first_date + 1 AS INTEGER) AS n_dates
FROM run_bounds
