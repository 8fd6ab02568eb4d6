-- The default screen's ranking at each month's end, held until the next month's end.
WITH periods AS (
  SELECT max(date) AS date, lead(max(date)) OVER (ORDER BY max(date)) AS next_date
  FROM ({parse_prices}) GROUP BY date_trunc('month', date)
), screen_runs AS (
  SELECT datediff('day', DATE '1970-01-01', date) AS run_id, date AS end_date, 4.0::DOUBLE AS volatility_ceiling,
    25.0::DOUBLE AS pe_threshold, 5 AS return_periods, 5 AS top_k, 365 AS lookback_days, 'Europe/London' AS tz
  FROM periods
), held AS (
  SELECT DATE '1970-01-01' + run_id::INT AS date, ticker FROM ({rank_investments_by_run})
), prices AS (
  SELECT ticker, date, close FROM ({dedupe_price_bars}) WHERE isfinite(close) AND close > 0
), bought AS (
  SELECT h.date, h.ticker, p.next_date, b.close FROM held h JOIN periods p USING (date)
  ASOF LEFT JOIN prices b ON b.ticker = h.ticker AND b.date <= h.date
), sold AS (
  SELECT b.date, coalesce(s.close / b.close, 1) AS growth FROM bought b
  ASOF LEFT JOIN prices s ON s.ticker = b.ticker AND s.date <= b.next_date
), returns AS (
  SELECT p.date, count(growth)::INT AS n_held,
    CASE WHEN p.next_date IS NOT NULL THEN coalesce(avg(growth), 1) - 1 END AS period_return
  FROM periods p LEFT JOIN sold USING (date) GROUP BY p.date, p.next_date
), followed AS (
  SELECT *, coalesce(product(1 + period_return) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS value
  FROM returns
)
SELECT *, value / max(value) OVER (ORDER BY date) - 1 AS drawdown FROM followed
