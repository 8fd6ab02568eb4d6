-- Every run's settings followed from month's end to month's end; ranked on the periods that end before 2019.
WITH periods AS (
  SELECT max(date) AS date, lead(max(date)) OVER (ORDER BY max(date)) AS next_date
  FROM ({parse_prices}) GROUP BY date_trunc('month', date)
), settings AS (
  SELECT * FROM screen_runs
), requests AS (
  SELECT s.* EXCLUDE (run_id, end_date), s.run_id AS setting, p.date AS end_date, p.next_date,
    row_number() OVER (ORDER BY s.run_id, p.date) AS run_id
  FROM settings s, periods p WHERE p.next_date IS NOT NULL
), held AS (
  WITH screen_runs AS (SELECT * FROM requests)
  SELECT run_id, ticker FROM ({rank_investments_by_run})
), prices AS (
  SELECT ticker, date, close FROM ({dedupe_price_bars}) WHERE isfinite(close) AND close > 0
), bought AS (
  SELECT run_id, h.ticker, r.next_date, b.close FROM held h JOIN requests r USING (run_id)
  ASOF LEFT JOIN prices b ON b.ticker = h.ticker AND b.date <= r.end_date
), sold AS (
  SELECT b.run_id, coalesce(s.close / b.close, 1) AS growth FROM bought b
  ASOF LEFT JOIN prices s ON s.ticker = b.ticker AND s.date <= b.next_date
), returns AS (
  SELECT r.setting, r.next_date, count(growth) AS n_held, coalesce(avg(growth), 1) AS growth
  FROM requests r LEFT JOIN sold USING (run_id) GROUP BY r.setting, r.end_date, r.next_date
), totals AS (
  SELECT s.run_id, coalesce(product(growth) FILTER (next_date < DATE '2019-01-01'), 1) - 1 AS train_return,
    coalesce(product(growth) FILTER (next_date >= DATE '2019-01-01'), 1) - 1 AS test_return,
    count(*) FILTER (n_held = 0)::INT AS n_empty
  FROM settings s LEFT JOIN returns r ON r.setting = s.run_id GROUP BY s.run_id
)
SELECT *, (SELECT count(*) + 1 FROM totals o WHERE o.train_return > t.train_return + 1e-9)::INT AS train_rank FROM totals t
