WITH closes AS (
  SELECT ticker, date, close FROM ({dedupe_price_bars}) WHERE isfinite(close) AND close > 0
), peaks AS (
  SELECT *, max(close) OVER (PARTITION BY ticker ORDER BY date) AS peak FROM closes
), worst AS (
  SELECT ticker, min((close - peak) / peak) AS drawdown FROM peaks GROUP BY ticker
), trough AS (
  SELECT w.ticker, w.drawdown, min(p.date) AS date, arg_min(p.peak, p.date) AS peak
  FROM worst w JOIN peaks p ON p.ticker = w.ticker AND (p.close - p.peak) / p.peak = w.drawdown
  GROUP BY w.ticker, w.drawdown
)
SELECT t.ticker, t.drawdown,
  max(c.date) FILTER (t.drawdown < 0 AND c.date < t.date AND c.close = t.peak) AS peak_date,
  max(t.date) FILTER (t.drawdown < 0) AS trough_date,
  min(c.date) FILTER (t.drawdown < 0 AND c.date > t.date AND c.close >= t.peak) AS recovery_date
FROM trough t JOIN closes c ON c.ticker = t.ticker
GROUP BY t.ticker, t.drawdown
