-- Repaired tickers and ranges; the sound bar of each ticker and day that landed last.
WITH repaired AS (
  SELECT translate(trim(b.ticker, ' ' || chr(9) || chr(10) || chr(13)), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS ticker,
    b.date, line_id, b.open, greatest(b.high, b.low) AS high, least(b.high, b.low) AS low, b.close, b.adj_close, b.volume,
    b.high < b.low AS swapped, l.ingested_at
  FROM ({parse_prices}) b JOIN price_lines l USING (line_id)
)
SELECT * EXCLUDE (ingested_at) FROM repaired
WHERE ticker <> '' AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close) AND isfinite(adj_close)
  AND isfinite(volume) AND least(open, low, close, adj_close) > 0 AND volume >= 0
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY ingested_at DESC, line_id DESC) = 1
