WITH before AS (
  SELECT p.* FROM ({parse_prices}) p JOIN price_lines l ON l.line_id = p.line_id
  WHERE l.ingested_at < TIMESTAMP '2021-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY p.ticker, p.date ORDER BY l.ingested_at DESC, p.line_id DESC) = 1
), pairs AS (
  SELECT coalesce(o.ticker, n.ticker) AS ticker, coalesce(o.date, n.date) AS date,
    CASE WHEN o.line_id IS NULL THEN 'added' WHEN n.line_id IS NULL THEN 'removed' END AS one_sided,
    list_filter([
      CASE WHEN o.open <> n.open THEN 'open' END, CASE WHEN o.high <> n.high THEN 'high' END,
      CASE WHEN o.low <> n.low THEN 'low' END, CASE WHEN o.close <> n.close THEN 'close' END,
      CASE WHEN o.adj_close <> n.adj_close THEN 'adj_close' END,
      CASE WHEN o.volume <> n.volume THEN 'volume' END], lambda x: x IS NOT NULL) AS fields,
    o.close AS old_close, n.close AS new_close
  FROM before o FULL JOIN ({dedupe_price_bars}) n ON o.ticker = n.ticker AND o.date = n.date
)
SELECT ticker, date, coalesce(one_sided, 'changed') AS change,
  CASE WHEN one_sided IS NULL THEN fields END AS changed_fields, old_close, new_close
FROM pairs
WHERE one_sided IS NOT NULL OR len(fields) > 0
