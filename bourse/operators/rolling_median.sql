SELECT ticker, pos, date,
  CASE WHEN len(list_filter(closes, lambda c: isnan(c))) > 0 THEN 'NaN'::DOUBLE ELSE list_sort(closes)[127] END AS median
FROM (
  SELECT ticker, pos, date,
    list(close) OVER (PARTITION BY ticker ORDER BY pos ROWS BETWEEN 252 PRECEDING AND CURRENT ROW) AS closes
  FROM ({price_series})
)
WHERE pos >= 253
