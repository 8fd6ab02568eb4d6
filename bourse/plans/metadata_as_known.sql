WITH known AS (
  SELECT r.symbol, f.loaded_at, f.file_name, r.file_id, r.pos, r.name, r.sector, r.price_earning_ratio
  FROM ({project_assets}) r JOIN asset_files f ON f.file_id = r.file_id
)
SELECT b.ticker, b.date, b.close, k.loaded_at, k.file_id, k.pos, k.name, k.sector, k.price_earning_ratio
FROM ({dedupe_price_bars}) b
LEFT JOIN known k ON k.symbol = b.ticker AND CAST(k.loaded_at AS DATE) <= b.date
QUALIFY row_number() OVER (
  PARTITION BY b.ticker, b.date
  ORDER BY k.loaded_at DESC NULLS LAST, k.file_name DESC, k.file_id DESC, k.pos DESC) = 1
