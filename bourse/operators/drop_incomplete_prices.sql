-- Reference statement (DuckDB) over views price_lines, asset_files, screen_runs.
-- Lines whose eight CSV fields are all non-null.
WITH lines AS (SELECT * FROM price_lines)
SELECT line_id, date, open, high, low, close, adj_close, volume, ticker FROM lines
WHERE date IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
  AND close IS NOT NULL AND adj_close IS NOT NULL AND volume IS NOT NULL AND ticker IS NOT NULL
