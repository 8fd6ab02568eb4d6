-- Reference statement (DuckDB) over views price_lines, asset_files, screen_runs.
-- The eight CSV fields of every landed line, as stored.
WITH lines AS (SELECT * FROM price_lines)
SELECT line_id, date, open, high, low, close, adj_close, volume, ticker FROM lines
