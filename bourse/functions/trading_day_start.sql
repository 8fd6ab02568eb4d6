-- Reference statement (DuckDB) over views price_lines, asset_files, screen_runs.
-- Each distinct bar date with the instant of its London midnight.
WITH typed AS (
    SELECT line_id, src_file, ingested_at, date AS raw_date, ticker,
        CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
             THEN TRY_CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
        CASE
        WHEN regexp_full_match(trim(open, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trim(open, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)
        WHEN regexp_full_match(lower(trim(open, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '[+-]?nan') THEN 'NaN'::DOUBLE
        WHEN regexp_full_match(lower(trim(open, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE
        WHEN regexp_full_match(lower(trim(open, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '-inf(inity)?') THEN '-Infinity'::DOUBLE
    END AS open,
        CASE
        WHEN regexp_full_match(trim(high, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trim(high, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)
        WHEN regexp_full_match(lower(trim(high, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '[+-]?nan') THEN 'NaN'::DOUBLE
        WHEN regexp_full_match(lower(trim(high, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE
        WHEN regexp_full_match(lower(trim(high, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '-inf(inity)?') THEN '-Infinity'::DOUBLE
    END AS high,
        CASE
        WHEN regexp_full_match(trim(low, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trim(low, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)
        WHEN regexp_full_match(lower(trim(low, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '[+-]?nan') THEN 'NaN'::DOUBLE
        WHEN regexp_full_match(lower(trim(low, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE
        WHEN regexp_full_match(lower(trim(low, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '-inf(inity)?') THEN '-Infinity'::DOUBLE
    END AS low,
        CASE
        WHEN regexp_full_match(trim(close, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trim(close, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)
        WHEN regexp_full_match(lower(trim(close, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '[+-]?nan') THEN 'NaN'::DOUBLE
        WHEN regexp_full_match(lower(trim(close, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE
        WHEN regexp_full_match(lower(trim(close, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '-inf(inity)?') THEN '-Infinity'::DOUBLE
    END AS close,
        CASE
        WHEN regexp_full_match(trim(adj_close, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trim(adj_close, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)
        WHEN regexp_full_match(lower(trim(adj_close, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '[+-]?nan') THEN 'NaN'::DOUBLE
        WHEN regexp_full_match(lower(trim(adj_close, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE
        WHEN regexp_full_match(lower(trim(adj_close, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '-inf(inity)?') THEN '-Infinity'::DOUBLE
    END AS adj_close,
        CASE
        WHEN regexp_full_match(trim(volume, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trim(volume, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)
        WHEN regexp_full_match(lower(trim(volume, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '[+-]?nan') THEN 'NaN'::DOUBLE
        WHEN regexp_full_match(lower(trim(volume, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE
        WHEN regexp_full_match(lower(trim(volume, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '-inf(inity)?') THEN '-Infinity'::DOUBLE
    END AS volume
    FROM price_lines
    WHERE date IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
      AND close IS NOT NULL AND adj_close IS NOT NULL AND volume IS NOT NULL AND ticker IS NOT NULL
),
bars AS (
    SELECT * FROM typed
    WHERE date IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
      AND close IS NOT NULL AND adj_close IS NOT NULL AND volume IS NOT NULL
)
SELECT DISTINCT date, timezone('Europe/London', date::TIMESTAMP) AS day_start FROM bars
