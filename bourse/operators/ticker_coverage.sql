-- Reference statement (DuckDB) over views price_lines, asset_files, screen_runs.
-- Per ticker: span, bars, distinct dates and whether a record names it.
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
),
files AS (
    SELECT file_id, file_name, loaded_at,
        regexp_replace(body, '(:\s*)NaN(\s*[,}])', '\1"__NaN_token__"\2', 'g')::JSON AS doc
    FROM asset_files
    WHERE regexp_matches(body, '^\s*\[')
),
records AS (
    SELECT file_id, file_name, loaded_at, pos::INTEGER AS pos,
        doc->>('$[' || pos || '].symbol') AS symbol,
        doc->>('$[' || pos || '].isin') AS isin,
        doc->>('$[' || pos || '].figi') AS figi,
        doc->>('$[' || pos || '].name') AS name,
        doc->>('$[' || pos || '].description') AS description,
        doc->>('$[' || pos || '].industry') AS industry,
        doc->>('$[' || pos || '].sector') AS sector,
        CASE json_type(doc->('$[' || pos || '].price_earning_ratio'))
            WHEN 'DOUBLE' THEN (doc->('$[' || pos || '].price_earning_ratio'))::DOUBLE
            WHEN 'BIGINT' THEN (doc->('$[' || pos || '].price_earning_ratio'))::DOUBLE
            WHEN 'UBIGINT' THEN (doc->('$[' || pos || '].price_earning_ratio'))::DOUBLE
            WHEN 'VARCHAR' THEN CASE WHEN doc->>('$[' || pos || '].price_earning_ratio') = '__NaN_token__'
                                     THEN 'NaN'::DOUBLE END
        END AS pe_raw,
        CASE json_type(doc->('$[' || pos || '].growth'))
            WHEN 'DOUBLE' THEN (doc->('$[' || pos || '].growth'))::DOUBLE
            WHEN 'BIGINT' THEN (doc->('$[' || pos || '].growth'))::DOUBLE
            WHEN 'UBIGINT' THEN (doc->('$[' || pos || '].growth'))::DOUBLE
            WHEN 'VARCHAR' THEN CASE WHEN doc->>('$[' || pos || '].growth') = '__NaN_token__'
                                     THEN 'NaN'::DOUBLE END
        END AS growth_raw
    FROM (SELECT *, unnest(range(json_array_length(doc)::BIGINT)) AS pos FROM files) f
),
projected AS (
    SELECT *, coalesce(pe_raw, 0.0) AS price_earning_ratio, coalesce(growth_raw, 0.0) AS growth FROM records
)
SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS n_bars,
    count(DISTINCT date) AS n_dates,
    ticker IN (SELECT symbol FROM projected WHERE symbol IS NOT NULL) AS has_metadata
FROM bars GROUP BY ticker
