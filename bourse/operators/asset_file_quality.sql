-- Reference statement (DuckDB) over views price_lines, asset_files, screen_runs.
-- Per asset file: records, null symbols, zeroed and NaN P/E, symbols repeated in the file.
WITH files AS (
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
),
per_file AS (
    SELECT file_id, count(*) AS n_records,
        count(*) FILTER (WHERE symbol IS NULL) AS n_symbol_null,
        count(*) FILTER (WHERE pe_raw IS NULL) AS n_pe_zeroed,
        count(*) FILTER (WHERE isnan(pe_raw)) AS n_pe_nan,
        count(symbol) - count(DISTINCT symbol) AS n_repeat_in_file
    FROM records GROUP BY file_id
)
SELECT a.file_id, a.file_name,
    coalesce(n_records, 0) AS n_records, coalesce(n_symbol_null, 0) AS n_symbol_null,
    coalesce(n_pe_zeroed, 0) AS n_pe_zeroed, coalesce(n_pe_nan, 0) AS n_pe_nan,
    coalesce(n_repeat_in_file, 0) AS n_repeat_in_file
FROM asset_files a LEFT JOIN per_file p ON a.file_id = p.file_id
