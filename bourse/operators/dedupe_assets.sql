-- Reference statement (DuckDB) over views price_lines, asset_files, screen_runs.
-- One metadata record per symbol, the last in (file_name, pos) order.
WITH files AS (
    SELECT file_id, file_name,
        regexp_replace(body, '(:\s*)NaN(\s*[,}])', '\1"__NaN_token__"\2', 'g')::JSON AS doc
    FROM asset_files
    WHERE regexp_matches(body, '^\s*\[')
),
records AS (
    SELECT file_id, file_name, pos::INTEGER AS pos,
        doc->>('$[' || pos || '].symbol') AS symbol,
        doc->>('$[' || pos || '].name') AS name,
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
SELECT symbol, file_id, pos, name, industry, sector, price_earning_ratio, growth
FROM projected WHERE symbol IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY file_name DESC, pos DESC) = 1
