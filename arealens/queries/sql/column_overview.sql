-- The type, nulls and distinct values of every column.
WITH measures AS (
    SELECT metro_key, column_name, CASE WHEN isfinite(raw) THEN raw END AS x
    FROM areas UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        COLUMNS(* EXCLUDE (row_id, metro_key, district_id, zcta5ce, period, income_segment))
    ))
),
other_cells AS (
    SELECT *
    FROM (
        SELECT COLUMNS(*)::VARCHAR
        FROM (SELECT row_id, metro_key, district_id, zcta5ce, period, income_segment FROM areas)
    ) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
),
figures (column_name, total, n_non_null, n_unique, mean, std) AS (
    SELECT column_name, count(*), count(x), count(DISTINCT x), avg(x), stddev_samp(x)
    FROM measures
    GROUP BY column_name
    UNION ALL
    SELECT column_name, count(*), count(x), count(DISTINCT x), NULL, NULL
    FROM other_cells
    GROUP BY column_name
),
layout AS (
    SELECT column_name, (row_number() OVER ())::INT AS column_no, column_type FROM (DESCRIBE areas)
)
SELECT
    column_name,
    column_no,
    replace(lower(column_type), 'varchar', 'string') AS data_type,
    total - n_non_null AS n_null,
    n_non_null,
    n_unique,
    100 * n_null / total AS missing_pct,
    mean,
    std
FROM layout
JOIN figures USING (column_name)
