-- Summary statistics of every measure, per metro and overall.
WITH measures AS (
    SELECT metro_key, column_name, CASE WHEN isfinite(raw) THEN raw END AS x
    FROM areas UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        COLUMNS(* EXCLUDE (row_id, metro_key, district_id, zcta5ce, period, income_segment))
    ))
)
SELECT
    metro_key,
    column_name,
    count(x) AS n,
    100 * (count(*) - count(x)) / count(*) AS missing_pct,
    avg(x) AS mean,
    stddev_samp(x) AS std,
    min(x) AS min_value,
    quantile_cont(x, 0.25) AS q25,
    quantile_cont(x, 0.5) AS q50,
    quantile_cont(x, 0.75) AS q75,
    max(x) AS max_value
FROM measures
GROUP BY GROUPING SETS ((metro_key, column_name), (column_name))
