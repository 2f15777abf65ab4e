-- A histogram of every measure, with as many bins as its size and quartiles call for.
WITH measures AS (
    SELECT metro_key, column_name, CASE WHEN isfinite(raw) THEN raw END AS x
    FROM areas UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        COLUMNS(* EXCLUDE (row_id, metro_key, district_id, zcta5ce, period, income_segment))
    ))
),
layouts AS (
    SELECT
        column_name,
        count(x) AS n,
        avg(x) AS mean,
        median(x) AS median,
        max(x) - min(x) AS spread,
        quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr,
        min(x) - IF(spread = 0, 0.5, 0) AS lo,
        max(x) + IF(spread = 0, 0.5, 0) AS hi,
        IF(spread = 0, 1, ceil(
            greatest(log2(n) + 1, least(spread * cbrt(n) / nullif(2 * iqr, 0), 2 * sqrt(n)))
        ))::INT AS bins
    FROM measures
    WHERE x IS NOT NULL
    GROUP BY column_name
),
counts AS (
    SELECT column_name, least(bins, floor(bins * (x - lo) / (hi - lo)) + 1) AS bin, count(*) AS found
    FROM measures
    JOIN layouts USING (column_name)
    WHERE x IS NOT NULL
    GROUP BY ALL
)
SELECT
    column_name,
    bin::INT AS bin,
    lo + (hi - lo) * (bin - 1) / bins AS bin_low,
    lo + (hi - lo) * bin / bins AS bin_high,
    coalesce(found, 0) AS n_values,
    mean,
    median
FROM (SELECT *, unnest(generate_series(1, bins)) AS bin FROM layouts)
LEFT JOIN counts USING (column_name, bin)
