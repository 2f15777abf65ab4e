-- Each column of the stacked table, described by the figures that suit its type.
WITH measures AS (
    SELECT metro_key, column_name, CASE WHEN isfinite(raw) THEN raw END AS x
    FROM areas UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        COLUMNS(* EXCLUDE (row_id, metro_key, district_id, zcta5ce, period, income_segment))
    ))
),
labels AS (
    SELECT
        metro_key,
        coalesce(metro_name, metro_key) AS metro_name,
        zcta5ce,
        CASE WHEN income_segment IN ('Low', 'Medium', 'High') THEN income_segment END
            AS income_segment
    FROM areas
    LEFT JOIN metros USING (metro_key)
),
frequencies AS (
    SELECT column_name, label, count(*) AS n_rows, count(label) AS n_values
    FROM labels UNPIVOT INCLUDE NULLS (label FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT
    column_name,
    sum(n_values)::BIGINT AS n,
    (sum(n_rows) - n) / sum(n_rows) AS missing_rate,
    count(label) AS n_unique,
    first(label ORDER BY n_values DESC, label) AS top_value,
    nullif(max(n_values), 0) AS top_freq
FROM frequencies
GROUP BY column_name
UNION ALL BY NAME
SELECT
    column_name,
    count(x) AS n,
    (count(*) - n) / count(*) AS missing_rate,
    avg(x) AS mean,
    stddev_samp(x) AS std,
    min(x) AS min_value,
    quantile_cont(x, 0.25) AS q25,
    quantile_cont(x, 0.5) AS q50,
    quantile_cont(x, 0.75) AS q75,
    max(x) AS max_value
FROM measures
GROUP BY column_name
UNION ALL BY NAME
SELECT
    'period' AS column_name,
    count(period) AS n,
    (count(*) - n) / count(*) AS missing_rate,
    min(period) AS earliest,
    max(period) AS latest
FROM areas
