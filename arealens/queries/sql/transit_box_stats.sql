-- Box statistics of transit density and transit use in each group.
WITH ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY metro_key ORDER BY median_income) - 1 AS poorer,
        count(*) OVER (PARTITION BY metro_key) - 1 AS last_place
    FROM areas
    WHERE isfinite(median_income) AND median_income > 0
),
labelled AS (
    SELECT
        metro_key,
        CASE WHEN isfinite(stops_per_km2) THEN stops_per_km2 END AS stops_per_km2,
        CASE WHEN isfinite(pct_transit) THEN pct_transit END AS pct_transit,
        CASE
            WHEN isfinite(pct_white) AND pct_white > 50 THEN 'Majority White'
            WHEN isfinite(pct_black) AND pct_black > 50 THEN 'Majority Black'
            WHEN isfinite(pct_hispanic) AND pct_hispanic > 50 THEN 'Majority Hispanic'
            ELSE 'Diverse'
        END AS demographic_category,
        ['Q1_Lowest', 'Q2_Low', 'Q3_Middle', 'Q4_High', 'Q5_Highest'][
            greatest(1, ceil(5 * poorer / greatest(last_place, 1)))::INT
        ] AS income_quintile
    FROM ranked
),
grouped AS (
    SELECT *
    FROM labelled UNPIVOT (group_label FOR split_by IN (demographic_category, income_quintile))
),
boxed AS (
    SELECT
        *,
        quantile_cont(x, 0.25) OVER w AS q25,
        quantile_cont(x, 0.75) OVER w AS q75,
        x BETWEEN q25 - 1.5 * (q75 - q25) - 1e-9 AND q75 + 1.5 * (q75 - q25) + 1e-9 AS inside
    FROM grouped UNPIVOT (x FOR column_name IN (stops_per_km2, pct_transit))
    WINDOW w AS (PARTITION BY metro_key, split_by, group_label, column_name)
)
SELECT
    metro_key,
    split_by,
    group_label,
    column_name,
    count(*) AS n,
    avg(x) AS mean,
    q25,
    median(x) AS q50,
    q75,
    least(min(x) FILTER (inside), q25) AS whisker_low,
    greatest(max(x) FILTER (inside), q75) AS whisker_high,
    count(*) FILTER (NOT inside) AS n_outliers
FROM boxed
GROUP BY metro_key, split_by, group_label, column_name, q25, q75
