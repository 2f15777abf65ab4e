-- Mean, median and deviation of four measures in each category and income quintile.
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
        CASE WHEN isfinite(rent_to_income) THEN rent_to_income END AS rent_to_income,
        CASE WHEN isfinite(commute_min_proxy) THEN commute_min_proxy END AS commute_min_proxy,
        CASE
            WHEN isfinite(pct_commute_45_59 + pct_commute_60_plus)
            THEN pct_commute_45_59 + pct_commute_60_plus
        END AS pct_long_commute,
        CASE WHEN isfinite(stops_per_km2) THEN stops_per_km2 END AS stops_per_km2,
        zcta5ce,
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
)
SELECT
    metro_key,
    split_by,
    group_label,
    avg(rent_to_income) AS rent_to_income_mean,
    median(rent_to_income) AS rent_to_income_median,
    stddev_samp(rent_to_income) AS rent_to_income_std,
    avg(commute_min_proxy) AS commute_min_proxy_mean,
    median(commute_min_proxy) AS commute_min_proxy_median,
    stddev_samp(commute_min_proxy) AS commute_min_proxy_std,
    avg(pct_long_commute) AS pct_long_commute_mean,
    median(pct_long_commute) AS pct_long_commute_median,
    stddev_samp(pct_long_commute) AS pct_long_commute_std,
    avg(stops_per_km2) AS stops_per_km2_mean,
    median(stops_per_km2) AS stops_per_km2_median,
    stddev_samp(stops_per_km2) AS stops_per_km2_std,
    count(zcta5ce) AS n_zctas
FROM grouped
GROUP BY metro_key, split_by, group_label
