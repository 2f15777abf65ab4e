-- Each group's mean z-scores of rent burden and commute time within its metro.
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
scored AS (
    SELECT
        *,
        CASE
            WHEN min(rent_to_income) OVER w < max(rent_to_income) OVER w
            THEN (rent_to_income - avg(rent_to_income) OVER w)
                / stddev_samp(rent_to_income) OVER w
        END AS rent_z,
        CASE
            WHEN min(commute_min_proxy) OVER w < max(commute_min_proxy) OVER w
            THEN (commute_min_proxy - avg(commute_min_proxy) OVER w)
                / stddev_samp(commute_min_proxy) OVER w
        END AS commute_z
    FROM grouped
    WINDOW w AS (PARTITION BY metro_key, split_by)
)
SELECT
    metro_key,
    split_by,
    group_label,
    count(*) AS n_areas,
    avg(rent_z) AS rent_zscore,
    avg(commute_z) AS commute_zscore
FROM scored
GROUP BY metro_key, split_by, group_label
