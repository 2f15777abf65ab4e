-- Each group's areas in the four quadrants around the medians of its metro.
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
centred AS (
    SELECT
        *,
        median(commute_min_proxy) OVER (PARTITION BY metro_key, split_by) AS commute_median,
        median(rent_to_income) OVER (PARTITION BY metro_key, split_by) AS rent_median
    FROM grouped
),
placed AS (
    SELECT
        *,
        CASE
            WHEN rent_to_income > rent_median AND commute_min_proxy > commute_median
            THEN 'high_pressure'
            WHEN rent_to_income > rent_median THEN 'rent_burdened'
            WHEN commute_min_proxy > commute_median THEN 'commute_burdened'
            ELSE 'affordable'
        END AS own_quadrant,
        unnest(['high_pressure', 'rent_burdened', 'commute_burdened', 'affordable']) AS quadrant
    FROM centred
    WHERE commute_min_proxy IS NOT NULL AND rent_to_income IS NOT NULL
)
SELECT
    metro_key,
    split_by,
    group_label,
    quadrant,
    count(*) FILTER (own_quadrant = quadrant) AS n_areas,
    100 * n_areas / count(*) AS pct
FROM placed
GROUP BY metro_key, split_by, group_label, quadrant
