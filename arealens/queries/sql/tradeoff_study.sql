-- Each metro's areas in the four quadrants around the medians of all metros.
WITH centred AS (
    SELECT
        *,
        median(commute_min_proxy) FILTER (isfinite(commute_min_proxy)) OVER () AS commute_median,
        median(rent_to_income) FILTER (isfinite(rent_to_income)) OVER () AS rent_median
    FROM areas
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
    WHERE isfinite(commute_min_proxy) AND isfinite(rent_to_income)
)
SELECT
    metro_key,
    quadrant,
    count(*) FILTER (own_quadrant = quadrant) AS n_areas,
    100 * n_areas / count(*) AS pct,
    commute_median,
    rent_median
FROM placed
GROUP BY metro_key, quadrant, commute_median, rent_median
