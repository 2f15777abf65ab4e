-- Each metro's line of rent burden on commute time over the distinct revisions.
WITH points AS (
    SELECT DISTINCT revision_id, metro_key, commute_min_proxy AS x, rent_to_income AS y
    FROM area_revisions
    WHERE isfinite(commute_min_proxy) AND isfinite(rent_to_income)
)
SELECT
    metro_key,
    count(*) AS n,
    CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
    CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN regr_r2(y, x) END AS r2
FROM points
GROUP BY metro_key
HAVING n >= 6
