-- Each metro's line of rent burden on each population share.
WITH points AS (
    SELECT metro_key, share_name, x, rent_to_income AS y
    FROM areas UNPIVOT (
        x FOR share_name IN (pct_white, pct_black, pct_asian, pct_hispanic, pct_other)
    )
    WHERE isfinite(x) AND isfinite(rent_to_income) AND isfinite(commute_min_proxy)
        AND isfinite(stops_per_km2) AND isfinite(pct_car) AND isfinite(median_income)
)
SELECT
    metro_key,
    share_name,
    count(*) AS n,
    CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
    CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN regr_r2(y, x) END AS r2
FROM points
GROUP BY metro_key, share_name
HAVING n >= 2
