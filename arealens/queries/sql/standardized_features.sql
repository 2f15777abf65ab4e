-- Long-commute shares, within-metro z-scores and the combined pressure score.
WITH earners AS (
    SELECT
        row_id,
        metro_key,
        CASE WHEN isfinite(rent_to_income) THEN rent_to_income END AS rent_to_income,
        CASE WHEN isfinite(commute_min_proxy) THEN commute_min_proxy END AS commute_min_proxy,
        CASE WHEN isfinite(pct_car) THEN pct_car END AS pct_car,
        CASE WHEN isfinite(stops_per_km2) THEN stops_per_km2 END AS stops_per_km2,
        CASE WHEN isfinite(total_pop) THEN total_pop END AS total_pop,
        CASE WHEN isfinite(pct_commute_45_59) THEN pct_commute_45_59 END AS long_part,
        CASE WHEN isfinite(pct_commute_60_plus) THEN pct_commute_60_plus END AS longest_part,
        long_part + longest_part AS pct_long_commute
    FROM areas
    WHERE isfinite(median_income) AND median_income > 0
),
scores AS (
    SELECT
        row_id,
        name,
        IF(min(x) OVER w = max(x) OVER w, 0, (x - avg(x) OVER w) / stddev_pop(x) OVER w) AS z
    FROM earners UNPIVOT (
        x FOR name IN (commute_min_proxy, pct_car, stops_per_km2, total_pop, pct_long_commute)
    )
    WINDOW w AS (PARTITION BY metro_key, name)
)
SELECT
    row_id,
    metro_key,
    pct_long_commute,
    any_value(coalesce(long_part, 0) + coalesce(longest_part, 0)) AS pct_long_commute_filled,
    max(z) FILTER (name = 'commute_min_proxy') AS commute_min_proxy_std,
    max(z) FILTER (name = 'pct_car') AS pct_car_std,
    max(z) FILTER (name = 'stops_per_km2') AS stops_per_km2_std,
    max(z) FILTER (name = 'total_pop') AS total_pop_std,
    max(z) FILTER (name = 'pct_long_commute') AS pct_long_commute_std,
    any_value(rent_to_income) + commute_min_proxy_std AS combined_pressure
FROM earners
LEFT JOIN scores USING (row_id)
GROUP BY row_id, metro_key, pct_long_commute
