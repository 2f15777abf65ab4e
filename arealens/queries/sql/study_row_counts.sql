-- Each metro's rows, and those that each study can use.
WITH flagged AS (
    SELECT
        *,
        isfinite(median_income) AND median_income > 0 AS has_income,
        isfinite(rent_to_income) AND isfinite(commute_min_proxy) AND isfinite(pct_car) AS has_basics
    FROM areas
    FULL JOIN (SELECT metro_key FROM metros) USING (metro_key)
)
SELECT
    metro_key,
    count(row_id) AS n_rows,
    count(*) FILTER (
        isfinite(rent_to_income) OR isfinite(long45_share) OR isfinite(long60_share)
        OR isfinite(commute_min_proxy) OR isfinite(ttw_total) OR isfinite(zori)
        OR isfinite(stops_per_km2)
    ) AS n_any_measure,
    count(*) FILTER (has_income) AS n_income_valid,
    count(*) FILTER (has_basics AND has_income AND isfinite(stops_per_km2) AND isfinite(total_pop))
        AS n_baseline,
    count(*) FILTER (has_basics AND isfinite(renter_share) AND isfinite(pop_density)) AS n_index,
    count(*) FILTER (has_basics AND isfinite(stops_per_km2) AND isfinite(median_income)) AS n_cluster
FROM flagged
GROUP BY ROLLUP (metro_key)
