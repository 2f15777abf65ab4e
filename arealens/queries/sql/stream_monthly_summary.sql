-- Statistics of the distinct revisions per metro, month and measure.
WITH measures AS (
    SELECT metro_key, period, column_name, CASE WHEN isfinite(raw) THEN raw END AS x
    FROM (SELECT DISTINCT ON (revision_id) * FROM area_revisions WHERE period IS NOT NULL)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        rent_to_income, commute_min_proxy, renter_share, pct_car, pop_density, stops_per_km2,
        zori
    ))
)
SELECT
    metro_key,
    date_trunc('month', period)::DATE AS month_start,
    column_name,
    count(x) AS n,
    100 * (count(*) - count(x)) / count(*) AS missing_pct,
    avg(x) AS mean,
    stddev_samp(x) AS std,
    min(x) AS min_value,
    max(x) AS max_value
FROM measures
GROUP BY ALL
