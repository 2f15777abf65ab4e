-- Pairwise correlations of the core measures, per metro and pooled.
WITH measures AS (
    SELECT row_id, metro_key, name, CASE WHEN isfinite(raw) THEN raw END AS x
    FROM areas UNPIVOT INCLUDE NULLS (raw FOR name IN (
        rent_to_income, long45_share, long60_share, commute_min_proxy, ttw_total, zori,
        stops_per_km2
    ))
),
pairs AS (
    SELECT
        metro_key,
        a.name AS column_a,
        b.name AS column_b,
        IF(b.x IS NULL, NULL, a.x) AS x,
        IF(a.x IS NULL, NULL, b.x) AS y
    FROM measures AS a
    JOIN measures AS b USING (row_id, metro_key)
)
SELECT
    metro_key,
    column_a,
    column_b,
    count(x) AS n,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
FROM pairs
GROUP BY column_a, column_b, ROLLUP (metro_key)
