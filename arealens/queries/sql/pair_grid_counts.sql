-- Each metro's areas on a 20 by 20 grid for every pair of core measures.
WITH measures AS (
    SELECT row_id, metro_key, name, CASE WHEN isfinite(raw) THEN raw END AS x
    FROM areas UNPIVOT INCLUDE NULLS (raw FOR name IN (
        rent_to_income, long45_share, long60_share, commute_min_proxy, ttw_total, zori,
        stops_per_km2
    ))
),
binned AS (
    SELECT
        *,
        list_position([
            'rent_to_income', 'long45_share', 'long60_share', 'commute_min_proxy', 'ttw_total',
            'zori', 'stops_per_km2'
        ], name) AS place,
        min(x) OVER (PARTITION BY metro_key, name) AS lo,
        max(x) OVER (PARTITION BY metro_key, name) AS hi,
        IF(lo = hi, 1, least(20, floor(20 * (x - lo) / (hi - lo)) + 1))::INT AS bin
    FROM measures
    WHERE x IS NOT NULL
)
SELECT
    metro_key,
    a.name AS column_x,
    b.name AS column_y,
    a.bin AS bin_x,
    b.bin AS bin_y,
    count(*) AS n_areas
FROM binned AS a
JOIN binned AS b USING (row_id, metro_key)
WHERE a.place < b.place
GROUP BY ALL
