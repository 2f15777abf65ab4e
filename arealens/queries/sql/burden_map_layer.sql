-- Outlines with their rent burden and commute time, scaled from 0 to 1 per metro.
WITH figures AS (
    SELECT
        row_id,
        metro_key,
        district_id,
        nullif(regexp_extract(zcta5ce, '[0-9]{5}'), '') AS code,
        CASE WHEN isfinite(rent_to_income) THEN rent_to_income END AS burden,
        CASE WHEN isfinite(commute_min_proxy) THEN commute_min_proxy END AS commute
    FROM areas
),
outlines AS (
    SELECT *, nullif(regexp_extract(zcta5ce20, '[0-9]{5}'), '') AS code FROM area_boundaries
)
SELECT
    row_id,
    boundary_id,
    metro_key,
    district_id,
    code,
    geometry_wkb,
    burden AS rent_to_income,
    commute AS commute_min_proxy,
    (burden - min(burden) OVER w) / nullif(max(burden) OVER w - min(burden) OVER w, 0)
        AS rent_scaled,
    (commute - min(commute) OVER w) / nullif(max(commute) OVER w - min(commute) OVER w, 0)
        AS commute_scaled
FROM figures
JOIN outlines USING (district_id, code)
WINDOW w AS (PARTITION BY metro_key)
