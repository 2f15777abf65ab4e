-- The keys that do not match one row of figures to one outline.
WITH keys (district_id, code, is_area) AS (
    SELECT district_id, nullif(regexp_extract(zcta5ce, '[0-9]{5}'), ''), true FROM areas
    UNION ALL
    SELECT district_id, nullif(regexp_extract(zcta5ce20, '[0-9]{5}'), ''), false
    FROM area_boundaries
)
SELECT
    district_id,
    code,
    count(*) FILTER (is_area) AS n_areas,
    count(*) FILTER (NOT is_area) AS n_boundaries,
    CASE
        WHEN code IS NULL THEN 'no_code'
        WHEN n_areas > 1 OR n_boundaries > 1 THEN 'repeated'
        WHEN n_boundaries = 0 THEN 'no_boundary'
        WHEN n_areas = 0 THEN 'no_area'
    END AS problem
FROM keys
GROUP BY district_id, code
HAVING problem IS NOT NULL
