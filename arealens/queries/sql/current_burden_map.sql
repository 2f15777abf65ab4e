WITH figures AS (
    SELECT *, false AS revised, row_id AS source_id FROM areas
    UNION ALL BY NAME
    SELECT *, true AS revised, revision_id AS source_id FROM area_revisions
),
latest AS (
    SELECT *, regexp_extract(zcta5ce, '[0-9]{5}') AS code
    FROM figures
    WHERE code <> '' AND period IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY district_id, code
        ORDER BY period DESC, revised DESC, received_at DESC, source_id DESC
    ) = 1
),
drawn AS (
    SELECT
        date_trunc('month', period)::DATE AS month_start,
        boundary_id,
        metro_key,
        latest.district_id,
        code,
        geometry_wkb,
        CASE WHEN isfinite(rent_to_income) THEN rent_to_income END AS rent_to_income,
        CASE WHEN isfinite(commute_min_proxy) THEN commute_min_proxy END AS commute_min_proxy
    FROM latest
    JOIN area_boundaries AS outlines
        ON outlines.district_id = latest.district_id
        AND regexp_extract(zcta5ce20, '[0-9]{5}') = code
)
SELECT
    *,
    (rent_to_income - min(rent_to_income) OVER metro)
        / nullif(max(rent_to_income) OVER metro - min(rent_to_income) OVER metro, 0)
        AS rent_scaled,
    (commute_min_proxy - min(commute_min_proxy) OVER metro)
        / nullif(max(commute_min_proxy) OVER metro - min(commute_min_proxy) OVER metro, 0)
        AS commute_scaled
FROM drawn
WINDOW metro AS (PARTITION BY metro_key)
