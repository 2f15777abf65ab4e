-- Each area's current figures: the newest period wins, and revisions beat the snapshot.
WITH candidates AS (
    SELECT *, nullif(regexp_extract(zcta5ce, '[0-9]{5}'), '') AS code
    FROM (FROM areas UNION ALL BY NAME FROM area_revisions)
)
SELECT
    district_id,
    code,
    metro_key,
    period,
    CASE WHEN isfinite(rent_to_income) THEN rent_to_income END AS rent_to_income,
    CASE WHEN isfinite(commute_min_proxy) THEN commute_min_proxy END AS commute_min_proxy,
    CASE WHEN isfinite(renter_share) THEN renter_share END AS renter_share,
    CASE WHEN isfinite(pct_car) THEN pct_car END AS pct_car,
    CASE WHEN isfinite(pop_density) THEN pop_density END AS pop_density,
    CASE WHEN isfinite(stops_per_km2) THEN stops_per_km2 END AS stops_per_km2,
    CASE WHEN isfinite(zori) THEN zori END AS zori,
    CASE
        WHEN row_id IS NOT NULL THEN 'kept'
        WHEN count(row_id) OVER (PARTITION BY district_id, code) > 0 THEN 'updated'
        ELSE 'inserted'
    END AS outcome
FROM candidates
WHERE code IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY district_id, code
    ORDER BY
        period DESC NULLS LAST, row_id IS NULL DESC, received_at DESC, revision_id DESC, row_id DESC
) = 1
