-- Each area's newest revision.
SELECT
    district_id,
    nullif(regexp_extract(zcta5ce, '[0-9]{5}'), '') AS code,
    revision_id,
    metro_key,
    period,
    received_at,
    CASE WHEN isfinite(rent_to_income) THEN rent_to_income END AS rent_to_income,
    CASE WHEN isfinite(commute_min_proxy) THEN commute_min_proxy END AS commute_min_proxy,
    CASE WHEN isfinite(renter_share) THEN renter_share END AS renter_share,
    CASE WHEN isfinite(pct_car) THEN pct_car END AS pct_car,
    CASE WHEN isfinite(pop_density) THEN pop_density END AS pop_density,
    CASE WHEN isfinite(stops_per_km2) THEN stops_per_km2 END AS stops_per_km2,
    CASE WHEN isfinite(zori) THEN zori END AS zori
FROM area_revisions
WHERE code IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY district_id, code
    ORDER BY period DESC NULLS LAST, received_at DESC, revision_id DESC
) = 1
