-- Five mean measures per metro, each also scaled from 0 to 1 across metros.
WITH means AS (
    SELECT
        metro_key,
        avg(rent_to_income) FILTER (isfinite(rent_to_income)) AS rent_to_income,
        avg(commute_min_proxy) FILTER (isfinite(commute_min_proxy)) AS commute_min_proxy,
        avg(long45_share) FILTER (isfinite(long45_share)) AS long45_share,
        avg(stops_per_km2) FILTER (isfinite(stops_per_km2)) AS stops_per_km2,
        avg(zori) FILTER (isfinite(zori)) AS zori
    FROM areas
    GROUP BY metro_key
)
SELECT
    *,
    (rent_to_income - min(rent_to_income) OVER ())
        / nullif(max(rent_to_income) OVER () - min(rent_to_income) OVER (), 0)
        AS rent_to_income_norm,
    (commute_min_proxy - min(commute_min_proxy) OVER ())
        / nullif(max(commute_min_proxy) OVER () - min(commute_min_proxy) OVER (), 0)
        AS commute_min_proxy_norm,
    (long45_share - min(long45_share) OVER ())
        / nullif(max(long45_share) OVER () - min(long45_share) OVER (), 0)
        AS long45_share_norm,
    (stops_per_km2 - min(stops_per_km2) OVER ())
        / nullif(max(stops_per_km2) OVER () - min(stops_per_km2) OVER (), 0)
        AS stops_per_km2_norm,
    (zori - min(zori) OVER ())
        / nullif(max(zori) OVER () - min(zori) OVER (), 0)
        AS zori_norm
FROM means
