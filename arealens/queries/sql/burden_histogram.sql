-- Rent burden in 60 equal bins.
WITH burdens AS (
    SELECT
        rent_to_income AS x,
        IF(min(x) OVER () = max(x) OVER (), 0.5, 0) AS margin,
        min(x) OVER () - margin AS lo,
        max(x) OVER () + margin AS hi
    FROM areas
    WHERE isfinite(rent_to_income)
)
SELECT
    bin::INT AS bin,
    lo + (hi - lo) * (bin - 1) / 60 AS bin_low,
    lo + (hi - lo) * bin / 60 AS bin_high,
    count(*) FILTER (least(60, floor(60 * (x - lo) / (hi - lo)) + 1) = bin) AS n_values
FROM (SELECT *, unnest(generate_series(1, 60)) AS bin FROM burdens)
GROUP BY bin, lo, hi
