-- The areas whose rent burden lies beyond their metro's fences.
WITH fenced AS (
    SELECT
        *,
        quantile_cont(rent_to_income, 0.25) OVER (PARTITION BY metro_key) AS q25,
        quantile_cont(rent_to_income, 0.75) OVER (PARTITION BY metro_key) AS q75,
        q25 - 1.5 * (q75 - q25) AS fence_low,
        q75 + 1.5 * (q75 - q25) AS fence_high
    FROM areas
    WHERE isfinite(rent_to_income)
)
SELECT
    row_id,
    metro_key,
    zcta5ce,
    rent_to_income,
    IF(rent_to_income < fence_low, 'low', 'high') AS side,
    fence_low,
    fence_high
FROM fenced
WHERE rent_to_income NOT BETWEEN fence_low - 1e-9 AND fence_high + 1e-9
