-- Household answers with missing text as Unknown and missing numbers as the column's median.
WITH cleared AS (
    SELECT
        response_id,
        nullif(metro_key, '?') AS metro_key,
        nullif(tenure, '?') AS tenure,
        nullif(dwelling_type, '?') AS dwelling_type,
        nullif(commute_mode, '?') AS commute_mode,
        nullif(remarks, '?') AS remarks,
        CASE WHEN isfinite(household_size) THEN household_size END AS household_size,
        CASE WHEN isfinite(monthly_rent) THEN monthly_rent END AS monthly_rent,
        CASE WHEN isfinite(household_income) THEN household_income END AS household_income,
        CASE WHEN isfinite(commute_minutes) THEN commute_minutes END AS commute_minutes,
        CASE WHEN isfinite(parking_cost) THEN parking_cost END AS parking_cost
    FROM household_survey
)
SELECT
    response_id,
    coalesce(metro_key, 'Unknown') AS metro_key,
    coalesce(tenure, 'Unknown') AS tenure,
    coalesce(dwelling_type, 'Unknown') AS dwelling_type,
    coalesce(commute_mode, 'Unknown') AS commute_mode,
    coalesce(remarks, 'Unknown') AS remarks,
    coalesce(household_size, median(household_size) OVER ()) AS household_size,
    coalesce(monthly_rent, median(monthly_rent) OVER ()) AS monthly_rent,
    coalesce(household_income, median(household_income) OVER ()) AS household_income,
    coalesce(commute_minutes, median(commute_minutes) OVER ()) AS commute_minutes,
    coalesce(parking_cost, median(parking_cost) OVER ()) AS parking_cost
FROM cleared
