-- 1 for each missing answer, else 0.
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
SELECT response_id, (COLUMNS(* EXCLUDE (response_id)) IS NULL)::INT
FROM cleared
