-- The text answers of the households that skipped each other question.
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
),
gaps AS (
    UNPIVOT (SELECT response_id, COLUMNS(* EXCLUDE (response_id)) IS NULL FROM cleared)
    ON COLUMNS(* EXCLUDE (response_id)) INTO NAME column_name VALUE is_missing
),
answers AS (
    SELECT response_id, pattern_column, pattern_value
    FROM cleared UNPIVOT INCLUDE NULLS (
        pattern_value FOR pattern_column IN (metro_key, tenure, dwelling_type, commute_mode, remarks)
    )
)
SELECT column_name AS missing_column, pattern_column, pattern_value, count(*) AS n_rows
FROM gaps
JOIN answers USING (response_id)
WHERE is_missing AND column_name <> pattern_column
GROUP BY ALL
