-- The incomplete columns of the household answers, worst first.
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
)
SELECT
    column_name,
    (row_number() OVER (ORDER BY count(*) FILTER (is_missing) DESC, column_name))::INT AS sort_no,
    count(*) AS total_rows,
    count(*) FILTER (is_missing) AS n_missing,
    100 * n_missing / total_rows AS pct_missing,
    total_rows - n_missing AS n_non_null
FROM gaps
GROUP BY column_name
HAVING n_missing > 0
