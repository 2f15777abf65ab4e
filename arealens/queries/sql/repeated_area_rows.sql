-- Sets of rows that agree in everything but their id.
WITH measures AS (
    SELECT
        row_id,
        CASE WHEN isfinite(COLUMNS(* EXCLUDE (row_id))) THEN COLUMNS(* EXCLUDE (row_id)) END
    FROM (SELECT * EXCLUDE (metro_key, district_id, zcta5ce, period, income_segment) FROM areas)
),
copies AS (
    SELECT
        min(row_id) AS first_row_id,
        max(row_id) AS last_row_id,
        count(*) AS n_copies,
        metro_key, district_id, zcta5ce, period, income_segment,
        measures.* EXCLUDE (row_id)
    FROM areas
    JOIN measures USING (row_id)
    GROUP BY ALL
)
SELECT first_row_id, last_row_id, n_copies, metro_key, district_id, zcta5ce
FROM copies
WHERE n_copies > 1
