-- The all-text intake with typed columns; unreadable cells are null.
WITH numbers AS (
    SELECT
        intake_id,
        CASE
            WHEN regexp_full_match(
                COLUMNS(* EXCLUDE (intake_id)), ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'
            ) AND isfinite(TRY_CAST(COLUMNS(* EXCLUDE (intake_id)) AS DOUBLE))
            THEN TRY_CAST(COLUMNS(* EXCLUDE (intake_id)) AS DOUBLE)
        END
    FROM (SELECT * EXCLUDE (metro_key, zcta5ce, period, income_segment) FROM area_intake)
)
SELECT
    intake_id,
    metro_key,
    zcta5ce,
    CASE
        WHEN regexp_full_match(period, ' *\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)? *| *\d\d?/\d\d?/\d{4} *')
        THEN try_strptime(trim(period, ' '), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y'])
    END AS period,
    numbers.* EXCLUDE (intake_id),
    CASE WHEN income_segment IN ('Low', 'Medium', 'High') THEN income_segment END AS income_segment,
    list_position(['Low', 'Medium', 'High'], income_segment) AS segment_order
FROM area_intake
JOIN numbers USING (intake_id)
