-- Each metro's income quintile edges in whole dollars, with halves going to the even number.
WITH edges AS (
    SELECT
        metro_key,
        count(*) AS n,
        unnest([0, 20, 40, 60, 80, 100]) AS pct_level,
        unnest(quantile_cont(median_income, [0, 0.2, 0.4, 0.6, 0.8, 1])) AS edge
    FROM areas
    WHERE isfinite(median_income) AND median_income > 0
    GROUP BY metro_key
)
SELECT metro_key, pct_level, round_even(edge, 0) AS threshold, n
FROM edges
