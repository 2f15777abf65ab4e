-- Each metro's groups in order of their mean share of long commutes.
WITH ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY metro_key ORDER BY median_income) - 1 AS poorer,
        count(*) OVER (PARTITION BY metro_key) - 1 AS last_place
    FROM areas
    WHERE isfinite(median_income) AND median_income > 0
),
labelled AS (
    SELECT
        metro_key,
        CASE
            WHEN isfinite(pct_commute_45_59 + pct_commute_60_plus)
            THEN pct_commute_45_59 + pct_commute_60_plus
        END AS pct_long_commute,
        CASE
            WHEN isfinite(pct_white) AND pct_white > 50 THEN 'Majority White'
            WHEN isfinite(pct_black) AND pct_black > 50 THEN 'Majority Black'
            WHEN isfinite(pct_hispanic) AND pct_hispanic > 50 THEN 'Majority Hispanic'
            ELSE 'Diverse'
        END AS demographic_category,
        ['Q1_Lowest', 'Q2_Low', 'Q3_Middle', 'Q4_High', 'Q5_Highest'][
            greatest(1, ceil(5 * poorer / greatest(last_place, 1)))::INT
        ] AS income_quintile
    FROM ranked
),
grouped AS (
    SELECT *
    FROM labelled UNPIVOT (group_label FOR split_by IN (demographic_category, income_quintile))
)
SELECT
    metro_key,
    split_by,
    group_label,
    count(pct_long_commute) AS n,
    avg(pct_long_commute) AS mean_long_commute,
    (row_number() OVER (
        PARTITION BY metro_key, split_by
        ORDER BY round(mean_long_commute, 9) DESC NULLS LAST, group_label
    ))::INT AS rank_no
FROM grouped
GROUP BY metro_key, split_by, group_label
