-- Each metro's areas by demographic category, income quintile and delivered segment.
WITH ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY metro_key ORDER BY median_income) - 1 AS poorer,
        count(*) OVER (PARTITION BY metro_key) - 1 AS last_place
    FROM areas
    WHERE isfinite(median_income) AND median_income > 0
),
labels (metro_key, split_by, group_label) AS (
    SELECT
        metro_key,
        'demographic_category',
        CASE
            WHEN isfinite(pct_white) AND pct_white > 50 THEN 'Majority White'
            WHEN isfinite(pct_black) AND pct_black > 50 THEN 'Majority Black'
            WHEN isfinite(pct_hispanic) AND pct_hispanic > 50 THEN 'Majority Hispanic'
            ELSE 'Diverse'
        END
    FROM areas
    UNION ALL
    SELECT
        metro_key,
        'income_quintile',
        ['Q1_Lowest', 'Q2_Low', 'Q3_Middle', 'Q4_High', 'Q5_Highest'][
            greatest(1, ceil(5 * poorer / greatest(last_place, 1)))::INT
        ]
    FROM ranked
    UNION ALL
    SELECT
        metro_key,
        'income_segment',
        IF(income_segment IN ('Low', 'Medium', 'High'), income_segment, 'missing')
    FROM areas
)
SELECT
    *,
    count(*) AS n_areas,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY metro_key, split_by) AS pct
FROM labels
GROUP BY metro_key, split_by, group_label
