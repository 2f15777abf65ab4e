-- Each area's majority group and its largest group.
SELECT
    row_id,
    metro_key,
    CASE
        WHEN isfinite(pct_white) AND pct_white > 50 THEN 'Majority White'
        WHEN isfinite(pct_black) AND pct_black > 50 THEN 'Majority Black'
        WHEN isfinite(pct_hispanic) AND pct_hispanic > 50 THEN 'Majority Hispanic'
        ELSE 'Diverse'
    END AS majority_label,
    CASE greatest(
        CASE WHEN isfinite(pct_white) THEN pct_white END,
        CASE WHEN isfinite(pct_black) THEN pct_black END,
        CASE WHEN isfinite(pct_hispanic) THEN pct_hispanic END
    )
        WHEN pct_white THEN 'Plurality White'
        WHEN pct_black THEN 'Plurality Black'
        WHEN pct_hispanic THEN 'Plurality Hispanic'
    END AS plurality_label
FROM areas
