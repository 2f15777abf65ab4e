-- How often each pair of area columns is missing together, and the correlation of their gaps.
WITH indicators AS (
    SELECT
        row_id AS id,
        coalesce(
            CASE
                WHEN typeof(COLUMNS(*)) = 'DOUBLE'
                THEN NOT isfinite(TRY_CAST(COLUMNS(*)::VARCHAR AS DOUBLE))
                ELSE COLUMNS(*)::VARCHAR = '?'
            END,
            true
        )::INT
    FROM areas
),
gaps AS (UNPIVOT indicators ON COLUMNS(* EXCLUDE (id)) INTO NAME name VALUE gap)
SELECT
    a.name AS column_a,
    b.name AS column_b,
    sum(a.gap * b.gap)::BIGINT AS n_both,
    CASE WHEN min(a.gap) < max(a.gap) AND min(b.gap) < max(b.gap) THEN corr(a.gap, b.gap) END AS r
FROM gaps AS a
JOIN gaps AS b USING (id)
GROUP BY ALL
