WITH numbers AS (
    SELECT row_id, name, value, min(value) OVER whole AS lo, max(value) OVER whole AS hi
    FROM (
        UNPIVOT (SELECT * EXCLUDE (metro_key, district_id, zcta5ce, period, income_segment) FROM areas)
        ON COLUMNS(* EXCLUDE (row_id))
    )
    WHERE isfinite(value)
    WINDOW whole AS (PARTITION BY name)
    QUALIFY lo < hi
),
cells AS (
    SELECT row_id, name, value, least(9, floor(10 * (value - lo) / (hi - lo)))::INT::VARCHAR AS level
    FROM numbers
    UNION ALL
    SELECT row_id, name, NULL, value
    FROM (
        UNPIVOT (SELECT row_id, metro_key, zcta5ce, income_segment FROM areas)
        ON COLUMNS(* EXCLUDE (row_id))
    )
    QUALIFY count(DISTINCT value) OVER (PARTITION BY name) BETWEEN 2 AND 100
),
kinds AS (
    SELECT DISTINCT name, value IS NOT NULL AS is_number FROM cells
),
pairs AS (
    SELECT a.name AS column_a, b.name AS column_b, a.value AS x, b.value AS y, a.level AS u, b.level AS v
    FROM cells AS a JOIN cells AS b ON a.row_id = b.row_id AND a.name < b.name
),
ranks AS (
    SELECT
        column_a,
        column_b,
        rank() OVER by_x + count(*) OVER by_x AS x_rank,
        rank() OVER by_y + count(*) OVER by_y AS y_rank
    FROM pairs
    WHERE x IS NOT NULL AND y IS NOT NULL
    WINDOW
        by_x AS (PARTITION BY column_a, column_b ORDER BY x),
        by_y AS (PARTITION BY column_a, column_b ORDER BY y)
),
crosstab AS (
    SELECT
        column_a, column_b, u, v,
        count(*) AS joint,
        sum(count(*)) OVER (PARTITION BY column_a, column_b, u) AS with_u,
        sum(count(*)) OVER (PARTITION BY column_a, column_b, v) AS with_v
    FROM pairs
    WHERE x IS NULL OR y IS NULL
    GROUP BY column_a, column_b, u, v
),
margins AS (
    SELECT
        column_a, column_b,
        sum(joint)::BIGINT AS n,
        count(DISTINCT u) AS r,
        count(DISTINCT v) AS k,
        sum(joint / with_u * joint / with_v) - 1 AS phi_squared
    FROM crosstab
    GROUP BY ALL
),
figures AS (
    SELECT column_a, column_b, count(*) AS n, nullif(corr(x_rank, y_rank), 'nan') AS association
    FROM ranks
    GROUP BY ALL
    UNION ALL
    SELECT
        column_a, column_b, n,
        sqrt(
            greatest(0, phi_squared * (n - 1) - (r - 1) * (k - 1))
            / nullif(least((r - 1) * (n - r), (k - 1) * (n - k)), 0)
        )
    FROM margins
)
SELECT
    a.name AS column_a,
    b.name AS column_b,
    CASE WHEN a.is_number AND b.is_number THEN 'spearman' ELSE 'cramers_v' END AS method,
    coalesce(n, 0) AS n,
    association
FROM kinds AS a
JOIN kinds AS b ON a.name < b.name
LEFT JOIN figures ON column_a = a.name AND column_b = b.name
