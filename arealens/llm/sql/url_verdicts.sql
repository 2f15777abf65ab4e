-- The patterns below hold for URLs that are already canonical.
WITH parts AS (
    SELECT
        page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
sites (site_verdict, site, prefix) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
),
judged AS (
    SELECT
        page_id, host, path,
        arg_max(site || prefix, length(site || prefix)) AS rule,
        arg_max(site_verdict, length(site || prefix)) AS site_verdict,
        CASE
            WHEN regexp_matches(host, 'casino|poker|-bets\.|betting') THEN 'gambling'
            WHEN regexp_matches(host, 'porn|\.xxx$') THEN 'adult'
            WHEN regexp_matches(host, 'spam-|link-farm|cheap-pills') THEN 'spam'
            WHEN regexp_matches(path, '/(login|cart)(/|$)|/wp-admin/') THEN 'account'
            WHEN regexp_matches(path, '\.(exe|zip|jpg|png|mp4)$') THEN 'binary'
        END AS pattern
    FROM parts
    LEFT JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
    GROUP BY page_id, host, path
)
SELECT
    page_id, host, path, rule,
    coalesce(site_verdict, if(pattern IS NULL, 'allow', 'block')) AS verdict,
    coalesce(rule, pattern) AS reason
FROM judged
