WITH rules(verdict, host, path) AS (VALUES
    ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
    ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, u.host, u.path,
    arg_max(r.host || r.path, length(r.host || r.path)) AS rule,
    coalesce(arg_max(r.verdict, length(r.host || r.path)), IF(regexp_matches(u.host,
        '(^|[^a-z])(adult|porn|xxx|bets|betting|casino|poker|pills|viagra|ads|adserver|spam)($|[^a-z])'),
        'block', 'allow')) AS verdict
FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
GROUP BY page_id, u.host, u.path
