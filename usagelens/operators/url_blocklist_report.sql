-- Pages and distinct hosts that each blocklist rule and each list would block: every rule tried on every url.
WITH urls AS (
    SELECT page_id,
        lower(regexp_replace(regexp_replace(regexp_extract(url, '(?s)^.*?://([^/?#]*)', 1), '(?s)^.*@', ''), ':[0-9]*$', '')) AS host,
        regexp_extract(url, '(?s)^.*?://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
rules AS (
    SELECT list_name, rule_id, regexp_replace(trim(pattern, w.chars), '/$', '') AS pattern
    FROM url_blocklist, (SELECT {white_space} AS chars) AS w
),
parts AS (
    SELECT list_name, rule_id, lower(split_part(pattern, '/', 1)) AS host, regexp_extract(pattern, '(?s)^[^/]*(.*)', 1) AS path
    FROM rules
),
blocked AS (
    SELECT r.list_name, r.rule_id, u.page_id, u.host
    FROM parts AS r JOIN urls AS u
    ON r.host <> '' AND u.host <> '' AND (u.host = r.host OR ends_with(u.host, '.' || r.host))
        AND (u.path = r.path OR starts_with(u.path, r.path || '/'))
)
SELECT 'rule' AS scope, r.list_name, r.rule_id, count(b.page_id) AS pages, count(DISTINCT b.host) AS hosts
FROM parts AS r LEFT JOIN blocked AS b ON r.rule_id = b.rule_id
GROUP BY ALL
UNION ALL
SELECT 'list', r.list_name, NULL, count(DISTINCT b.page_id), count(DISTINCT b.host)
FROM parts AS r LEFT JOIN blocked AS b ON r.rule_id = b.rule_id
GROUP BY r.list_name
