WITH address AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path
    FROM pages
), rules(domain, folder, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), ruled AS (
    SELECT page_id, host, path, domain || folder AS rule, verdict,
        regexp_matches(host,
            '(^|[^a-z])(adult|bet|bets|betting|casino|escort|pills|poker|porn|slots|warez|xxx)([^a-z]|$)') AS listed
    FROM address LEFT JOIN rules ON (host = domain OR ends_with(host, '.' || domain)) AND starts_with(path, folder)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
)
SELECT page_id, host, path, rule, coalesce(verdict, if(listed, 'block', 'allow')) AS verdict, listed FROM ruled
