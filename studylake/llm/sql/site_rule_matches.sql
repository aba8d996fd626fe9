WITH sites (site, start) AS (VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')),
split AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS parts FROM pages),
urls AS (
    SELECT page_id, translate(parts.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        parts.path AS path
    FROM split)
SELECT *, (
    SELECT max_by(site || start, length(site || start)) FROM sites
    WHERE ends_with('.' || host, '.' || site) AND starts_with(path, start)) AS rule
FROM urls
