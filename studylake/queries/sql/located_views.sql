-- Page views with the pieces of their address's region.
WITH numbered AS (
    SELECT *, list_transform(string_split(regexp_extract(ip, '^\d\d?\d?\.\d\d?\d?\.\d\d?\d?\.\d\d?\d?$'), '.'),
                             lambda octet: try_cast(octet AS BIGINT)) AS octets,
           CASE WHEN list_max(octets) <= 255
                THEN ((octets[1] * 256 + octets[2]) * 256 + octets[3]) * 256 + octets[4] END AS address
    FROM {page_views}
)
SELECT numbered.*, coalesce(pieces[1], 'unknown') AS country, coalesce(pieces[3], 'unknown') AS province,
       coalesce(pieces[4], 'unknown') AS city, coalesce(pieces[5], 'unknown') AS isp
FROM numbered
LEFT JOIN (SELECT *, string_split(region_text, '|') AS pieces FROM ip_regions) ON address BETWEEN start_ip AND end_ip
