WITH counted AS (
    SELECT *, count(DISTINCT userid) OVER (PARTITION BY cwareid, videoid) AS audience
    FROM {plays} WHERE ps < pe AND pe <= 86400
)
SELECT cwareid, videoid, segment_start, count(*) AS plays, count(DISTINCT userid) AS viewers,
       count(DISTINCT userid) / max(audience) AS retention_rate
FROM (SELECT *, unnest(range(ps - ps % 30, pe, 30)) AS segment_start FROM counted)
GROUP BY ALL
