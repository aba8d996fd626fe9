WITH marked AS (
    SELECT *, coalesce(ts::HUGEINT - max(te) OVER earlier > 1800000, true) AS opens
    FROM {plays}
    WINDOW earlier AS (PARTITION BY userid ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT userid AS uid, min(ts) AS session_start, max(te) AS session_end, count(*) AS plays,
       count(DISTINCT (cwareid, videoid)) AS videos, sum(seconds)::BIGINT AS totaltime
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY userid ORDER BY ts) AS nth FROM marked)
GROUP BY userid, nth
