-- A range starts wherever no play that starts earlier reaches.
WITH stretches AS (
    SELECT userid, cwareid, videoid, ps, pe, count(*) AS repeats FROM {plays} GROUP BY ALL
), starts AS (
    SELECT DISTINCT userid, cwareid, videoid, ps, ps AS range_start FROM stretches s
    WHERE NOT EXISTS (FROM stretches e WHERE e.userid = s.userid AND e.cwareid = s.cwareid AND e.videoid = s.videoid
                                         AND e.ps < s.ps AND e.pe >= s.ps)
)
SELECT userid, cwareid, videoid, range_start, max(pe) AS range_end, sum(repeats)::BIGINT AS plays
FROM stretches ASOF JOIN starts USING (userid, cwareid, videoid, ps)
GROUP BY ALL
