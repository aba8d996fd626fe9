WITH ordered AS (
    SELECT *, row_number() OVER in_order AS nth,
           greatest(pe - greatest(ps, max(pe) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), 0)
               AS fresh
    FROM {plays}
    WINDOW in_order AS (PARTITION BY userid, cwareid, videoid ORDER BY ps, pe, ts, te, msg_partition, msg_offset)
)
SELECT userid, cwareid, videoid, sum(seconds)::BIGINT AS totaltime,
       sum(CASE WHEN pe > ps THEN seconds::HUGEINT * fresh // (pe - ps) WHEN nth = 1 THEN seconds ELSE 0 END)::BIGINT
           AS effecttime,
       sum(fresh)::BIGINT AS completetime
FROM ordered
GROUP BY ALL
