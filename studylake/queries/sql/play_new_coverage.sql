-- Every second of a video belongs to the learner's first play that holds it.
WITH firsts AS (
    SELECT min((arrived_at, msg_partition, msg_offset)) AS play
    FROM (SELECT *, unnest(range(ps, pe)) AS position FROM {plays})
    GROUP BY userid, cwareid, videoid, position
)
SELECT msg_partition, msg_offset, userid, cwareid, videoid, ps, pe, coalesce(owned, 0) AS new_seconds
FROM {plays}
LEFT JOIN (SELECT play[2] AS msg_partition, play[3] AS msg_offset, count(*) AS owned FROM firsts GROUP BY ALL)
          USING (msg_partition, msg_offset)
