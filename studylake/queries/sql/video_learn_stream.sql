-- The effective time holds where all plays of a learner and video come in one batch.
SELECT *
FROM {video_learn_rebuild}
JOIN (SELECT userid, cwareid, videoid,
             string_agg(range_start || '-' || range_end, ',' ORDER BY range_start) AS play_interval
      FROM {video_watched_ranges} GROUP BY ALL) USING (userid, cwareid, videoid)
