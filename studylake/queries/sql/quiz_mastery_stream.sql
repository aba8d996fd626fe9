SELECT userid, courseid, pointid, count(*) AS qz_sum, count(DISTINCT questionid) AS qz_count,
       count(*) FILTER (istrue = '1') AS qz_istrue, qz_istrue / qz_sum AS correct_rate,
       qz_count / 30 * correct_rate AS mastery_rate,
       string_agg(DISTINCT questionid, ',' ORDER BY questionid) AS questionids, min(createtime) AS createtime
FROM {practice_messages}
WHERE is_valid
GROUP BY userid, courseid, pointid
