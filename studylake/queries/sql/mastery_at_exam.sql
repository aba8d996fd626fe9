WITH points AS (SELECT DISTINCT {int: pointid questionid}, {label: dt dn} FROM {records: point_question}),
     exams AS MATERIALIZED (
         SELECT row_number() OVER () AS pair, *
         FROM (SELECT {int: userid paperviewid questionid question_answer}, {time: lasttime}, {label: dt dn}
               FROM {records: answer_log})
         JOIN points USING (questionid, dt, dn)
         WHERE dn = 'campus' AND lasttime IS NOT NULL)
SELECT e.userid, paperviewid, e.questionid, e.pointid, lasttime AS answered_at, question_answer,
       count(p.userid) AS qz_sum, count(DISTINCT p.questionid) AS qz_count, count(*) FILTER (istrue = '1') AS qz_istrue,
       qz_count / 30 * (qz_istrue / nullif(qz_sum, 0)) AS mastery_rate, e.dt
FROM exams e
LEFT JOIN (FROM {practice_messages} WHERE is_valid) p
       ON p.userid = e.userid AND p.pointid = e.pointid AND p.arrived_at < lasttime
GROUP BY pair, e.userid, paperviewid, e.questionid, e.pointid, lasttime, question_answer, e.dt
