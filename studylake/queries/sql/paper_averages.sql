-- Means are rounded half away from zero in whole tenths.
WITH sums AS (
    SELECT paperviewid, paperviewname, dt, dn, (sum(score) * 10)::HUGEINT AS score_tenths, count(score) AS scores,
           sum(spendtime) * 10 AS time_tenths, count(*) AS answers
    FROM {quiz_answer_detail} GROUP BY ALL
)
SELECT paperviewid, paperviewname,
       try_cast((2 * score_tenths + sign(score_tenths) * scores) // (2 * scores) / 10 AS DECIMAL(4,1)) AS avgscore,
       try_cast((2 * time_tenths + sign(time_tenths) * answers) // (2 * answers) / 10 AS DECIMAL(10,1)) AS avgspendtime,
       dt, dn
FROM sums
