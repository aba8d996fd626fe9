WITH rated AS (
    SELECT dn, questionid, question_answer,
           (sum(question_answer) OVER learner - sum(question_answer) OVER own)::DOUBLE
               / nullif(count(*) OVER learner - count(*) OVER own, 0) AS rest
    FROM {answer_clean}
    WHERE dn IS NOT NULL AND question_answer IN (0, 1)
    WINDOW learner AS (PARTITION BY dn, userid), own AS (PARTITION BY dn, userid, questionid)
)
SELECT dn, questionid, count(*) AS answers, avg(question_answer) AS right_rate,
       CASE WHEN min(rest) = max(rest) OR min(question_answer) = max(question_answer) THEN NULL
            WHEN abs(corr(question_answer, rest)) <= 1e-9 THEN 0
            ELSE corr(question_answer, rest) END AS discrimination
FROM rated
WHERE rest IS NOT NULL
GROUP BY ALL
