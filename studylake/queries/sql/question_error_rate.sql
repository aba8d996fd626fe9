SELECT questionid, errcount, rightcount,
       ((201 * errcount + rightcount) // (2 * (errcount + rightcount)) / 100)::DECIMAL(4,2) AS rate, dt, dn
FROM (SELECT questionid, dt, dn, count(*) FILTER (user_question_answer = 0) AS errcount,
             count(*) FILTER (user_question_answer = 1) AS rightcount
      FROM {quiz_answer_detail} GROUP BY ALL)
WHERE errcount > 0 AND rightcount > 0
