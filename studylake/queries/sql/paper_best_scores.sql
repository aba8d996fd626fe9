SELECT userid, paperviewid, paperviewname, chaptername, pointname, sitecoursename, coursename, majorname, shortname,
       papername, score, (dense_rank() OVER (PARTITION BY dt, paperviewid ORDER BY score DESC))::INT AS rk, dt, dn
FROM {quiz_answer_detail}
WHERE score IS NOT NULL
QUALIFY rk <= 3
