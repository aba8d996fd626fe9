SELECT paperviewid, paperviewname, max(score) AS maxscore, min(score) AS minscore, dt, dn
FROM {quiz_answer_detail}
GROUP BY ALL
