SELECT (5 - bit_count(grouping(dn, businessid, majorid, courseid, chapterid)))::INT AS depth,
       dn, businessid, majorid, courseid, chapterid, count(*) AS answers, count(DISTINCT userid) AS learners,
       avg(score) AS mean_score, avg((score > 60)::INT) FILTER (score >= 0) AS pass_rate
FROM {quiz_answer_detail}
GROUP BY dn, ROLLUP (businessid, majorid, courseid, chapterid)
