SELECT dt, dn,
       CASE WHEN dt IS NULL OR dn IS NULL THEN 'no_day_or_site'
            WHEN courses IS NULL THEN 'no_course'
            WHEN majors IS NULL THEN 'no_major'
            WHEN papers IS NULL THEN 'no_paper'
            WHEN questions IS NULL THEN 'no_question'
            WHEN chapters IS NULL THEN 'no_chapter'
            WHEN greatest(courses, majors, papers, questions, chapters) > 1 THEN 'multiplied'
            ELSE 'ok' END AS outcome,
       count(*) AS answers, coalesce(sum(courses * majors * papers * questions * chapters), 0)::BIGINT AS detail_rows
FROM (SELECT sitecourseid, majorid, paperviewid, questionid, chapterid, dt, dn FROM {answer_clean})
NATURAL LEFT JOIN (SELECT sitecourseid, dt, dn, count(*) AS courses FROM {quiz_course_dim} GROUP BY ALL)
NATURAL LEFT JOIN (SELECT majorid, dt, dn, count(*) AS majors FROM {quiz_major_dim} GROUP BY ALL)
NATURAL LEFT JOIN (SELECT paperviewid, dt, dn, count(*) AS papers FROM {quiz_paper_dim} GROUP BY ALL)
NATURAL LEFT JOIN (SELECT questionid, dt, dn, count(*) AS questions FROM {quiz_question_dim} GROUP BY ALL)
NATURAL LEFT JOIN (SELECT chapterid, questionid, dt, dn, count(*) AS chapters FROM {quiz_chapter_dim} GROUP BY ALL)
GROUP BY 1, 2, 3
