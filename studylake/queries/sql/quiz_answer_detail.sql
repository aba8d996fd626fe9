-- Every answer with each combination of its matches in the five dimensions of its day and site.
SELECT *
FROM (SELECT * EXCLUDE (paperid) RENAME (question_answer AS user_question_answer) FROM {answer_clean})
JOIN (SELECT * EXCLUDE (majorid, chapterlistid, pointlistid)
               RENAME (sequence AS course_sequence, status AS course_status, sitecourse_creator AS course_creator,
                       sitecourse_createtime AS course_createtime)
      FROM {quiz_course_dim}) USING (sitecourseid, dt, dn)
JOIN (SELECT * EXCLUDE (siteid) RENAME (status AS major_status, sequence AS major_sequence)
      FROM {quiz_major_dim}) USING (majorid, dt, dn)
JOIN (SELECT * EXCLUDE (paperdifficult, paperuseshow, courseid, chapterid, chapterlistid)
               RENAME (status AS paper_status, sequence AS paper_sequence, stage AS paper_stage)
      FROM {quiz_paper_dim}) USING (paperviewid, dt, dn)
JOIN (SELECT questionid, questypeid, quesviewtype, splitscore, lecture, quesskill, vdeoaddr, dt, dn,
             COLUMNS(['parentid', 'content', 'answer', 'analysis', 'limitminute', 'creator', 'createtime',
                      'modifystatus', 'attanswer', 'questag', 'vanalysisaddr', 'difficulty', 'description',
                      'splitscoretype']) AS 'question_\0'
      FROM {quiz_question_dim}) USING (questionid, dt, dn)
JOIN (SELECT * EXCLUDE (sequence, showstatus, status, chapter_creator, chapter_createtime, chapter_courseid)
      FROM {quiz_chapter_dim}) USING (chapterid, questionid, dt, dn)
