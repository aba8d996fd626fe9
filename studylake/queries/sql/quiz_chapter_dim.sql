SELECT * RENAME (creator AS chapter_creator, createtime AS chapter_createtime, courseid AS chapter_courseid,
                 questtype AS questype, score AS point_score)
FROM (SELECT {int: chapterid chapterlistid courseid chapternum outchapterid},
             {text: chaptername sequence showstatus status creator createtime}, {label: dt dn}
      FROM {records: chapter})
JOIN (SELECT {int: chapterlistid chapterallnum}, {text: chapterlistname}, {label: dt dn}
      FROM {records: chapter_list}) USING (chapterlistid, dt, dn)
JOIN (SELECT {int: chapterid pointid excisenum pointlistid}, {score: score}, {label: dt dn},
             {text: pointname pointyear chapter pointdescribe pointlevel typelist thought remid pointnamelist
                    typelistids pointlist}
      FROM {records: point}) USING (chapterid, dt, dn)
JOIN (SELECT {int: pointid questionid questtype}, {label: dt dn} FROM {records: point_question}) USING (pointid, dt, dn)
