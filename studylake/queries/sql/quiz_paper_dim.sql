SELECT * RENAME (creator AS paper_view_creator, createtime AS paper_view_createtime)
FROM (SELECT {int: paperviewid paperid dayiid paperviewcatid}, {label: dt dn},
             {text: paperviewname paperparam openstatus explainurl iscontest contesttime conteststarttime contestendtime
                    contesttimelimit status creator createtime modifystatus description paperuse paperdifficult
                    testreport paperuseshow}
      FROM {records: paper_view})
JOIN (SELECT {int: paperid papercatid courseid chapterid chapterlistid}, {text: paperyear suitnum papername},
             {score: totalscore}, {label: dt dn}
      FROM {records: paper}) USING (paperid, dt, dn)
LEFT JOIN (SELECT {int: paperviewid centerid}, {text: sequence}, {label: dt dn}
           FROM {records: center_paper}) USING (paperviewid, dt, dn)
LEFT JOIN (SELECT {int: centerid}, {text: centername centeryear centertype provideuser centerviewtype stage},
                  {label: dt dn}
           FROM {records: center}) USING (centerid, dt, dn)
