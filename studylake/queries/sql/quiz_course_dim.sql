SELECT * RENAME (creator AS sitecourse_creator, createtime AS sitecourse_createtime)
FROM (SELECT {int: sitecourseid siteid courseid boardid}, {label: dt dn},
             {text: sitecoursename coursechapter sequence status creator createtime},
             {text: helppaperstatus servertype showstatus}
      FROM {records: site_course})
JOIN (SELECT {int: courseid majorid chapterlistid pointlistid}, {text: coursename isadvc}, {label: dt dn}
      FROM {records: course}) USING (courseid, dt, dn)
JOIN (SELECT {int: courseid courseeduid edusubjectid}, {label: dt dn}
      FROM {records: course_edusubject}) USING (courseid, dt, dn)
