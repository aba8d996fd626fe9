SELECT {optional_int: courseid pointlistid majorid chapterid edusubjectid teacherid}, {money: money},
       {text: coursename status chaptername edusubjectname teachername coursemanager}, {label: dt dn}
FROM {records: sale_course}
