SELECT * FROM {load_counts}
WHERE log_name IN ('answer', 'chapter', 'chapter_list', 'point', 'point_question', 'site_course', 'course',
                   'course_edusubject', 'website', 'major', 'business', 'paper_view', 'center_paper', 'paper',
                   'center', 'question', 'question_type')
