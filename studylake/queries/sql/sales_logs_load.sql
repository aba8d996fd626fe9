SELECT * FROM {load_counts} WHERE log_name IN ('cart', 'course_pay', 'sale_course')
