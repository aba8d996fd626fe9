-- Every line of every log; line is null unless it is one JSON object.
SELECT *, CASE WHEN json_valid(raw_line) THEN CASE WHEN json_type(raw_line) = 'OBJECT' THEN raw_line END END AS line
FROM (SELECT log_name, load_date, raw_line FROM catalog_log
      UNION ALL SELECT 'member', load_date, raw_line FROM member_log
      UNION ALL SELECT 'regtype', load_date, raw_line FROM regtype_log
      UNION ALL SELECT 'payment', load_date, raw_line FROM payment_log
      UNION ALL SELECT 'answer', load_date, raw_line FROM answer_log
      UNION ALL SELECT 'cart', load_date, raw_line FROM cart_log
      UNION ALL SELECT 'course_pay', load_date, raw_line FROM course_pay_log)
