SELECT *
FROM (SELECT * EXCLUDE (coursename) RENAME (discount AS cart_discount, createtime AS cart_createtime) FROM {carts})
LEFT JOIN {sale_courses} USING (courseid, dt, dn)
LEFT JOIN (SELECT * RENAME (discount AS pay_discount, createtime AS pay_createtime) FROM {course_payments})
          USING (orderid, dt, dn)
WHERE dt IS NOT NULL
