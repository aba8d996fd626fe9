SELECT c.orderid, c.dn, c.createtime AS cart_time, min(p.createtime) AS pay_time, min(p.createtime) IS NULL AS abandoned
FROM (SELECT DISTINCT orderid, dn, createtime FROM {carts}) c
LEFT JOIN {course_payments} p
       ON p.orderid = c.orderid AND p.dn = c.dn
      AND p.createtime BETWEEN c.createtime AND c.createtime + INTERVAL 30 MINUTE
WHERE c.orderid IS NOT NULL AND c.dn IS NOT NULL AND c.createtime IS NOT NULL
GROUP BY ALL
