SELECT log_name, dt, dn, count(*) AS row_count, count(DISTINCT orderid) AS orders, count(createtime) AS timed,
       coalesce(sum(money), 0)::DECIMAL(20,4) AS amount
FROM (SELECT 'cart' AS log_name, dt, dn, orderid, createtime, sellmoney AS money FROM {carts}
      UNION ALL SELECT 'course_pay', dt, dn, orderid, createtime, paymoney FROM {course_payments})
GROUP BY ALL
