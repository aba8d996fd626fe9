SELECT courseid, max(name) AS coursename, count(DISTINCT orderid) AS orders,
       count(DISTINCT orderid) FILTER (paymoney IS NOT NULL) AS paid_orders,
       paid_orders / nullif(orders, 0) AS pay_rate,
       coalesce(sum(paymoney), 0)::DECIMAL(20,4) AS revenue, dt, dn
FROM (SELECT courseid, dt, dn, orderid, paymoney, pay_createtime, max(coursename) AS name
      FROM {sales_detail} GROUP BY ALL)
GROUP BY courseid, dt, dn
