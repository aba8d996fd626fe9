WITH teachers AS (
    SELECT dn, edusubjectid, teacherid, count(DISTINCT orderid) AS paid_orders, sum(paymoney)::DECIMAL(20,4) AS revenue
    FROM (SELECT DISTINCT dn, edusubjectid, teacherid, dt, orderid, paymoney, pay_createtime FROM {sales_detail})
    WHERE edusubjectid IS NOT NULL AND teacherid IS NOT NULL AND paymoney IS NOT NULL
    GROUP BY ALL
)
SELECT *, revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY dn, edusubjectid), 0) AS revenue_share,
       (dense_rank() OVER (PARTITION BY dn, edusubjectid ORDER BY revenue DESC))::INT AS rk
FROM teachers
QUALIFY rk <= 3
