WITH cart AS (SELECT load_date, {optional_int: courseid}, {text: orderid}, {label: dt dn} FROM {records: cart_log}),
     pay AS (SELECT load_date, {text: orderid}, {money: paymoney}, {label: dt dn} FROM {records: course_pay_log}),
     course AS (SELECT load_date, {optional_int: courseid}, {label: dt dn} FROM {records: sale_course}),
     touched AS (SELECT load_date, dt, dn FROM cart
                 UNION SELECT load_date, dt, dn FROM pay
                 UNION SELECT load_date, dt, dn FROM course)
SELECT t.load_date, t.dt, t.dn, count(c.dt) AS detail_rows, count(p.paymoney) AS paid_rows
FROM touched t
LEFT JOIN cart c ON c.dt = t.dt AND c.dn IS NOT DISTINCT FROM t.dn AND c.load_date <= t.load_date
LEFT JOIN pay p ON p.orderid = c.orderid AND p.dt = c.dt AND p.dn = c.dn AND p.load_date <= t.load_date
LEFT JOIN course s ON s.courseid = c.courseid AND s.dt = c.dt AND s.dn = c.dn AND s.load_date <= t.load_date
WHERE t.dt IS NOT NULL
GROUP BY ALL
