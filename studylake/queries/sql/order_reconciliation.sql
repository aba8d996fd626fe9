WITH due AS (
    SELECT orderid, dn, count(*) AS carted, min(sellmoney - coalesce(discount, 0))::DECIMAL(20,4) AS amount_due,
           list(dt) AS cart_days
    FROM (SELECT DISTINCT * FROM {carts}) GROUP BY ALL
), paid AS (
    SELECT orderid, dn, count(*) AS paying, sum(paymoney)::DECIMAL(20,4) AS amount_paid, min(dt) AS pay_day
    FROM (SELECT DISTINCT * FROM {course_payments}) GROUP BY ALL
)
SELECT orderid, dn, coalesce(carted, 0) AS carts, coalesce(paying, 0) AS payments, amount_due, amount_paid,
       CASE WHEN carted IS NULL THEN 'no_cart'
            WHEN paying IS NULL THEN 'unpaid'
            WHEN paying > 1 THEN 'paid_twice'
            WHEN amount_due IS NULL OR amount_paid IS NULL OR amount_due <> amount_paid THEN 'amount_differs'
            WHEN pay_day IS NULL OR NOT list_contains(cart_days, pay_day) THEN 'other_day'
            ELSE 'ok' END AS outcome
FROM due FULL JOIN paid USING (orderid, dn)
WHERE orderid IS NOT NULL AND dn IS NOT NULL
