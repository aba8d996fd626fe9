-- The payments that the history counts: those with a valid day and a listed VIP level.
SELECT uid, dn, try_strptime(dt, '%Y%m%d')::DATE AS day, load_date, coalesce(paymoney, 0) AS amount, highest
FROM (SELECT {int: uid vip_id}, {money: paymoney}, {label: dt dn}, load_date FROM {records: payment_log})
JOIN (SELECT {int: vip_id}, {label: dn}, max(line ->> 'vip_level') AS highest FROM {records: vip_level} GROUP BY ALL)
     USING (vip_id, dn)
WHERE strftime(day, '%Y%m%d') = dt
