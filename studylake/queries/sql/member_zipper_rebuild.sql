SELECT uid, (sum(sum(amount)) OVER timeline)::DECIMAL(20,4) AS paymoney, max(highest) AS vip_level,
       day::VARCHAR AS start_time, coalesce((lead(day) OVER timeline)::VARCHAR, '9999-12-31') AS end_time, dn
FROM {counted_payments}
GROUP BY uid, dn, day
WINDOW timeline AS (PARTITION BY uid, dn ORDER BY day)
