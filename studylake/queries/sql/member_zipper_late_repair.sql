WITH on_time AS (
    SELECT uid, dn, day::VARCHAR AS start_time, (sum(sum(amount)) OVER timeline)::DECIMAL(20,4) AS old_paymoney,
           max(highest) AS old_level, coalesce((lead(day) OVER timeline)::VARCHAR, '9999-12-31') AS old_end
    FROM {counted_payments}
    WHERE load_date <= day
    GROUP BY uid, dn, day
    WINDOW timeline AS (PARTITION BY uid, dn ORDER BY day)
)
SELECT uid, dn, start_time, CASE WHEN old_end IS NULL THEN 'insert' ELSE 'update' END AS change_kind,
       end_time, vip_level, paymoney, old_paymoney
FROM {member_zipper_rebuild} LEFT JOIN on_time USING (uid, dn, start_time)
WHERE paymoney IS DISTINCT FROM old_paymoney OR vip_level IS DISTINCT FROM old_level OR end_time <> old_end
