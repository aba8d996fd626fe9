WITH seen AS (
    SELECT *, try_strptime(dt, '%Y%m%d')::DATE AS day
    FROM (SELECT 'profile' AS kind, uid, dn, dt FROM {member_clean}
          UNION SELECT 'answer', userid, dn, dt FROM {answer_clean})
    WHERE dn IS NOT NULL AND strftime(day, '%Y%m%d') = dt
), accounts AS (
    SELECT uid, dn, min(day) AS joined, count(*) OVER (PARTITION BY dn, min(day)) AS cohort_size
    FROM seen WHERE kind = 'profile' GROUP BY uid, dn
)
SELECT dn, strftime(joined, '%Y%m%d') AS cohort_dt, (day - joined)::INT AS days_since, cohort_size,
       count(*) AS active_members, count(*) / cohort_size AS retention_rate
FROM accounts JOIN seen USING (uid, dn)
WHERE kind = 'answer' AND day >= joined
GROUP BY 1, 2, 3, 4
