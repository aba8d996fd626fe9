WITH versions AS (
    SELECT *, row_number() OVER timeline AS nth, lag(vip_level) OVER timeline AS former
    FROM {member_zipper_rebuild}
    WINDOW timeline AS (PARTITION BY uid, dn ORDER BY start_time)
)
SELECT as_of, dn, vip_level, count(*) AS members, count(*) FILTER (start_time = as_of AND nth = 1) AS first_payers,
       count(*) FILTER (start_time = as_of AND nth > 1 AND former IS DISTINCT FROM vip_level) AS moved_in,
       sum(paymoney)::DECIMAL(30,4) AS paymoney
FROM versions JOIN (SELECT DISTINCT start_time AS as_of FROM versions) ON start_time <= as_of AND as_of < end_time
GROUP BY ALL
