SELECT dt, dn, count(*) FILTER (kind = 'member') AS members, count(*) FILTER (kind = 'version') AS new_versions,
       count(*) FILTER (kind = 'answer') AS answer_rows, count(*) FILTER (kind IN ('unpaid', 'paid')) AS cart_rows,
       count(*) FILTER (kind = 'paid') AS paid_rows
FROM (SELECT 'member' AS kind, dt, dn FROM {member_wide}
      UNION ALL SELECT 'version', replace(start_time, '-', ''), dn FROM {member_zipper_rebuild}
      UNION ALL SELECT 'answer', dt, dn FROM {quiz_answer_detail}
      UNION ALL SELECT if(paymoney IS NULL, 'unpaid', 'paid'), dt, dn FROM {sales_detail})
GROUP BY ALL
HAVING bool_or(kind <> 'version')
