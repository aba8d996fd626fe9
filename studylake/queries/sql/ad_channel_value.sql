SELECT dn, adname, regsourcename, count(*) AS members, count(*) FILTER (paymoney > 0) AS payers,
       sum(paymoney)::DECIMAL(20,4) AS revenue, payers / members AS payer_rate,
       revenue::DOUBLE / members AS revenue_per_member
FROM (SELECT * FROM {member_wide} QUALIFY dt = min(dt) OVER (PARTITION BY uid, dn))
GROUP BY dn, adname, regsourcename
