SELECT report, label, count(*) AS num, dt, dn
FROM (SELECT unnest(['appregurl', 'sitename', 'regsourcename', 'adname', 'memberlevel', 'vip_level']) AS report,
             unnest([appregurl, sitename, regsourcename, adname, memberlevel, vip_level]) AS label, dt, dn
      FROM {member_wide})
GROUP BY ALL
