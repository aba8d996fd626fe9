-- Records and bad lines per log, day and site.
SELECT log_name,
       CASE WHEN log_name NOT IN ('base_ad', 'base_website', 'vip_level') THEN nullif(line ->> 'dt', '') END AS dt,
       {label: dn}, count(line) AS loaded, count(*) - count(line) AS rejected
FROM {log_lines}
GROUP BY ALL
