SELECT uid, memberlevel, register, appregurl, regsourcename, adname, sitename, vip_level, paymoney,
       (row_number() OVER (PARTITION BY dt, dn, memberlevel ORDER BY paymoney DESC, uid))::INT AS rownum, dt, dn
FROM {member_wide}
QUALIFY rownum <= 3
