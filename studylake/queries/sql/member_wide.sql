-- Of the VIP records that an account's payments name, the one with the highest level gives the free-form columns.
WITH profiles AS (
    SELECT * FROM {member_records} WHERE dt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uid, dn, dt ORDER BY regupdatetime DESC NULLS LAST, line DESC) = 1
), registrations AS (
    SELECT * FROM {regtype_records}
    QUALIFY row_number() OVER (PARTITION BY uid, dn ORDER BY createtime DESC NULLS LAST, line DESC) = 1
), ads AS (
    SELECT {int: adid}, {text: adname}, {label: dn} FROM {records: base_ad}
    QUALIFY row_number() OVER (PARTITION BY adid, dn ORDER BY line DESC) = 1
), sites AS (
    SELECT {int: siteid delete}, {text: sitename siteurl createtime creator}, {label: dn} FROM {records: base_website}
    QUALIFY row_number() OVER (PARTITION BY siteid, dn ORDER BY line DESC) = 1
), payments AS (
    SELECT * FROM {payment_clean}
), paid AS (
    SELECT uid, dn, sum(paymoney) AS total FROM payments GROUP BY ALL
), levels AS (
    SELECT {int: vip_id}, {label: dn},
           {text: vip_level start_time end_time last_modify_time max_free min_free next_level operator}
    FROM {records: vip_level}
), vip AS (
    SELECT uid, dn, vip_id, max_free, min_free, "operator", max(vip_level) OVER account AS highest,
           min(start_time) OVER account AS starts, max(end_time) OVER account AS ends,
           max(last_modify_time) OVER account AS modified, max(next_level) OVER account AS upcoming
    FROM payments JOIN levels USING (vip_id, dn)
    WINDOW account AS (PARTITION BY uid, dn)
    QUALIFY row_number() OVER (PARTITION BY uid, dn
                               ORDER BY vip_level DESC, vip_id DESC, max_free DESC, min_free DESC, "operator" DESC) = 1
)
SELECT m.uid, ad_id, fullname, iconurl, lastlogin, mailaddr, memberlevel, password,
       coalesce(total, 0)::DECIMAL(20,4) AS paymoney, phone, qq, register, regupdatetime, unitname, userip, zipcode,
       appkey, appregurl, bdp_uuid, r.createtime AS reg_createtime, domain, isranreg, regsource, regsourcename,
       adname, siteid, sitename, siteurl, s."delete" AS site_delete, s.createtime AS site_createtime,
       s.creator AS site_creator, vip_id, highest AS vip_level, starts AS vip_start_time, ends AS vip_end_time,
       modified AS vip_last_modify_time, max_free AS vip_max_free, min_free AS vip_min_free,
       upcoming AS vip_next_level, "operator" AS vip_operator, m.dt, m.dn
FROM profiles m
LEFT JOIN registrations r ON r.uid = m.uid AND r.dn = m.dn
LEFT JOIN ads a ON a.adid = m.ad_id AND a.dn = m.dn
LEFT JOIN sites s ON s.siteid = r.websiteid AND s.dn = m.dn
LEFT JOIN paid p ON p.uid = m.uid AND p.dn = m.dn
LEFT JOIN vip v ON v.uid = m.uid AND v.dn = m.dn
