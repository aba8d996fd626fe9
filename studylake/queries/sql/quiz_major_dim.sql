SELECT * RENAME (creator AS major_creator, createtime AS major_createtime)
FROM (SELECT {int: majorid businessid siteid}, {text: majorname shortname status sequence creator createtime},
             {label: dt dn}
      FROM {records: major})
JOIN (SELECT {int: siteid}, {text: sitename domain multicastserver templateserver multicastgateway multicastport},
             {label: dt dn}
      FROM {records: website}) USING (siteid, dt, dn)
JOIN (SELECT {int: businessid}, {text: businessname}, {label: dt dn}
      FROM {records: business}) USING (businessid, dt, dn)
