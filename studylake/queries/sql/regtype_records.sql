-- Registration records, each with its line.
SELECT {int: uid}, {text: appkey appregurl bdp_uuid createtime},
       coalesce(line ->> 'domain', line ->> 'webA') AS domain,
       {text: isranreg regsource},
       CASE line ->> 'regsource' WHEN '1' THEN 'PC' WHEN '2' THEN 'Mobile' WHEN '3' THEN 'App' WHEN '4' THEN 'WeChat'
            ELSE 'other' END AS regsourcename,
       {int: websiteid}, {label: dt dn}, line
FROM {records: regtype_log}
