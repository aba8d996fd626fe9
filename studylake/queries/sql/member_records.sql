-- Member profiles with name, password and phone masked, each with its line.
SELECT {int: uid ad_id}, {text: birthday email},
       left(line ->> 'fullname', 1) || 'xx' AS fullname,
       {text: iconurl lastlogin mailaddr memberlevel},
       '******' AS password,
       {text: paymoney},
       CASE WHEN length(line ->> 'phone') >= 11 THEN (line ->> 'phone')[1:3] || '*****' || (line ->> 'phone')[8:11]
            WHEN length(line ->> 'phone') < 11 THEN '***********' END AS phone,
       {text: qq register regupdatetime unitname userip zipcode}, {label: dt dn}, line
FROM {records: member_log}
