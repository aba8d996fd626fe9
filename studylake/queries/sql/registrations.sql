-- Sign-up messages with exactly three fields.
SELECT arrived_at, fields[2] AS app_code,
       CASE fields[2] WHEN '1' THEN 'PC' WHEN '2' THEN 'APP' ELSE 'Other' END AS app_name,
       try_strptime(regexp_extract(fields[3], '^\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S') AS event_time
FROM (SELECT *, string_split(regexp_replace(payload, '\t+$', ''), chr(9)) AS fields FROM register_topic)
WHERE len(fields) = 3
