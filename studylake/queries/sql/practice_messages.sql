-- Practice messages with exactly six fields; ids that aren't integers are null.
SELECT arrived_at, strftime(arrived_at, '%Y%m%d') AS dt,
       try_cast(regexp_extract(fields[1], '^-?[0-9]+$') AS BIGINT) AS userid,
       try_cast(regexp_extract(fields[2], '^-?[0-9]+$') AS BIGINT) AS courseid,
       try_cast(regexp_extract(fields[3], '^-?[0-9]+$') AS BIGINT) AS pointid,
       fields[4] AS questionid, fields[5] AS istrue, fields[6] AS createtime,
       userid IS NOT NULL AND courseid IS NOT NULL AND pointid IS NOT NULL AS is_valid
FROM (SELECT *, string_split(regexp_replace(payload, '\t+$', ''), chr(9)) AS fields FROM quiz_topic)
WHERE len(fields) = 6
