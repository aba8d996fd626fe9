SELECT log_name, load_date,
       CASE WHEN regexp_full_match(raw_line, '[ \t\r\n]*') THEN 'blank'
            WHEN regexp_matches(raw_line, '^[ \t\r\n]*[{]') THEN 'broken_object'
            ELSE 'not_object' END AS reason,
       raw_line
FROM {log_lines}
WHERE line IS NULL
