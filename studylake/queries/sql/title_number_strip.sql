SELECT *, replace(regexp_replace(title, '^[0-9]+', ''), '.', '') AS clean_title
FROM (SELECT log_name, {label: dn}, {int: chapterid}, {text: chaptername} FROM {records: chapter}
      UNION SELECT log_name, {label: dn}, {int: pointid}, {text: pointname} FROM {records: point}
     ) AS titles(log_name, dn, entry_id, title)
