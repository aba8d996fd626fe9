WITH objects AS (SELECT log_name, line, count(*) OVER (PARTITION BY log_name) AS records
                 FROM {log_lines} WHERE line IS NOT NULL),
     entries AS (SELECT log_name, records, unnest(map_entries(line::JSON::MAP(VARCHAR, VARCHAR))) AS entry FROM objects)
SELECT log_name, entry.key AS field_name, records, count(*) AS present,
       count(*) FILTER (entry.value IS NULL) AS null_values, count(*) FILTER (entry.value = '') AS empty_values
FROM entries
GROUP BY ALL
