SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, app_name, count(*) AS num
FROM (SELECT app_name, time_bucket(INTERVAL 6 SECOND, event_time) - to_seconds(6 * unnest(range(10))) AS window_start
      FROM {registrations}
      WHERE event_time BETWEEN arrived_at - INTERVAL 10 MINUTE AND arrived_at + INTERVAL 10 MINUTE)
GROUP BY ALL
