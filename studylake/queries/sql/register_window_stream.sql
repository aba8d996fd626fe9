SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, app_name, count(*) AS num
FROM (SELECT app_name, time_bucket(INTERVAL 6 SECOND, arrived_at) - to_seconds(6 * unnest(range(10))) AS window_start
      FROM {registrations})
GROUP BY ALL
