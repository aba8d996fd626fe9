WITH running AS (
    SELECT *, sum(step) OVER (PARTITION BY source_type ORDER BY instant) AS open_plays
    FROM (SELECT sourceType AS source_type, unnest([ts, te]) AS instant, unnest([1, -1]) AS step
          FROM {plays} WHERE 0 <= ts AND ts < te)
)
SELECT source_type, instant // 86400000 AS epoch_day, count(*) AS plays, max(open_plays)::BIGINT AS peak,
       first(instant ORDER BY open_plays DESC, instant) AS peak_ts
FROM running
WHERE step = 1
GROUP BY ALL
