SELECT 'page_topic' AS topic, strftime(arrived_at, '%Y%m%d') AS dt, payload FROM page_topic WHERE payload IS NOT NULL
