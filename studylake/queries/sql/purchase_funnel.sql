WITH course AS (
    SELECT *, min(arrived_at) FILTER (page_id = '1') OVER (PARTITION BY dt, app_id, device_id) AS course_at
    FROM (SELECT * REPLACE (coalesce(app_id, '') AS app_id) FROM {page_views} WHERE device_id <> '')
), ordered AS (
    SELECT *, min(arrived_at) FILTER (page_id = '2' AND arrived_at > course_at)
                  OVER (PARTITION BY dt, app_id, device_id) AS order_at
    FROM course
)
SELECT dt, app_id, count(DISTINCT device_id) AS devices,
       count(DISTINCT device_id) FILTER (course_at IS NOT NULL) AS saw_course,
       count(DISTINCT device_id) FILTER (order_at IS NOT NULL) AS then_ordered,
       count(DISTINCT device_id) FILTER (page_id = '3' AND arrived_at > order_at) AS then_paid
FROM ordered
GROUP BY ALL
