SELECT province, count(*) AS num, count(*) FILTER (page_id = '1') AS course_views,
       count(*) FILTER (page_id = '2') AS order_views, count(*) FILTER (page_id = '3') AS pay_views,
       coalesce(order_views / nullif(course_views, 0), 0) AS order_rate,
       coalesce(pay_views / nullif(order_views, 0), 0) AS pay_rate
FROM {located_views}
GROUP BY province
