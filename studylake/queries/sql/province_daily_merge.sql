WITH counts AS (SELECT dt AS seen, province, count(*) AS views FROM {located_views} GROUP BY ALL)
SELECT dt, province, sum(if(seen = dt, views, 0))::BIGINT AS day_num, sum(views)::BIGINT AS num,
       (row_number() OVER (PARTITION BY dt ORDER BY sum(views) DESC, province))::INT AS rk
FROM counts JOIN (SELECT DISTINCT seen AS dt FROM counts) ON seen <= dt
GROUP BY dt, province
