WITH pages AS (SELECT page_id, count(*) AS num FROM {page_views} GROUP BY ALL)
SELECT p.page_id, p.num,
       CASE WHEN p.page_id = '1' THEN '100%'
            WHEN p.page_id IN ('2', '3')
            THEN printf('%,d', coalesce(round_even(100 * p.num / earlier.num, 0), 0)::BIGINT) || '%' END AS jump_rate
FROM pages p LEFT JOIN pages earlier ON earlier.page_id = CASE p.page_id WHEN '2' THEN '1' WHEN '3' THEN '2' END
