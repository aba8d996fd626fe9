SELECT last_page_id, page_id, next_page_id, count(*) AS num FROM {page_views} GROUP BY ALL
