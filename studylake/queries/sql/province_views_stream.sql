SELECT province, count(*) AS num FROM {located_views} GROUP BY ALL
