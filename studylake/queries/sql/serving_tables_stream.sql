SELECT 'quiz_mastery_stream' AS result_name, userid::VARCHAR AS key1, courseid::VARCHAR AS key2,
       pointid::VARCHAR AS key3, qz_sum AS amount
FROM {quiz_mastery_stream}
UNION ALL SELECT 'page_conversion_stream', page_id, NULL, NULL, num FROM {page_conversion_stream}
UNION ALL SELECT 'page_transitions_stream', last_page_id, page_id, next_page_id, num FROM {page_transitions_stream}
UNION ALL SELECT 'province_views_stream', province, NULL, NULL, num FROM {province_views_stream}
UNION ALL SELECT 'province_leaders_stream', province, NULL, NULL, num FROM {province_leaders_stream}
UNION ALL SELECT 'video_learn_stream', userid::VARCHAR, cwareid::VARCHAR, videoid::VARCHAR, totaltime
          FROM {video_learn_stream}
UNION ALL SELECT 'play_time_stream', dimension, label, NULL, totaltime FROM {play_time_stream}
