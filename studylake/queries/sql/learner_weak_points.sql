SELECT userid, courseid, pointid, mastery_rate, avg(mastery_rate) OVER (PARTITION BY courseid, pointid) AS point_mean,
       (row_number() OVER (PARTITION BY userid ORDER BY qz_count * qz_istrue / qz_sum, courseid, pointid))::INT AS rk
FROM {quiz_mastery_stream}
QUALIFY rk <= 3
