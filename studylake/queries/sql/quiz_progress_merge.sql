WITH days AS (
    SELECT userid, courseid, pointid, dt, count(*) AS answers,
           count(DISTINCT questionid) FILTER (dt = first_day) AS new_questions
    FROM (SELECT *, min(dt) OVER (PARTITION BY userid, courseid, pointid, questionid) AS first_day
          FROM {practice_messages} WHERE is_valid)
    GROUP BY ALL
)
SELECT *, (sum(new_questions) OVER timeline)::BIGINT AS qz_count, (sum(answers) OVER timeline)::BIGINT AS qz_sum
FROM days
WINDOW timeline AS (PARTITION BY userid, courseid, pointid ORDER BY dt)
