WITH latest AS (
    SELECT * FROM {answer_clean} WHERE dn IS NOT NULL AND score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dn, paperviewid, userid, questionid
                               ORDER BY lasttime DESC NULLS LAST, score DESC) = 1
), totals AS (
    SELECT dn, paperviewid, userid, count(*) AS questions, sum(score)::DECIMAL(14,1) AS total_score
    FROM latest GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY dn, paperviewid ORDER BY total_score DESC) AS rk,
       (rank() OVER (PARTITION BY dn, paperviewid ORDER BY total_score) - 1)
           / count(*) OVER (PARTITION BY dn, paperviewid) AS beats
FROM totals
