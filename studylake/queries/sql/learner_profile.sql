SELECT uid, sites, coalesce(paid, 0)::DECIMAL(20,4) AS paymoney, coalesce(answered, 0) AS answers, mean_score,
       coalesce(practised, 0) AS points, mean_mastery, coalesce(watched, 0) AS videos,
       coalesce(played, 0)::BIGINT AS totaltime, coalesce(covered, 0)::BIGINT AS completetime
FROM (SELECT uid, count(DISTINCT dn) AS sites FROM {member_clean} GROUP BY 1)
LEFT JOIN (SELECT uid, sum(paymoney) AS paid FROM {payment_clean} GROUP BY 1) USING (uid)
LEFT JOIN (SELECT userid AS uid, count(*) AS answered, avg(score) AS mean_score
           FROM {answer_clean} GROUP BY 1) USING (uid)
LEFT JOIN (SELECT userid AS uid, count(*) AS practised, avg(mastery_rate) AS mean_mastery
           FROM {quiz_mastery_stream} GROUP BY 1) USING (uid)
LEFT JOIN (SELECT userid AS uid, count(*) AS watched, sum(totaltime) AS played, sum(completetime) AS covered
           FROM {video_learn_rebuild} GROUP BY 1) USING (uid)
