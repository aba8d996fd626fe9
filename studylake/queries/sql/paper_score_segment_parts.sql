SELECT paperviewid, paperviewname, (upper_bound - 20) || '-' || upper_bound AS score_segment, userid >> 12 AS part,
       string_agg(userid::VARCHAR, ',' ORDER BY userid) AS userids, dt, dn
FROM (SELECT *, CASE WHEN score BETWEEN 0 AND 100 THEN 20 * greatest(ceil(score / 20), 1)::INT END AS upper_bound
      FROM {quiz_answer_detail})
GROUP BY ALL
