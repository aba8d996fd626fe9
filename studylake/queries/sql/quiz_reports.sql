SELECT report, dt, dn, count(*) AS row_count
FROM (SELECT 'paper_averages' AS report, dt, dn FROM {paper_averages}
      UNION ALL SELECT 'paper_score_range', dt, dn FROM {paper_score_range}
      UNION ALL SELECT 'paper_best_scores', dt, dn FROM {paper_best_scores}
      UNION ALL SELECT 'paper_worst_scores', dt, dn FROM {paper_worst_scores}
      UNION ALL SELECT 'paper_score_segments', dt, dn FROM {paper_score_segments}
      UNION ALL SELECT 'paper_pass_rate', dt, dn FROM {paper_pass_rate}
      UNION ALL SELECT 'question_error_rate', dt, dn FROM {question_error_rate})
GROUP BY ALL
