SELECT dimension, label, sum(seconds)::BIGINT AS totaltime
FROM (SELECT unnest(['chapterid', 'cwareid', 'edutypeid', 'sourceType', 'subjectid']) AS dimension,
             unnest([chapterid::VARCHAR, cwareid::VARCHAR, edutypeid::VARCHAR,
                     sourceType, subjectid::VARCHAR]) AS label,
             seconds
      FROM {plays})
GROUP BY ALL
