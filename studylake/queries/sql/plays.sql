SELECT * RENAME (uid AS userid), ((te::HUGEINT - ts) // 1000)::BIGINT AS seconds
FROM (SELECT msg_partition, msg_offset, arrived_at, {int: uid cwareid videoid chapterid edutypeid subjectid ps pe},
             {optional_int: ts te}, {text: sourceType}
      FROM {records: learn_topic})
WHERE ts <= te AND 0 <= ps AND ps <= pe
