SELECT * REPLACE (coalesce(score, 0)::DECIMAL(4,1) AS score, coalesce(splitscore, 0)::DECIMAL(4,1) AS splitscore)
FROM (SELECT {int: questionid parentid questypeid quesviewtype optnum}, {score: score splitscore}, {label: dt dn},
             {text: content answer analysis limitminute status lecture creator createtime modifystatus attanswer questag
                    vanalysisaddr difficulty quesskill vdeoaddr}
      FROM {records: question})
JOIN (SELECT {int: questypeid}, {text: viewtypename description papertypename remark splitscoretype}, {label: dt dn}
      FROM {records: question_type}) USING (questypeid, dt, dn)
