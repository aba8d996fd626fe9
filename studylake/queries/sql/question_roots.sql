-- Families are walked downwards from their roots, so questions that lead into a loop are never reached.
WITH RECURSIVE questions AS (
    SELECT dt, dn, questionid, max(parentid) AS parent
    FROM (SELECT {label: dt dn}, {int: questionid parentid} FROM {records: question})
    WHERE dt IS NOT NULL AND dn IS NOT NULL GROUP BY ALL
), placed AS (
    SELECT dt, dn, questionid, questionid AS root_id, 0 AS depth FROM questions q
    WHERE parent = 0 OR NOT EXISTS (FROM questions p WHERE p.dt = q.dt AND p.dn = q.dn AND p.questionid = q.parent)
    UNION ALL
    SELECT q.dt, q.dn, q.questionid, p.root_id, p.depth + 1
    FROM placed p JOIN questions q ON q.dt = p.dt AND q.dn = p.dn AND q.parent = p.questionid AND q.parent <> 0
), families AS (
    SELECT dt, dn, root_id, count(userid) AS family_answers
    FROM placed LEFT JOIN {answer_clean} USING (dt, dn, questionid) GROUP BY ALL
)
SELECT dt, dn, questionid, root_id, depth, family_answers
FROM questions LEFT JOIN placed USING (dt, dn, questionid) LEFT JOIN families USING (dt, dn, root_id)
