SELECT paperviewid, paperviewname, unpasscount, passcount,
       ((201 * passcount + unpasscount) // (2 * (passcount + unpasscount)) / 100)::DECIMAL(4,2) AS rate, dt, dn
FROM (SELECT paperviewid, paperviewname, dt, dn, count(*) FILTER (score BETWEEN 0 AND 60) AS unpasscount,
             count(*) FILTER (score > 60) AS passcount
      FROM {quiz_answer_detail} GROUP BY ALL)
WHERE unpasscount > 0 AND passcount > 0
