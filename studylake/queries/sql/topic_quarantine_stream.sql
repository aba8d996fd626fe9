-- Each count is a subset of the one before it: messages, payloads, well-formed ones and usable ones.
WITH counts(topic, messages, payloads, formed, usable) AS (
    SELECT 'register_topic', count(*), count(payload),
           (SELECT count(*) FROM {registrations}), (SELECT count(*) FROM {registrations}) FROM register_topic
    UNION ALL
    SELECT 'quiz_topic', count(*), count(payload), (SELECT count(*) FROM {practice_messages}),
           (SELECT count(*) FROM {practice_messages} WHERE is_valid) FROM quiz_topic
    UNION ALL
    SELECT 'page_topic', count(*), count(payload),
           (SELECT count(*) FROM {records: page_topic}), (SELECT count(*) FROM {page_views}) FROM page_topic
    UNION ALL
    SELECT 'learn_topic', count(*), count(payload),
           (SELECT count(*) FROM {records: learn_topic}), (SELECT count(*) FROM {plays}) FROM learn_topic
)
SELECT * FROM (SELECT topic, unnest(['null', 'malformed', 'invalid', 'ok']) AS outcome,
                      unnest([messages - payloads, payloads - formed, formed - usable, usable]) AS num
               FROM counts)
WHERE num > 0
