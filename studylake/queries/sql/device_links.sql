-- Accounts and the devices that they were seen on.
SELECT DISTINCT * FROM (SELECT {text: uid device_id} FROM {records: page_topic}) WHERE uid <> '' AND device_id <> ''
