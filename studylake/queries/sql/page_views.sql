SELECT * FROM (SELECT msg_partition, msg_offset, arrived_at, strftime(arrived_at, '%Y%m%d') AS dt,
                      {text: uid app_id device_id ip last_page_id page_id next_page_id}
               FROM {records: page_topic})
WHERE last_page_id <> '' AND page_id <> '' AND next_page_id <> ''
