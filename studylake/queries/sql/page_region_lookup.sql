SELECT msg_partition, msg_offset, coalesce(uid, '') AS uid, coalesce(app_id, '') AS app_id,
       coalesce(device_id, '') AS device_id, coalesce(ip, '') AS ip, page_id, country, province, city, isp
FROM {located_views}
