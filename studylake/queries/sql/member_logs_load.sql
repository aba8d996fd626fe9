SELECT * FROM {load_counts} WHERE log_name IN ('member', 'regtype', 'payment', 'base_ad', 'base_website', 'vip_level')
