SELECT * EXCLUDE (usage_month, label_list) FROM labelled_volume_days
