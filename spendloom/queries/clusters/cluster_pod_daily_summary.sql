SELECT * EXCLUDE (usage_month, label_list),
    CASE WHEN regexp_matches(namespace, '^(platform$|platform-|kube-)') THEN 'Platform' END AS category
FROM labelled_pod_days
