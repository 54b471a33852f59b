SELECT path,
    max(label_id) AS label,
    arg_max(name, label_id) AS name,
    arg_max(label_id, (length(name), label_id)) AS longest_label,
    count(label_id) AS num_matches
FROM (SELECT path FROM captures UNION SELECT path FROM packets) LEFT JOIN class_names ON contains(path, name)
GROUP BY path
