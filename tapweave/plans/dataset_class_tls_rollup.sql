SELECT ['class_flags', 'class', 'flags', 'total'][1 + grouping(label, tls)] AS level,
    label, name, http2, https, tls,
    count(*) AS num_flows,
    sum(num_packets)::BIGINT AS total_packets,
    sum(num_bytes)::BIGINT AS total_bytes
FROM flow_dataset JOIN class_names ON label = label_id
GROUP BY GROUPING SETS ((label, name, http2, https, tls), (label, name), (http2, https, tls), ())
HAVING count(*) > 0
