SELECT path,
    count(*) FILTER (direction = 1) AS forward_packets,
    sum(if(direction = 1, frame_len, 0))::BIGINT AS forward_bytes,
    count(*) FILTER (direction = -1) AS other_packets,
    sum(if(direction = -1, frame_len, 0))::BIGINT AS other_bytes,
    min(size) AS min_size,
    max(size) AS max_size,
    avg(size) AS mean_size,
    stddev_pop(size) AS std_size,
    quantile_disc(size, 0.5) AS median_size,
    max(ts_ns) - min(ts_ns) AS duration_ns,
    max(gap_ns) AS max_gap_ns
FROM ordered_packets
GROUP BY path
HAVING count(*) >= 10
