WITH turns AS (
    SELECT *, direction IS DISTINCT FROM lag(direction) OVER (PARTITION BY path ORDER BY idx) AS opens
    FROM ordered_packets
)
SELECT path, burst_no, direction,
    min(idx) AS first_idx,
    max(idx) AS last_idx,
    count(*) AS num_packets,
    sum(size)::BIGINT AS total_size,
    arg_max(ts_ns, idx) - arg_min(ts_ns, idx) AS duration_ns
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY path ORDER BY idx) AS burst_no FROM turns)
GROUP BY ALL
