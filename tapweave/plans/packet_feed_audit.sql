WITH once AS (
    SELECT path, idx, ts_ns,
        orig_len > octet_length(frame) AS is_cut,
        1000 * epoch_us(exported_at)::HUGEINT - ts_ns > 600_000_000_000 AS is_late,
        count(*) AS copies
    FROM packets
    GROUP BY ALL
)
SELECT path,
    sum(copies)::BIGINT AS num_rows,
    count(*) AS num_packets,
    min(idx) AS first_idx,
    max(idx) AS last_idx,
    max(idx) - min(idx) + 1 - count(*) AS num_missing,
    count(*) FILTER (ts_ns < before_ns) AS num_backward,
    count(*) FILTER (is_cut) AS num_cut,
    count(*) FILTER (is_late) AS num_late
FROM (SELECT *, lag(ts_ns) OVER (PARTITION BY path ORDER BY idx) AS before_ns FROM once)
GROUP BY path
