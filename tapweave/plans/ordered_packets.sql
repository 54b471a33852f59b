-- Each packet's place in its flow.
SELECT *,
    row_number() OVER flow AS position,
    if(heading IS NOT DISTINCT FROM first_value(heading) OVER flow, 1, -1) AS direction,
    ts_ns - lag(ts_ns) OVER flow AS gap_ns,
    (sum(frame_len) OVER flow)::BIGINT AS bytes_so_far
FROM (SELECT *, struct_pack(outer_src, outer_dst, src_port, dst_port) AS heading FROM decoded_packets)
WINDOW flow AS (PARTITION BY path ORDER BY idx)
