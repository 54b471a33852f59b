SELECT label,
    count(*) AS num_packets,
    count(*) FILTER (fate = 'dns') AS num_dns,
    count(*) FILTER (fate = 'empty_tcp') AS num_empty_tcp,
    count(*) FILTER (fate = 'non_ip') AS num_non_ip,
    count(*) FILTER (fate = 'kept') AS num_kept,
    count(*) FILTER (fate = 'kept' AND transport = 'tcp') AS kept_tcp,
    count(*) FILTER (fate = 'kept' AND transport = 'udp') AS kept_udp,
    count(*) FILTER (fate = 'kept' AND ip_version = 6) AS kept_ipv6,
    sum(if(fate = 'kept', frame_len, 0))::BIGINT AS kept_bytes
FROM decoded_packets
GROUP BY label
