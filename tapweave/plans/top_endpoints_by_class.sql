WITH sent AS (
    SELECT label, src_ip || ':' || src_port AS endpoint,
        count(*) AS num_packets, sum(frame_len)::BIGINT AS num_bytes, count(DISTINCT path) AS num_flows
    FROM decoded_packets
    WHERE transport IS NOT NULL AND label IS NOT NULL
    GROUP BY ALL
)
SELECT label,
    (row_number() OVER (PARTITION BY label ORDER BY num_bytes DESC, endpoint))::INT AS rank,
    endpoint, num_bytes, num_flows,
    num_packets / sum(num_packets) OVER (PARTITION BY endpoint) AS class_share
FROM sent
QUALIFY rank <= 5
