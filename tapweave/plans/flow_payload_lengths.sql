SELECT path, position::INT AS position, idx, coalesce(payload_len, 0) AS payload_len
FROM ordered_packets
WHERE position <= 784
