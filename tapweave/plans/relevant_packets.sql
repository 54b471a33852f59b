SELECT path, idx, ts_ns, size, coalesce(transport, 'other') AS transport
FROM decoded_packets
WHERE fate = 'kept'
