SELECT path, idx, position, size, direction, gap_ns, bytes_so_far
FROM ordered_packets
