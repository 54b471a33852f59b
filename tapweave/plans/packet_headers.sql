SELECT path, idx, size, ip_version, ip_offset::INT AS ip_offset, ip_header_len, protocol, src_ip, dst_ip,
    transport, src_port, dst_port, payload_len, is_dns
FROM decoded_packets
