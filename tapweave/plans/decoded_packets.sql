-- The distinct packets with their label and header fields. b lists a frame's bytes, so offset n is b[n + 1].
WITH RECURSIVE frames AS (
    SELECT *,
        octet_length(frame) AS frame_len,
        [('0x' || pair)::INT FOR pair IN regexp_extract_all(hex(frame), '..')] AS b,
        CASE link_type
            WHEN 101 THEN 0
            WHEN 1 THEN 14 + length(regexp_extract(hex(frame)[25:], '^((8100|88A8)....)*')) // 2
        END AS o
    FROM (SELECT DISTINCT path, idx, ts_ns, link_type, frame FROM packets)
), ip AS (
    SELECT path, idx, b, o,
        b[o + 1] // 16 AS ip_version,
        if(ip_version = 4, 4 * (b[o + 1] % 16), 40) AS ip_header_len,
        if(ip_version = 4, 256 * b[o + 3] + b[o + 4], 40 + 256 * b[o + 5] + b[o + 6]) AS stated_len,
        if(stated_len < ip_header_len, frame_len, least(frame_len, o + stated_len)) AS ip_end
    FROM frames
    WHERE ip_version IN (4, 6) AND ip_header_len BETWEEN 20 AND frame_len - o
        AND (link_type = 101 OR b[o - 1:o] = if(ip_version = 4, [8, 0], [134, 221]))
), headers AS (
    SELECT *,
        b[o + if(ip_version = 4, 10, 7)] AS protocol,
        o + ip_header_len AS n,
        ip_version = 4 AND (256 * b[o + 7] + b[o + 8]) % 8192 > 0 AS later_fragment
    FROM ip
    UNION ALL
    SELECT * REPLACE (
        b[n + 1] AS protocol,
        n + 8 + if(protocol = 44, 0, 8 * b[n + 2]) AS n,
        protocol = 44 AND 256 * b[n + 3] + b[n + 4] >= 8 AS later_fragment)
    FROM headers
    WHERE ip_version = 6 AND protocol IN (0, 43, 44, 60) AND NOT later_fragment
        AND n + 8 + if(protocol = 44, 0, 8 * b[n + 2]) <= ip_end
), innermost AS (
    SELECT * EXCLUDE (b, o),
        o AS ip_offset,
        CASE WHEN protocol = 17 THEN 8 WHEN protocol = 6 AND b[n + 13] >= 80 THEN 4 * (b[n + 13] // 16) END AS inner_len,
        if(NOT later_fragment AND n + inner_len <= ip_end, n, NULL) AS t
    FROM headers
    QUALIFY n = max(n) OVER (PARTITION BY path, idx)
)
SELECT path, idx, ts_ns, frame_len, ip_version, ip_offset, ip_header_len, ip_end, protocol,
    (SELECT max(label_id) FROM class_names WHERE contains(path, name)) AS label,
    link_type = 1 AND frame_len >= 14 AS on_ethernet,
    coalesce(frame_len - if(on_ethernet, 14, ip_header_len), 0) AS size,
    regexp_extract_all(lower(hex(frame))[2 * o + 17:2 * o + 80], '....') AS words,
    CASE ip_version
        WHEN 4 THEN array_to_string(b[o + 13:o + 16], '.') WHEN 6 THEN array_to_string(words[:8], ':')
    END AS src_ip,
    CASE ip_version
        WHEN 4 THEN array_to_string(b[o + 17:o + 20], '.') WHEN 6 THEN array_to_string(words[9:], ':')
    END AS dst_ip,
    regexp_extract_all(lower(hex(frame))[:24], '..') AS octets,
    if(on_ethernet, array_to_string(octets[7:], ':'), src_ip) AS outer_src,
    if(on_ethernet, array_to_string(octets[:6], ':'), dst_ip) AS outer_dst,
    CASE WHEN t IS NULL THEN NULL WHEN protocol = 6 THEN 'tcp' ELSE 'udp' END AS transport,
    256 * b[t + 1] + b[t + 2] AS src_port,
    256 * b[t + 3] + b[t + 4] AS dst_port,
    ip_end - t - inner_len AS payload_len,
    coalesce(53 IN (src_port, dst_port), false) AS is_dns,
    CASE
        WHEN is_dns THEN 'dns'
        WHEN transport = 'tcp' AND payload_len = 0 THEN 'empty_tcp'
        WHEN ip_version IS NULL THEN 'non_ip'
        ELSE 'kept'
    END AS fate
FROM frames LEFT JOIN innermost USING (path, idx)
