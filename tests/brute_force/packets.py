"""Expected results of the queries over the packet feed."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from hashlib import md5
from itertools import accumulate, combinations, groupby, product
from statistics import fmean, pstdev

import numpy as np

from tests.brute_force import group_by, lower_median, streams
from tests.brute_force.captures import tls_mix
from tests.brute_force.frames import (
    parse_alpn,
    directions,
    flow_row,
    gaps_ns,
    num_bytes,
    decode_uint,
    pad_or_truncate,
    parse_server_name,
    parse_server_names,
)


def _filter_relevant_packets(tables, labelled=False):
    return [
        p
        for p in tables.packets
        if p.is_relevant and not (labelled and p.label is None)
    ]


def _long_flows(tables):
    return [flow for flow in tables.flows.values() if len(flow) >= 10]


def _connections(tables):
    return group_by(
        (p for p in tables.packets if p.transport), lambda p: (p.path, *p.connection)
    )


def packet_feed_audit(tables):
    num_rows = Counter(row.path for row in tables.rows("packets"))
    for path, flow in tables.flows.items():
        first, last = flow[0].idx, flow[-1].idx
        delays = [
            (p.exported_at - datetime(1970, 1, 1)) // timedelta(microseconds=1) * 1000
            - p.ts_ns
            for p in flow
        ]
        num_truncated = sum((p.orig_len or 0) > len(p.frame) for p in flow)
        num_out_of_order = sum(gap < 0 for gap in gaps_ns(flow))
        num_late = sum(delay > 600 * 10**9 for delay in delays)
        yield path, num_rows[path], len(flow), first, last, last - first + 1 - len(
            flow
        ), num_out_of_order, num_truncated, num_late


def packet_headers(tables):
    for p in tables.packets:
        network = p.version, p.ip_offset, p.header_len, p.protocol, p.src_ip, p.dst_ip
        transport = p.transport, p.src_port, p.dst_port, p.transport and len(p.payload)
        yield p.path, p.idx, p.size, *network, *transport, p.is_dns


def relevant_packets(tables):
    return [
        (p.path, p.idx, p.ts_ns, p.size, p.transport or "other")
        for p in _filter_relevant_packets(tables)
    ]


def packet_tls_flags(tables):
    return [(p.path, p.idx, p.is_tls, p.has_h1, p.has_h2) for p in tables.packets]


def packet_enrich(tables):
    for p in tables.packets:
        attrs = {
            entry["name"]: entry["value"]
            for entry in p.attrs or []
            if entry and entry["name"] is not None
        }
        attrs.update(size=str(p.size), transport=p.transport or "other")
        yield from ((p.path, p.idx, *entry) for entry in attrs.items())


def alpn_names(tables):
    return [
        (p.path, p.idx, position, p.side, name)
        for p in tables.packets
        for position, name in enumerate(p.alpn, 1)
    ]


def alpn_negotiation(tables):
    for client in (p for p in tables.packets if p.side == "client"):
        candidates = (
            p
            for p in tables.flows[client.path]
            if p.side == "server" and p.idx > client.idx
        )
        server = next(
            (p for p in candidates if (p.src, p.dst) == (client.dst, client.src)), None
        )
        if server is None:
            yield client.path, client.idx, None, ",".join(
                client.alpn
            ), None, None, "no_answer"
        else:
            outcome = (
                "none"
                if not server.alpn
                else "agreed" if server.alpn[0] in client.alpn else "not_offered"
            )
            names = ",".join(client.alpn), ",".join(server.alpn)
            yield client.path, client.idx, server.idx, *names, server.ts_ns - client.ts_ns, outcome


def _reassemble_hellos(tables, kind: int):
    segments = [p for p in tables.packets if p.transport == "tcp"]
    for stream in group_by(segments, lambda p: (p.path, p.src, p.dst)).values():
        starts = [p for p in stream if p.opens_handshake and p.payload[5] == kind]
        bytes_by_seq = starts and {
            (p.seq + i) % 2**32: byte
            for p in reversed(stream)
            for i, byte in enumerate(p.payload)
        }
        for start in starts:
            length = 9 + decode_uint(start.payload[6:9])
            hello = bytearray(start.payload[:length])
            while (
                len(hello) < length and (start.seq + len(hello)) % 2**32 in bytes_by_seq
            ):
                hello.append(bytes_by_seq[(start.seq + len(hello)) % 2**32])
            complete_hello = bytes(hello) if len(hello) == length else None
            yield (
                start.path,
                start.idx,
                length,
                len(start.payload) < length,
                len(hello) == length,
            ), complete_hello


def reassembled_server_hellos(tables):
    return [
        (*row, hello and ",".join(parse_alpn(hello)))
        for row, hello in _reassemble_hellos(tables, 2)
    ]


def reassembled_client_hellos(tables):
    for row, hello in _reassemble_hellos(tables, 1):
        yield *row, hello and ",".join(parse_alpn(hello)), hello and parse_server_name(
            hello
        )


def masked_packet_bytes(tables):
    return [
        (p.path, p.idx, p.label, len(p.full_vector()), p.vector().hex())
        for p in _filter_relevant_packets(tables)
    ]


def packet_bytes_mask_options(tables):
    masks = list(product([False, True], repeat=2))
    return [
        (p.path, p.idx, *mask, md5(p.vector(*mask)).hexdigest())
        for p in _filter_relevant_packets(tables)
        for mask in masks
    ]


def packet_sequence(tables):
    for path, flow in tables.flows.items():
        columns = zip(
            flow,
            directions(flow),
            [None, *gaps_ns(flow)],
            accumulate(len(p.frame) for p in flow),
        )
        yield from (
            (path, p.idx, position, p.size, *rest)
            for position, (p, *rest) in enumerate(columns, 1)
        )


def flow_features_from_packets(tables):
    return [(flow[0].path, *flow_row(flow)) for flow in _long_flows(tables)]


def connection_flow_features(tables):
    return [
        (flow[0].path, flow[0].idx, *flow_row(flow))
        for flow in _connections(tables).values()
        if len(flow) >= 10
    ]


def flow_sequences_by_ip(tables):
    for flow in _long_flows(tables):
        four_tuples = [(p.src_ip, p.dst_ip, p.src_port, p.dst_port) for p in flow]
        signs = [
            1 if four_tuple == four_tuples[0] else -1 for four_tuple in four_tuples
        ]
        columns = [p.size for p in flow], signs, [gap / 1e9 for gap in gaps_ns(flow)]
        yield from zip(
            [flow[0].path] * 100,
            range(1, 101),
            *(pad_or_truncate(column, 100) for column in columns),
        )


def flow_payload_lengths(tables):
    for path, flow in tables.flows.items():
        yield from (
            (path, position, p.idx, len(p.payload or b""))
            for position, p in enumerate(flow[:784], 1)
        )


def flow_plugin_features(tables):
    for flow in _long_flows(tables):
        forward, other = (
            [p for p, sign in zip(flow, directions(flow)) if sign == direction]
            for direction in (1, -1)
        )
        sizes = [p.size for p in flow]
        timestamps = [p.ts_ns for p in flow]
        volume = len(forward), num_bytes(forward), len(other), num_bytes(other)
        size_stats = (
            min(sizes),
            max(sizes),
            fmean(sizes),
            pstdev(sizes),
            lower_median(sizes),
        )
        yield flow[0].path, *volume, *size_stats, max(timestamps) - min(
            timestamps
        ), max(gaps_ns(flow))


def flow_bursts(tables):
    for path, flow in tables.flows.items():
        for burst_no, (sign, burst) in enumerate(
            groupby(zip(directions(flow), flow), lambda pair: pair[0]), 1
        ):
            burst = [p for _, p in burst]
            metrics = (
                len(burst),
                sum(p.size for p in burst),
                burst[-1].ts_ns - burst[0].ts_ns,
            )
            yield path, burst_no, sign, burst[0].idx, burst[-1].idx, *metrics


def flow_endpoint_pairs(tables):
    def format_endpoints(p):
        endpoints = (p.outer_src, p.src_port), (p.outer_dst, p.dst_port)
        return tuple(
            f"{address}:{port}" if p.transport else address or "unknown"
            for address, port in endpoints
        )

    for path, flow in tables.flows.items():
        base = format_endpoints(flow[0])
        for pair, packets in group_by(flow, format_endpoints).items():
            role = (
                "base" if pair == base else "reply" if pair == base[::-1] else "other"
            )
            yield path, *pair, role, packets[0].idx, len(packets), num_bytes(packets)


def filter_funnel_by_class(tables):
    for label, packets in group_by(tables.packets, lambda p: p.label).items():
        relevant = [p for p in packets if p.is_relevant]
        dns = sum(p.is_dns for p in packets)
        non_ip = sum(not p.version for p in packets)
        empty = sum(p.is_empty_tcp and not p.is_dns for p in packets)
        counts = Counter(
            protocol for p in relevant for protocol in (p.transport, p.version)
        )
        yield label, len(packets), dns, empty, non_ip, len(relevant), counts[
            "tcp"
        ], counts["udp"], counts[6], num_bytes(relevant)


def fixed_length_coverage(tables):
    for label, flows in group_by(
        tables.flows.values(), lambda flow: flow[0].label
    ).items():
        lengths = list(map(len, flows))
        excess = [
            len(p.full_vector()) - 1500 for flow in flows for p in flow if p.is_relevant
        ]
        bucket_counts = (
            sum(n < 10 for n in lengths),
            sum(10 <= n < 30 for n in lengths),
            sum(n > 30 for n in lengths),
        )
        truncated_bytes = [n for n in excess if n > 0]
        vector_stats = (
            len(excess),
            len(truncated_bytes),
            sum(truncated_bytes),
            -sum(n for n in excess if n < 0),
        )
        yield label, len(flows), *bucket_counts, sum(
            max(n - 30, 0) for n in lengths
        ), *vector_stats


def class_size_distance(tables):
    by_label = group_by(
        _filter_relevant_packets(tables, labelled=True), lambda p: p.label
    )
    sizes = {
        label: np.sort([p.size for p in packets]) for label, packets in by_label.items()
    }
    for a, b in combinations(sorted(sizes), 2):
        grid = np.union1d(sizes[a], sizes[b])
        cdf_a, cdf_b = (
            np.searchsorted(sizes[label], grid, "right") / len(sizes[label])
            for label in (a, b)
        )
        yield a, b, len(sizes[a]), len(sizes[b]), float(np.abs(cdf_a - cdf_b).max())


def _entropy(values: np.ndarray) -> float:
    probabilities = np.unique(values, return_counts=True)[1] / len(values)
    return float(-(probabilities * np.log2(probabilities)).sum())


def byte_position_profile(tables):
    packets = _filter_relevant_packets(tables, labelled=True)
    labels = np.array([p.label for p in packets])
    for position, column in enumerate(
        np.array([np.frombuffer(p.vector(), np.uint8) for p in packets]).T
    ):
        byte_entropy = _entropy(column)
        counts = len(np.unique(column)), int(np.count_nonzero(column))
        yield position, *counts, float(column.mean()), byte_entropy, _entropy(
            labels * 256 + column
        ) - byte_entropy


def top_endpoints_by_class(tables):
    packets = [p for p in tables.packets if p.transport and p.label is not None]
    totals = Counter(p.src for p in packets)
    for label, class_packets in group_by(packets, lambda p: p.label).items():
        ranked = sorted(
            group_by(class_packets, lambda p: p.src).items(),
            key=lambda item: (-num_bytes(item[1]), item[0]),
        )
        for rank, (endpoint, sent) in enumerate(ranked[:5], 1):
            yield label, rank, endpoint, num_bytes(sent), len(
                {p.path for p in sent}
            ), len(sent) / totals[endpoint]


def flow_feature_columns(tables):
    for row in flow_features_from_packets(tables):
        yield [
            cell
            for value in row
            for cell in (value if isinstance(value, list) else [value])
        ]


def _names_by_class(name_packet_pairs):
    for name, matches in group_by(set(name_packet_pairs), lambda pair: pair[0]).items():
        for label, class_packets in group_by(
            (p for _, p in matches), lambda p: p.label
        ).items():
            num_flows = len({p.path for p in class_packets})
            yield label, name, len(class_packets), num_flows, num_flows / len(
                {p.path for _, p in matches}
            )


def server_names_by_class(tables):
    hellos = streams.complete_client_hellos(tables.packets)
    return _names_by_class(
        (name, p) for p, hello in hellos for name in parse_server_names(hello)
    )


def dns_names_by_class(tables):
    messages = streams.dns_messages(tables.packets)
    return _names_by_class(
        (name, p)
        for p, is_response, names, _ in messages
        if not is_response
        for name in names
    )


def tcp_connection_states(tables):
    for flow in streams.split_connections(
        [p for p in tables.packets if p.transport == "tcp"]
    ):
        syns, syn_acks = (
            [p.ts_ns for p in flow if p.flags & 0x12 == flags] for flags in (0x02, 0x12)
        )
        segments = [(p.src, p.seq, len(p.payload)) for p in flow if p.payload]
        state = (
            bool(syns),
            any(p.flags & 0x05 for p in flow),
            syn_acks[0] - syns[0] if syns and syn_acks else None,
        )
        yield flow[0].path, flow[0].idx, len(flow), *state, len(segments) - len(
            set(segments)
        )


def approx_heavy_host_pairs(tables):
    pairs = Counter((p.src_ip, p.dst_ip) for p in tables.packets if p.version)
    total = pairs.total()
    return [
        (*pair, count, total) for pair, count in pairs.items() if 1000 * count >= total
    ]


def find_connected_components(links):
    peers = defaultdict(set)
    for a, b in links:
        peers[a].add(b)
        peers[b].add(a)
    unvisited = set(peers)
    while unvisited:
        members, frontier = set(), {unvisited.pop()}
        while frontier:
            members |= frontier
            frontier = {peer for host in frontier for peer in peers[host]} - members
        unvisited -= members
        component_id = min(members)
        yield from (
            (host, component_id, len(members), len(peers[host] - {host}))
            for host in members
        )


def host_components(tables):
    return find_connected_components(
        (p.src_ip, p.dst_ip) for p in tables.packets if p.version
    )


def host_rank(tables):
    packets = [p for p in tables.packets if p.version]
    host_index = {
        host: i
        for i, host in enumerate(
            {host for p in packets for host in (p.src_ip, p.dst_ip)}
        )
    }
    weights = np.zeros((len(host_index), len(host_index)))
    for p in packets:
        weights[host_index[p.src_ip], host_index[p.dst_ip]] += len(p.frame) * (
            p.src_ip != p.dst_ip
        )
    weights[weights.sum(axis=1) == 0] = 1
    scores = uniform = np.ones(len(host_index)) / len(host_index)
    for _ in range(20):
        scores = 0.15 * uniform + 0.85 * (scores / weights.sum(axis=1)) @ weights
    return zip(host_index, scores.tolist())


def stream_tls_mix(tables):
    return tls_mix(_long_flows(tables))


def stream_packet_bytes(tables):
    return [
        (p.path, p.idx, p.label, md5(p.vector()).hexdigest())
        for p in _filter_relevant_packets(tables, labelled=True)
    ]


def stream_class_size_histogram(tables):
    return [
        (*key, count)
        for key, count in Counter(
            (p.label, p.size) for p in _filter_relevant_packets(tables)
        ).items()
    ]


def stream_class_traffic(tables):
    for key, packets in group_by(
        tables.packets, lambda p: (p.ts_ns // (300 * 10**9) * 300, p.label)
    ).items():
        yield *key, len(packets), sum(p.is_tls for p in packets), num_bytes(
            packets
        ), len({p.path for p in packets})


def stream_connection_sessions(tables):
    for key, packets in _connections(tables).items():
        packets = sorted(packets, key=lambda p: p.ts_ns)
        session_ids = accumulate(
            (gap > 60 * 10**9 for gap in gaps_ns(packets)), initial=0
        )
        for _, session in groupby(zip(session_ids, packets), lambda pair: pair[0]):
            session = [p for _, p in session]
            counts = (
                len(session),
                num_bytes(session),
                sum(p.src == key[2] for p in session),
            )
            yield *key, session[0].ts_ns, session[-1].ts_ns, *counts


stream_flow_features = flow_features_from_packets
