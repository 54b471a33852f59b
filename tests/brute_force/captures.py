"""Expected results of the queries over capture files."""

from __future__ import annotations

import gzip
import struct
import zlib
from collections import Counter
from fractions import Fraction
from hashlib import md5

from tests.brute_force import Tables, group_by
from tests.brute_force.frames import Packet, flow_row, num_bytes

_PCAP_VARIANTS = {
    "a1b2c3d4": (">", False),
    "d4c3b2a1": ("<", False),
    "a1b23c4d": (">", True),
    "4d3cb2a1": ("<", True),
}


def _filter_capture_files(rows: list) -> list:
    return [
        row for row in rows if not row.path.endswith((".json", ".csv", ".txt", ".data"))
    ]


def _parse_pcap(content: bytes | None, **columns):
    """Return a pcap's complete packets, trailing byte count and format, or None if it has no valid header."""
    if content is None or len(content) < 24 or content[:4].hex() not in _PCAP_VARIANTS:
        return None
    byte_order, is_nanosecond = _PCAP_VARIANTS[content[:4].hex()]
    link_type = struct.unpack(f"{byte_order}I", content[20:24])[0] % 65536
    offset = 24
    packets = []
    while offset + 16 <= len(content):
        seconds, fraction, length, orig_len = struct.unpack(
            f"{byte_order}IIII", content[offset : offset + 16]
        )
        record = content[offset : offset + 16 + length]
        if len(record) < 16 + length:
            break
        ts_ns = seconds * 10**9 + fraction * (1 if is_nanosecond else 1000)
        record_fields = {
            "idx": len(packets),
            "ts_ns": ts_ns,
            "orig_len": orig_len,
            "record": record,
        }
        packets.append(Packet(record[16:], link_type, **record_fields, **columns))
        offset += len(record)
    return packets, len(content) - offset, (byte_order == ">", is_nanosecond, link_type)


def parse_valid_captures(tables: Tables, rows: list | None = None) -> list[tuple]:
    files = _filter_capture_files(tables.rows("captures") if rows is None else rows)
    parsed_files = [
        (row, _parse_pcap(row.content, path=row.path, label=tables.label(row.path)))
        for row in files
    ]
    return [
        (row, parsed[0]) for row, parsed in parsed_files if parsed and parsed[1] == 0
    ]


def _flows(tables: Tables, rows: list | None = None) -> list[tuple]:
    return [
        (row, flow)
        for row, flow in parse_valid_captures(tables, rows)
        if len(flow) >= 10 and flow[0].label is not None
    ]


def _samples(tables: Tables) -> list[Packet]:
    return [
        p
        for _, flow in parse_valid_captures(tables)
        for p in flow
        if p.is_relevant and p.label is not None
    ]


def _fingerprint(p: Packet) -> tuple:
    return (
        p.path,
        p.idx,
        p.ts_ns,
        p.link_type,
        len(p.frame),
        p.orig_len,
        md5(p.frame).hexdigest(),
    )


def capture_discovery(tables):
    for row in _filter_capture_files(tables.rows("captures")):
        folder, _, name = row.path.rpartition("/")
        extension = name.rpartition(".")[2] if "." in name else None
        yield row.path, folder, name, extension, (
            None if row.content is None else len(row.content)
        )


def capture_audit(tables):
    for row in _filter_capture_files(tables.rows("captures")):
        magic = (row.content or b"")[:4].hex()
        checks = {
            "unreadable": row.content is None,
            "pcap": magic in _PCAP_VARIANTS,
            "pcapng": magic == "0a0d0d0a",
        }
        file_type = next(
            name
            for name, match in {
                **checks,
                "gzip": magic[:4] == "1f8b",
                "other": True,
            }.items()
            if match
        )
        if parsed := _parse_pcap(row.content):
            yield row.path, file_type, parsed[1] == 0, *parsed[2], len(
                parsed[0]
            ), parsed[1]
        else:
            yield row.path, file_type, False, None, None, None, None, None


def capture_ingest_job(tables):
    return [
        _fingerprint(packet)
        for _, flow in parse_valid_captures(tables)
        for packet in flow
    ]


def _decompress_captures(tables) -> list:
    archives = [
        row
        for row in tables.rows("captures")
        if (row.content or b"")[:2] == b"\x1f\x8b"
    ]
    for row in archives:
        try:
            row.content = gzip.decompress(row.content)
        except (OSError, EOFError, zlib.error):
            row.content = None
    return archives


def gzip_capture_packets(tables):
    return [
        _fingerprint(packet)
        for _, flow in parse_valid_captures(tables, _decompress_captures(tables))
        for packet in flow
    ]


def _parse_pcapng(data: bytes):
    while data:
        if data[:4].hex() == "0a0d0d0a":
            byte_order = {"1a2b3c4d": ">", "4d3c2b1a": "<"}[data[8:12].hex()]
            interfaces = []
        block_type, block_len = struct.unpack(f"{byte_order}II", data[:8])
        body, trailing_block_len = struct.unpack(
            f"{byte_order}8x{block_len - 12}sI", data[:block_len]
        )
        if trailing_block_len != block_len:
            raise ValueError
        data = data[block_len:]
        if block_type == 1:
            (link_type,), options, tsresol = (
                struct.unpack(f"{byte_order}H6x", body[:8]),
                body[8:],
                6,
            )
            while any(options[:2]):
                code, length = struct.unpack(f"{byte_order}HH", options[:4])
                (value,) = struct.unpack_from(f"{length + -length % 4}s", options, 4)
                tsresol = value[0] if code == 9 and value else tsresol
                options = options[4 + len(value) :]
            interfaces.append(
                (
                    link_type,
                    Fraction(
                        1, 2 ** (tsresol - 128) if tsresol >= 128 else 10**tsresol
                    ),
                )
            )
        elif block_type == 6:
            interface_id, ts_high, ts_low, length, orig_len = struct.unpack(
                f"{byte_order}5I", body[:20]
            )
            (link_type, tick_seconds), (frame,) = interfaces[
                interface_id
            ], struct.unpack_from(f"{length}s", body, 20)
            ts_ns = int((ts_high * 2**32 + ts_low) * tick_seconds * 10**9)
            struct.pack("q", ts_ns)
            yield {
                "ts_ns": ts_ns,
                "link_type": link_type,
                "orig_len": orig_len,
                "frame": frame,
            }


def _pcapng_flow(content: bytes | None, **columns) -> list[Packet]:
    try:
        packets = (
            list(_parse_pcapng(content))
            if (content or b"")[:4].hex() == "0a0d0d0a"
            else []
        )
    except (LookupError, ValueError, struct.error):
        packets = []
    return [Packet(**packet, idx=idx, **columns) for idx, packet in enumerate(packets)]


def pcapng_packets(tables):
    for row in _filter_capture_files(tables.rows("captures")):
        yield from map(_fingerprint, _pcapng_flow(row.content, path=row.path))


def class_folder_dataset_job(tables):
    decompressed = {row.path: row.content for row in _decompress_captures(tables)}
    for row in _filter_capture_files(tables.rows("captures")):
        label = tables.label(full_path := f"data/mailhurl/{row.path}")
        parsed = _parse_pcap(
            decompressed.get(row.path, row.content), label=label, all_link_types=True
        )
        flow = (
            parsed[0]
            if parsed and not parsed[1]
            else _pcapng_flow(row.content, label=label, all_link_types=True)
        )
        if len(flow) >= 10 and label is not None:
            yield full_path, label != tables.label(row.path), *flow_row(flow)


def flow_payload_matrix_job(tables):
    for row, flow in _flows(tables):
        payload, num_used = b"", 0
        for p in (p for p in flow if p.payload and not p.is_dns):
            payload, num_used = payload + p.payload, num_used + (len(payload) < 784)
        yield row.path, flow[0].label, len(payload), num_used, md5(
            payload[:784].ljust(784, b"\0")
        ).hexdigest()


def sql_report_job(tables):
    relevant_counts = dict(size_histogram_job(tables))
    prefix_counts = Counter(p.size for _, flow in _flows(tables) for p in flow[:30])
    cells = [
        (vars(row), f"{position:05d}")
        for row in tables.rows("flow_dataset")
        for position in range(1, 31)
    ]
    size_label_pairs = [
        (row[f"p_{suffix}"], row["label"])
        for row, suffix in cells
        if row[f"d_{suffix}"] in (1, -1)
    ]
    by_size = group_by(size_label_pairs, lambda pair: pair[0])
    for size in {*relevant_counts, *prefix_counts, *by_size} - {None}:
        label_counts = Counter(
            label for _, label in by_size[size] if label in tables.names
        )
        top_class = tables.names.get(
            min(
                label_counts,
                key=lambda label: (-label_counts[label], label),
                default=None,
            )
        )
        yield size, relevant_counts.get(size, 0), prefix_counts[size], len(
            by_size[size]
        ), top_class


def path_labels(tables):
    for path in {
        row.path for name in ("captures", "packets") for row in tables.rows(name)
    }:
        matches = tables.matches(path)
        label = tables.label(path)
        longest_match = max(
            matches, key=lambda match: (len(tables.names[match]), match), default=None
        )
        yield path, label, tables.names.get(label), longest_match, len(matches)


def class_name_coverage(tables):
    paths = [row.path for row in _filter_capture_files(tables.rows("captures"))]
    for label, name in tables.names.items():
        matched_paths = [path for path in paths if name in path]
        shadowed_by = max(
            (other for other in tables.matches(name) if other > label), default=None
        )
        yield label, name, len(matched_paths), sum(
            tables.label(path) == label for path in matched_paths
        ), shadowed_by


def flow_features_job(tables):
    return [(row.path, *flow_row(flow)) for row, flow in _flows(tables)]


def _class_totals(flows: list[tuple]):
    for label, class_flows in group_by(
        (flow for _, flow in flows), lambda flow: flow[0].label
    ).items():
        yield label, len(class_flows), sum(map(num_bytes, class_flows)), sum(
            map(len, class_flows)
        )


def class_summary_job(tables):
    return [
        (*totals, totals[0], tables.names[totals[0]])
        for totals in _class_totals(_flows(tables))
    ]


def tls_mix(flows):
    for flags, rows in group_by(
        map(flow_row, flows), lambda row: (row[1], row[2], row[8])
    ).items():
        yield *flags, len(rows), sum(row[5] for row in rows), sum(
            row[4] for row in rows
        )


def tls_mix_job(tables):
    return tls_mix(flow for _, flow in _flows(tables))


def size_histogram_job(tables):
    return Counter(
        packet.size
        for _, flow in parse_valid_captures(tables)
        for packet in flow
        if packet.is_relevant
    ).items()


def sample_digests(tables):
    return [
        (p.path, p.idx, p.label, md5(p.vector()).hexdigest()) for p in _samples(tables)
    ]


def packet_bytes_csv_job(tables):
    return [row[2:] for row in sample_digests(tables)]


def masked_capture_export(tables):
    for row, flow in parse_valid_captures(tables):
        masked = bytearray(row.content[:24])
        for packet in flow:
            ip_start = len(masked) + 16 + (packet.ip_offset or 0)
            masked += packet.record
            if packet.version:
                masked[ip_start : ip_start + len(packet.datagram)] = (
                    packet.masked_datagram()
                )
        yield row.path, len(flow), sum(bool(packet.version) for packet in flow), len(
            masked
        ), md5(masked).hexdigest()


def split_captures_by_connection(tables):
    for row, flow in parse_valid_captures(tables):
        for packets in group_by(
            (p for p in flow if p.transport), lambda p: p.connection
        ).values():
            first = packets[0]
            data = row.content[:24] + b"".join(packet.record for packet in packets)
            file_stats = len(packets), len(data), md5(data).hexdigest()
            yield row.path, first.idx, first.transport, first.src, first.dst, *file_stats


def _current_files(tables: Tables) -> list:
    versions = [((row.modified_at, 0, 0), row) for row in tables.rows("captures")]
    versions += [
        ((row.changed_at, 1, row.change_id), row)
        for row in tables.rows("capture_changes")
    ]
    latest_by_path = {
        row.path: row for _, row in sorted(versions, key=lambda version: version[0])
    }
    return [
        row for row in latest_by_path.values() if not getattr(row, "deleted", False)
    ]


def flow_features_upsert_job(tables):
    flows = _flows(tables, _current_files(tables))
    return [
        (row.path, getattr(row, "change_id", None), *flow_row(flow))
        for row, flow in flows
    ]


def stream_class_summary(tables):
    totals = _class_totals(_flows(tables, _current_files(tables)))
    return [(label, tables.names[label], *metrics) for label, *metrics in totals]


stream_capture_flow_features = flow_features_job
