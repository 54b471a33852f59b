"""Expected results of the queries over the end-host feed and over both feeds together."""

from __future__ import annotations

from collections import Counter, defaultdict
from contextlib import suppress
from hashlib import md5

from tests.brute_force import group_by, streams
from tests.brute_force.frames import Cursor, address_text, flow_row, decode_uint


def host_recordings_dataset_job(tables):
    for path, flow in group_by(
        (p for p in tables.both_feeds if p.feed == "host_packets"), lambda p: p.path
    ).items():
        if len(flow) >= 10:
            num_unsupported = sum(
                p.link_type not in (0, 1, 101, 113, 228, 229, 276) for p in flow
            )
            yield path, sum(bool(p.version) for p in flow), num_unsupported, *flow_row(
                flow
            )


def tcp_reassembly_job(tables):
    for ((first, _), *_), buffer in streams.reassemble_byte_streams(tables.both_feeds):
        for chunk in group_by(
            enumerate(sorted(buffer)),
            lambda pair: (pair[1] - pair[0], pair[1] // 65536),
        ).values():
            data = bytes(buffer[offset][0] for _, offset in chunk)
            yield first.feed, first.path, first.idx, first.src, first.dst, chunk[0][
                1
            ], len(data), md5(data).hexdigest()


def capture_rebuild_job(tables):
    valid_packets = (
        p
        for p in tables.both_feeds
        if 0 <= p.ts_ns < 2**32 * 10**9 and 0 <= p.link_type < 2**16
    )
    for file_key, packets in group_by(
        valid_packets, lambda p: (p.feed, p.path, p.link_type)
    ).items():
        for position, p in enumerate(packets):
            orig_len = (
                p.orig_len
                if p.orig_len is not None and 0 <= p.orig_len < 2**32
                else len(p.frame)
            )
            yield *file_key, position, p.ts_ns, orig_len, md5(p.frame).hexdigest()


def connection_dns_names(tables):
    lookups = defaultdict(list)
    for p, is_response, questions, answers in streams.dns_messages(tables.both_feeds):
        for record_type, ttl, data in answers:
            if (
                is_response
                and questions
                and len(data) == {1: 4, 28: 16}.get(record_type)
            ):
                lookups[p.dst_ip, address_text(data)].append(
                    (p.ts_ns, questions[0], ttl)
                )
    for first, *_ in streams.split_connections(
        [p for p in tables.both_feeds if not p.is_dns]
    ):
        candidates = [
            (first.ts_ns - ts_ns, name, -ttl)
            for ts_ns, name, ttl in lookups[first.src_ip, first.dst_ip]
        ]
        age_ns, name, negated_ttl = min(
            (lookup for lookup in candidates if lookup[0] >= 0),
            default=(None, None, None),
        )
        is_expired = None if age_ns is None else age_ns > -negated_ttl * 10**9
        yield first.feed, first.path, first.idx, first.src_ip, first.dst_ip, name, age_ns, is_expired


def _read_uints(cursor: Cursor, width: int) -> list[int]:
    values = []
    while cursor.rest:
        values.append(decode_uint(cursor.take(width)))
    return values


def _fingerprint(hello: bytes) -> str:
    body, extensions = Cursor(hello[9:]), []
    version, _, ciphers, _ = (
        decode_uint(body.take(34)[:2]),
        body.field(1),
        _read_uints(body.field(2), 2),
        body.field(1),
    )
    extension_block = body.field(2) if body.rest else body
    while extension_block.rest:
        extensions.append(
            (decode_uint(extension_block.take(2)), extension_block.field(2))
        )
    by_code = dict(reversed(extensions))
    ec_params = [
        _read_uints(by_code[code].field(width), width) if code in by_code else []
        for code, width in ((10, 2), (11, 1))
    ]
    fields = [[version], ciphers, [code for code, _ in extensions], *ec_params]
    grease = range(0x0A0A, 0x10000, 0x1010)
    return ",".join(
        "-".join(str(value) for value in field if value not in grease)
        for field in fields
    )


def tls_client_fingerprints(tables):
    records = []
    for p, hello in streams.complete_client_hellos(
        [p for p in tables.both_feeds if p.label is not None]
    ):
        with suppress(IndexError):
            records.append((p.label, _fingerprint(hello), p.src_ip))
    fingerprint_counts = Counter(fingerprint for _, fingerprint, _ in records)
    for (label, fingerprint), hellos in group_by(records, lambda row: row[:2]).items():
        yield label, fingerprint, len(hellos), len(set(hellos)), len(
            hellos
        ) / fingerprint_counts[fingerprint]
