"""SQL expressions for parsing TLS records, hello messages (RFC 8446) and ALPN protocol names (RFC 7301)."""

from __future__ import annotations

import string

from tapweave.functions.binary import (
    slice_bytes,
    field,
    field_end,
    decode_latin1,
    let,
    read_uint,
)
from tapweave.functions.frames import TCP

CLIENT_HELLO, SERVER_HELLO = "x'01'", "x'02'"

# A record header starts with a content type from 20 to 23 and the major version 3.
IS_TLS = f"""coalesce(
    protocol = {TCP} AND ip_end - payload_offset >= 5
        AND {slice_bytes("frame", "payload_offset", 2)} IN (x'1403', x'1503', x'1603', x'1703'),
    false)"""

# Type of the handshake message at the start of the payload, and the payload length needed to contain it.
HANDSHAKE_TYPE = f"""if(
    has_tls AND payload_len >= 9 AND {slice_bytes("frame", "payload_offset", 1)} = x'16',
    {slice_bytes("frame", "payload_offset + 5", 1)},
    NULL)"""
HANDSHAKE_LEN = f"(9 + {read_uint('frame', 'payload_offset + 6', 3)})"

# Null unless the packet contains a complete hello message.
HELLO_SIDE = f"""CASE {HANDSHAKE_TYPE}
    WHEN {CLIENT_HELLO} THEN if({HANDSHAKE_LEN} <= payload_len, 'client', NULL)
    WHEN {SERVER_HELLO} THEN if({HANDSHAKE_LEN} <= payload_len, 'server', NULL)
END"""

_SERVER_NAME_EXTENSION = "x'0000'"
_ALPN_EXTENSION = "x'0010'"
_GROUPS_EXTENSION = "x'000A'"
_FORMATS_EXTENSION = "x'000B'"
_EMPTY_BINARY_ARRAY = "cast(array() AS array<binary>)"


def _split_length_prefixed(data: str, length_offset: int, width: int) -> str:
    """Split data into complete ``items``, each with a ``width``-byte length at ``length_offset``, then its content.

    ``rest`` holds the unparsed bytes from the first truncated item onward. SQL has no loops, so this uses
    ``aggregate`` to iterate up to the maximum possible number of items.
    """
    consume_item = """if(
        item_len <= length(walk.rest),
        named_struct(
            'items', walk.items || array(substring(walk.rest, 1, item_len)),
            'rest', substring(walk.rest, item_len + 1)),
        walk)"""
    return f"""aggregate(
        array_repeat(0, int(length({data}) div {length_offset + width})),
        named_struct('items', {_EMPTY_BINARY_ARRAY}, 'rest', {data}),
        (walk, step) -> if(walk.rest = x'', walk, {let("item_len", field_end("walk.rest", length_offset, width), consume_item)}))"""


def _find_extensions(hello: str, ext_type: str) -> str:
    """Return a hello's complete extensions of type ``ext_type``, including their type and length headers."""
    session_id_end = field_end("body", 34, 1)
    compression_methods_end = field_end("body", field_end("body", "ciphers_at", 2), 1)
    start = f"if({slice_bytes(hello, 5, 1)} = {CLIENT_HELLO}, {compression_methods_end}, ciphers_at + 3)"
    tail = let(
        "body",
        field(hello, 6, 3),
        let("ciphers_at", session_id_end, f"substring(body, {start} + 1)"),
    )
    extensions = let(
        "block",
        let("tail", tail, field("tail", 0, 2)),
        f"{_split_length_prefixed('block', 2, 2)}.items",
    )
    return f"filter({extensions}, extension -> substring(extension, 1, 2) = {ext_type})"


def _parse_extension_entries(
    hello: str, ext_type: str, length_offset: int, width: int
) -> str:
    """Parse the list entries of all extensions of type ``ext_type``, stopping at the first truncated item."""
    parsed_list = let(
        "listed",
        field("extension", 4, 2),
        _split_length_prefixed("listed", length_offset, width),
    )
    merge_expr = "named_struct('items', found.items || coalesce(list.items, array()), 'goes_on', list.rest <=> x'')"
    return f"""coalesce(
        aggregate(
            transform({_find_extensions(hello, ext_type)}, extension -> {parsed_list}),
            named_struct('items', {_EMPTY_BINARY_ARRAY}, 'goes_on', true),
            (found, list) -> if(found.goes_on, {merge_expr}, found)
        ).items,
        {_EMPTY_BINARY_ARRAY})"""


def alpn_names(hello: str) -> str:
    """Extract the ALPN names, in wire order, from the bytes of a complete ClientHello or ServerHello.

    Parsing stops at the first truncated item and returns the names read so far.
    """
    return f"transform({_parse_extension_entries(hello, _ALPN_EXTENSION, 0, 1)}, item -> {decode_latin1('substring(item, 2)')})"


def server_names(hello: str) -> str:
    """Extract all SNI host names (RFC 6066) from a complete ClientHello, lowercasing ASCII letters."""
    host_entries = f"filter({_parse_extension_entries(hello, _SERVER_NAME_EXTENSION, 1, 2)}, item -> item < x'01' AND length(item) > 3)"
    name = decode_latin1("substring(item, 4)")
    return f"transform({host_entries}, item -> translate({name}, '{string.ascii_uppercase}', '{string.ascii_lowercase}'))"


def _join_non_grease_values(data: str, width: int) -> str:
    """Join ``width``-byte values as ``-``-separated decimals, excluding GREASE (RFC 8701). Return null if truncated."""
    hex_values = f"regexp_extract_all(hex(listed), '{'..' * width}', 0)"
    non_grease = f"filter({hex_values}, value -> NOT (substr(value, 1, 2) = substr(value, 3) AND endswith(value, 'A')))"
    joined = f"array_join(transform({non_grease}, value -> conv(value, 16, 10)), '-')"
    return let("listed", data, f"if(length(listed) % {width} = 0, {joined}, NULL)")


def client_fingerprint(hello: str) -> str:
    """Build the JA3 string of a complete ClientHello, or null if it is malformed.

    The fields are the version, cipher suites, extension types, supported groups and point formats.
    """

    def format_first_extension(ext_type: str, width: int) -> str:
        lists = f"transform(filter(parts.items, item -> startswith(item, {ext_type})), item -> {field('item', 4, width)})"
        return _join_non_grease_values(f"({lists} || array(x''))[0]", width)

    fields = (
        _join_non_grease_values(slice_bytes("body", 0, 2), 2),
        _join_non_grease_values(field("body", "ciphers_at", 2), 2),
        _join_non_grease_values(
            "aggregate(parts.items, x'', (kinds, item) -> concat(kinds, substring(item, 1, 2)))",
            2,
        ),
        format_first_extension(_GROUPS_EXTENSION, 2),
        format_first_extension(_FORMATS_EXTENSION, 1),
    )
    joined = " || ',' || ".join(fields)
    ext_block = f"if(block_at = length(body), x'', {field('body', 'block_at', 2)})"
    fingerprint = let(
        "parts",
        let("block", ext_block, _split_length_prefixed("block", 2, 2)),
        f"if(parts.rest = x'', {joined}, NULL)",
    )
    ext_offset = field_end("body", field_end("body", "ciphers_at", 2), 1)
    return let(
        "body",
        field(hello, 6, 3),
        let(
            "ciphers_at",
            field_end("body", 34, 1),
            let("block_at", ext_offset, fingerprint),
        ),
    )


def server_name(hello: str) -> str:
    """Extract the first SNI host name from a complete ClientHello, preserving case, or null if there is none."""
    name = let(
        "listed",
        field("extension", 4, 2),
        f"if({slice_bytes('listed', 0, 1)} = x'00', {field('listed', 1, 2)}, NULL)",
    )
    return decode_latin1(
        f"get(transform({_find_extensions(hello, _SERVER_NAME_EXTENSION)}, extension -> {name}), 0)"
    )


def has_http1_alpn(names: str) -> str:
    """Check whether any ALPN name is an HTTP/1 version. False if ``names`` is null or empty."""
    return f"coalesce(exists({names}, protocol_name -> startswith(protocol_name, 'http/1')), false)"


def has_http2_alpn(names: str) -> str:
    """Check whether any ALPN name is HTTP/2, including drafts and h2c. False if ``names`` is null or empty."""
    return f"coalesce(exists({names}, protocol_name -> contains(protocol_name, 'h2')), false)"
