"""SQL expressions for parsing header offsets and fields from frames.

The expressions read the ``frame`` and ``link_type`` columns and never fail on invalid frames. A truncated or
malformed header produces nulls in its own columns and in those of the layers it encapsulates.
"""

from __future__ import annotations

from tapweave.functions.addresses import format_address
from tapweave.functions.binary import slice_range, slice_bytes, literal, read_uint

ETHERNET, RAW_IP = 1, 101
# Additional link types captured on end hosts: Linux cooked capture, loopback, and version-specific raw IP.
COOKED = 113
COOKED_V2 = 276
LOOPBACK = 0
RAW_IPV4 = 228
RAW_IPV6 = 229
TCP, UDP = 6, 17

_VLAN_TYPES = "(x'8100', x'88A8')"
_FRAGMENT_HEADER = 44
_EXTENSION_HEADERS = f"(0, 43, {_FRAGMENT_HEADER}, 60)"
_DONT_FRAGMENT = 0x4000
_IPV4_FRAGMENT_OFFSET = (
    f"({read_uint('frame', '_at + 6', 2, usual=[_DONT_FRAGMENT, 0])} & {0x1FFF})"
)

# Maps each IP version to its EtherType, loopback address families and raw link type.
_IP_VERSION_MARKERS = {4: ("0800", (2,), RAW_IPV4), 6: ("86DD", (24, 28, 30), RAW_IPV6)}


def supported_link_types(all_link_types: bool) -> tuple[int, ...]:
    return (
        ETHERNET,
        RAW_IP,
        *((COOKED, COOKED_V2, LOOPBACK, RAW_IPV4, RAW_IPV6) if all_link_types else ()),
    )


def _vlan_tags_length(type_offset: int) -> str:
    """Return the total VLAN tag length in bytes. Untagged and single-tagged frames skip the regex."""
    return f"""CASE
        WHEN {slice_bytes("frame", type_offset, 2)} NOT IN {_VLAN_TYPES} THEN 0
        WHEN {slice_bytes("frame", type_offset + 4, 2)} NOT IN {_VLAN_TYPES} THEN 4
        ELSE shiftright(length(regexp_extract(hex(substring(frame, {type_offset + 1})), '^(?:(?:8100|88A8)....)*+', 0)), 1)
    END"""


def _network_offset(all_link_types: bool) -> str:
    offsets = {
        ETHERNET: f"14 + {_vlan_tags_length(12)}",
        COOKED: f"16 + {_vlan_tags_length(14)}",
        COOKED_V2: f"20 + if({slice_bytes('frame', 0, 2)} IN {_VLAN_TYPES}, 4 + {_vlan_tags_length(22)}, 0)",
        LOOPBACK: 4,
    }
    cases = (
        f"WHEN {link_type} THEN {offsets.get(link_type, 0)}"
        for link_type in supported_link_types(all_link_types)
    )
    return f"CASE link_type {' '.join(cases)} END"


def _link_indicates_ip_version(version: int, all_link_types: bool) -> str:
    ether_type, families, raw_link_type = _IP_VERSION_MARKERS[version]
    if not all_link_types:
        return f"(link_type = {RAW_IP} OR {slice_bytes('frame', '_at - 2', 2)} = x'{ether_type}')"
    family_literals = ", ".join(
        literal(family.to_bytes(4, order))
        for family in families
        for order in ("big", "little")
    )
    return f"""CASE
        WHEN _at = 0 THEN link_type IN ({RAW_IP}, {raw_link_type})
        WHEN link_type = {LOOPBACK} THEN {slice_bytes("frame", 0, 4)} IN ({family_literals})
        ELSE {slice_bytes("frame", f"if(link_type = {COOKED_V2} AND _at = 20, 0, _at - 2)", 2)} = x'{ether_type}'
    END"""


def _skip_extension_header(header: str) -> str:
    """Skip one IPv6 extension header. Leave ``header`` unchanged if there is none or it overruns the datagram."""
    is_fragment = f"{header}.protocol = {_FRAGMENT_HEADER}"
    end = f"{header}.at + 8 + if({is_fragment}, 0, 8 * {read_uint('frame', f'{header}.at + 1', 1)})"
    return f"""if(
        {header}.protocol IN {_EXTENSION_HEADERS} AND NOT {header}.later_fragment AND {end} <= ip_end,
        named_struct(
            'protocol', {read_uint("frame", f"{header}.at", 1)},
            'at', {end},
            'later_fragment', {is_fragment} AND {read_uint("frame", f"{header}.at + 2", 2)} >= 8),
        {header})"""


_IP_HEADER_STEPS = (
    {
        "ip_offset": "if(ip_version IS NULL, NULL, _at)",
        "ip_header_len": "CASE ip_version WHEN 4 THEN 4 * (_lead & 15) WHEN 6 THEN 40 END",
        "_stated_len": f"""CASE ip_version
            WHEN 4 THEN {read_uint("frame", "_at + 2", 2)} WHEN 6 THEN 40 + {read_uint("frame", "_at + 4", 2)} END""",
        "_protocol_byte": slice_bytes(
            "frame", "_at + CASE ip_version WHEN 4 THEN 9 WHEN 6 THEN 6 END", 1
        ),
    },
    {
        # Segmentation offload leaves the length field at 0, so the datagram extends to the end of the frame.
        "ip_end": """CASE
            WHEN _stated_len < ip_header_len THEN length(frame)
            WHEN _stated_len >= ip_header_len THEN least(_at + _stated_len, length(frame))
        END""",
        "_next": f"""named_struct(
            'protocol', {read_uint("_protocol_byte", 0, 1, usual=[TCP, UDP])},
            'at', _at + ip_header_len,
            'later_fragment', ip_version = 4 AND {_IPV4_FRAGMENT_OFFSET} > 0)""",
    },
)


def ip_steps(all_link_types: bool) -> tuple[dict[str, str], ...]:
    """Return the ordered projections that parse the IP header.

    Each may reference columns from earlier projections. Columns prefixed with "_" are dropped afterwards.
    """
    version = f"""CASE
        WHEN _lead >= {0x45} AND _lead <= {0x4F} AND {_link_indicates_ip_version(4, all_link_types)}
            AND _at + 4 * (_lead & 15) <= length(frame) THEN 4
        WHEN shiftright(_lead, 4) = 6 AND {_link_indicates_ip_version(6, all_link_types)} AND _at + 40 <= length(frame) THEN 6
    END"""
    first_byte = read_uint("frame", "_at", 1, usual=[0x45])
    return (
        {"_at": _network_offset(all_link_types)},
        {"_lead": first_byte},
        {"ip_version": version},
        *_IP_HEADER_STEPS,
    )


EXTENSION_STEP = {"_last": f"""if(
        ip_version = 6 AND _next.protocol IN {_EXTENSION_HEADERS},
        aggregate(array_repeat(0, shiftright(ip_end - _next.at, 3)), _next, (h, step) -> {_skip_extension_header("h")}),
        _next)"""}
TRANSPORT_STEP = {
    "protocol": "_last.protocol",
    "_transport_len": f"""CASE
        WHEN _last.later_fragment THEN NULL
        WHEN _last.protocol = {UDP} THEN 8
        WHEN _last.protocol = {TCP} AND {slice_bytes("frame", "_last.at + 12", 1)} >= x'50'
            THEN 4 * shiftright({read_uint("frame", "_last.at + 12", 1, usual=[0x50, 0x80])}, 4)
    END""",
}

# Columns that locate each header. All other fields can be read from these without further scanning.
LAYOUT = {
    "ip_version": "ip_version",
    "ip_offset": "ip_offset",
    "ip_header_len": "ip_header_len",
    "ip_end": "ip_end",
    "protocol": "protocol",
    "transport_offset": "if(_last.at + _transport_len <= ip_end, _last.at, NULL)",
    "payload_offset": "if(_last.at + _transport_len <= ip_end, _last.at + _transport_len, NULL)",
}

_SRC_ADDRESS = f"if(ip_version = 4, {slice_bytes('frame', 'ip_offset + 12', 4)}, {slice_bytes('frame', 'ip_offset + 8', 16)})"
_DST_ADDRESS = f"if(ip_version = 4, {slice_bytes('frame', 'ip_offset + 16', 4)}, {slice_bytes('frame', 'ip_offset + 24', 16)})"
_HAS_ETHERNET_HEADER = f"link_type = {ETHERNET} AND length(frame) >= 14"
PAYLOAD = slice_range("frame", "payload_offset", "ip_end")

# The outer header is the Ethernet header, or the IP header on a raw IP link.
FIELDS = {
    "frame_len": "bigint(length(frame))",
    "size": f"bigint(coalesce(length(frame) - if({_HAS_ETHERNET_HEADER}, 14, ip_header_len), 0))",
    "outer_src": f"if({_HAS_ETHERNET_HEADER}, {slice_bytes('frame', 6, 6)}, {_SRC_ADDRESS})",
    "outer_dst": f"if({_HAS_ETHERNET_HEADER}, {slice_bytes('frame', 0, 6)}, {_DST_ADDRESS})",
    "src_address": _SRC_ADDRESS,
    "dst_address": _DST_ADDRESS,
    "transport": f"CASE WHEN transport_offset IS NULL THEN NULL WHEN protocol = {TCP} THEN 'tcp' ELSE 'udp' END",
    "src_port": read_uint("frame", "transport_offset", 2),
    "dst_port": read_uint("frame", "transport_offset + 2", 2),
    "src_endpoint": f"concat({_SRC_ADDRESS}, {slice_bytes('frame', 'transport_offset', 2)})",
    "dst_endpoint": f"concat({_DST_ADDRESS}, {slice_bytes('frame', 'transport_offset + 2', 2)})",
    "payload": PAYLOAD,
    "payload_len": "bigint(ip_end - payload_offset)",
}

# Cooked and loopback frames have their own link-layer header, but still use IP addresses as the outer addresses.
_HOST_HEADER_LEN = f"CASE link_type WHEN {COOKED} THEN 16 WHEN {COOKED_V2} THEN 20 WHEN {LOOPBACK} THEN 4 END"
ALL_LINK_TYPE_FIELDS = FIELDS | {
    "size": f"if(length(frame) >= {_HOST_HEADER_LEN}, length(frame) - {_HOST_HEADER_LEN}, {FIELDS['size']})"
}

SRC_IP = format_address("src_address")
DST_IP = format_address("dst_address")
TCP_SEQUENCE = read_uint("frame", "transport_offset + 4", 4)
TCP_FLAGS = read_uint("frame", "transport_offset + 13", 1)


def uses_port(ports: tuple[int, ...]) -> str:
    """Check whether the source or destination port is in ``ports``. The result is never null."""
    if not ports:
        return "false"
    port_literals = ", ".join(f"x'{port:04x}'" for port in ports)
    src_port = slice_bytes("frame", "transport_offset", 2)
    dst_port = slice_bytes("frame", "transport_offset + 2", 2)
    return f"coalesce({src_port} IN ({port_literals}) OR {dst_port} IN ({port_literals}), false)"


def heading(direction_by: str) -> str:
    """Build a binary direction key that uniquely identifies a packet's source, destination and ports.

    The key is null-safe: missing fields compare equal. The last byte indicates whether ports are included.
    """
    addresses = (
        "outer_src, outer_dst"
        if direction_by == "outer"
        else "src_address, dst_address"
    )
    ports = slice_bytes("frame", "transport_offset", 4)
    return f"concat(coalesce(concat({addresses}), x''), coalesce(concat({ports}, x'01'), x'00'))"
