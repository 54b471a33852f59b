"""SQL expressions for formatting addresses and endpoints.

Jobs group and join on the raw bytes, which are compact and cheap to compare, and only format them at the end.
An endpoint is encoded as an address followed by a two-byte port.
"""

from __future__ import annotations

from tapweave.functions.binary import slice_bytes, read_uint


def format_address(address: str) -> str:
    """Format 4 bytes as dotted-decimal IPv4, 6 as a MAC address and 16 as fully expanded IPv6."""
    ipv4_int = read_uint(f"if(length({address}) = 4, {address}, NULL)", 0, 4)
    hex_digits = f"lower(hex({address}))"
    # Keep the IPv4 case first and outside any conditional; otherwise Spark evaluates ipv4_int more than once.
    dotted_decimal = ", '.', ".join(
        f"string(shiftright({ipv4_int}, {shift}) & 255)" for shift in (24, 16, 8, 0)
    )
    return f"""coalesce(
        concat({dotted_decimal}),
        CASE length({address})
            WHEN 6 THEN regexp_replace({hex_digits}, '(..)(?!$)', '$1:')
            WHEN 16 THEN regexp_replace({hex_digits}, '(....)(?!$)', '$1:')
        END)"""


def endpoint_address(endpoint: str) -> str:
    """Extract the address bytes from an endpoint."""
    return slice_bytes(endpoint, 0, f"length({endpoint}) - 2")


def format_endpoint(endpoint: str) -> str:
    """Format an endpoint as ``address:port``."""
    port = read_uint(endpoint, f"length({endpoint}) - 2", 2)
    return f"concat({format_address(endpoint_address(endpoint))}, ':', {port})"
