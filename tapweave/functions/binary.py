"""SQL expressions for reading and overwriting parts of BINARY values."""

from __future__ import annotations

import re
from collections.abc import Sequence

Offset = str | int


def slice_bytes(data: str, offset: Offset, length: Offset) -> str:
    """Extract ``length`` bytes starting at ``offset``, or fewer if the data is too short."""
    position = offset + 1 if isinstance(offset, int) else f"{offset} + 1"
    return f"substring({data}, {position}, {length})"


def slice_range(data: str, start: Offset, end: Offset) -> str:
    """Extract the bytes from ``start`` (inclusive) to ``end`` (exclusive)."""
    return slice_bytes(data, start, f"{end} - ({start})")


def read_uint(data: str, offset: Offset, width: int, usual: Sequence[int] = ()) -> str:
    """Read a big-endian unsigned integer of up to seven bytes, or null if ``offset`` is past the end of the data.

    Spark can only convert bytes to a number via a string, which is slow. Common values listed in ``usual`` take a
    fast path that compares the bytes directly.
    """
    field_bytes = slice_bytes(data, offset, width)
    converted = f"{'int' if width < 4 else 'bigint'}(conv(hex({field_bytes}), 16, 10))"
    fast_path_cases = " ".join(
        f"WHEN {literal(value.to_bytes(width, 'big'))} THEN {value}" for value in usual
    )
    return (
        f"CASE {field_bytes} {fast_path_cases} ELSE {converted} END"
        if usual
        else converted
    )


def encode_uint(value: str, width: int) -> str:
    """Encode a value as a big-endian unsigned integer. The value must fit in ``width`` bytes."""
    return f"unhex(lpad(hex({value}), {2 * width}, '0'))"


def field_end(data: str, offset: Offset, width: int) -> str:
    """Return the end offset of a field with a ``width``-byte length prefix at ``offset``."""
    return f"({offset} + {width} + {read_uint(data, offset, width)})"


def field(data: str, offset: Offset, width: int) -> str:
    """Read the content of a length-prefixed field, or null if it is truncated."""
    content = slice_bytes(data, f"{offset} + {width}", read_uint(data, offset, width))
    return f"if({field_end(data, offset, width)} <= length({data}), {content}, NULL)"


def decode_latin1(data: str) -> str:
    """Decode bytes as Latin-1, which maps each byte to one character and never fails."""
    return f"decode({data}, 'ISO-8859-1')"


def overwrite_bytes(data: str, offset: Offset, replacement: bytes) -> str:
    """Overwrite the bytes at ``offset`` with ``replacement``."""
    return f"overlay({data} PLACING {literal(replacement)} FROM {offset} + 1)"


def literal(value: bytes | str) -> str:
    """Build a SQL literal. Strings that need escaping are hex-encoded so session settings cannot affect them."""
    if isinstance(value, bytes):
        return f"x'{value.hex()}'"
    return (
        f"'{value}'"
        if re.fullmatch(r"[\w ,./-]*", value)
        else f"string(x'{value.encode().hex()}')"
    )


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` inside ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"
