"""Schema definitions for the tables that the library reads and writes."""

from __future__ import annotations

from tapweave.settings import DEFAULTS

# Traffic classes. name is the substring that identifies the class in a path.
CLASS_NAMES = "label_id bigint, name string"

# A directory tree with one row per file, keyed by relative path. content is null for unreadable files.
CAPTURES = "path string, modified_at timestamp_ntz, content binary"

# Like CAPTURES, but files are referenced by URI and read lazily by tasks.
FILE_LISTING = "path string, modified_at timestamp_ntz, uri string, num_bytes bigint"

# Change feed of whole-file uploads and deletes in a capture directory. Rows with the same change_id are duplicates.
CAPTURE_CHANGES = "change_id bigint, path string, changed_at timestamp_ntz, deleted boolean, content binary"

# One row per frame. idx is the 0-based position in the capture; ts_ns is the capture time in Unix epoch nanoseconds.
PACKETS = "path string, idx bigint, ts_ns bigint, link_type int, orig_len bigint, frame binary"

# Frames and attributes from probes. Rows can be late or missing; rows with the same (path, idx) are duplicates.
PACKET_FEED = f"{PACKETS}, exported_at timestamp_ntz, attrs array<struct<name: string, value: string>>"

# Flow features from external extractors. Rows with the same fragment_id are duplicates.
FEATURE_FRAGMENTS = (
    "fragment_id bigint, path string, extractor string, produced_at timestamp_ntz, "
    "features array<struct<name: string, value: double>>"
)

# CSV exports of flows, with one row per text line. line_no is 1-based.
DATASET_LINES = "file_name string, line_no bigint, line string"

# Flow fields sorted by name. Directions (d), sizes (p) and inter-arrival times (t) are arrays; the rest are scalars.
FLOW_FIELDS = {
    "d": "int",
    "http2": "int",
    "https": "int",
    "label": "bigint",
    "num_bytes": "bigint",
    "num_packets": "bigint",
    "p": "bigint",
    "t": "double",
    "tls": "int",
}
SEQUENCES = ("d", "p", "t")
FLOW_ROW = ", ".join(
    f"{name} array<{dtype}>" if name in SEQUENCES else f"{name} {dtype}"
    for name, dtype in FLOW_FIELDS.items()
)


def sequence_columns(
    sequence: str, length: int = DEFAULTS.sequence_length
) -> list[str]:
    """Return the wide-format column names for a sequence: ``p_00001``, ``p_00002`` and so on."""
    return [f"{sequence}_{position:05d}" for position in range(1, length + 1)]


def flow_columns(length: int = DEFAULTS.sequence_length) -> dict[str, str]:
    """Map each wide-format flow column to its data type, sorted by name. The default length yields 96 columns."""
    return {
        column: dtype
        for name, dtype in FLOW_FIELDS.items()
        for column in (sequence_columns(name, length) if name in SEQUENCES else [name])
    }


# Stored wide-format flow rows, keyed by a unique flow_id. All other columns are nullable.
FLOW_DATASET = ", ".join(
    f"{name} {dtype}" for name, dtype in {"flow_id": "bigint", **flow_columns()}.items()
)
