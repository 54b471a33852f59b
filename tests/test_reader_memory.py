"""Test that the capture reader's memory usage does not grow with input size. All traffic and corruption is synthetic."""

from __future__ import annotations

import gzip
import io
import tracemalloc
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pytest

from tapweave.sources import captures, cells, formats
from tests import wire

FRAME = wire.tcp_frame(bytes(range(250)) * 100)
NUM_PACKETS = 2000

# When parsed as a record or block header, these bytes declare a length of about 2 GB.
OVERSIZED_RECORD_HEADER = b"\x7c" * 16
OVERRUN_ERRORS = {
    "pcap": "a record overruns the file",
    "gzip": "a record overruns the file",
    "pcapng": "a block is cut",
}


def make_capture(
    file_format: str, frames: list[bytes], corrupt_bytes: bytes = b""
) -> io.BytesIO:
    if file_format == "pcapng":
        blocks = (wire.packet_block(frame, 0) for frame in frames)
        return io.BytesIO(
            b"".join([wire.section(), wire.interface(), corrupt_bytes, *blocks])
        )
    content = (
        wire.pcap([]) + corrupt_bytes + wire.pcap(frames)[formats.FILE_HEADER_LEN :]
    )
    return io.BytesIO(gzip.compress(content, 1) if file_format == "gzip" else content)


@contextmanager
def memory_below(num_bytes: int) -> Iterator[None]:
    tracemalloc.start()
    try:
        yield
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < num_bytes


@pytest.mark.parametrize(
    "damage", [b"", OVERSIZED_RECORD_HEADER], ids=["sound", "damaged"]
)
@pytest.mark.parametrize("kind", OVERRUN_ERRORS)
def test_large_capture_is_validated_and_read_with_bounded_memory(kind, damage):
    split = {
        "source": make_capture(kind, [FRAME] * NUM_PACKETS, damage),
        "first_idx": 0,
        "start": None,
        "problem": None,
    }
    num_intact_frames = 0
    with memory_below(12 << 20):
        for batch in captures._read_split(split, (kind,), raw=False):
            num_intact_frames += sum(frame == FRAME for *_, frame in batch.packets)
    assert (batch.problem, num_intact_frames) == (
        (OVERRUN_ERRORS[kind], 0) if damage else (None, NUM_PACKETS)
    )


@pytest.mark.parametrize("kind", OVERRUN_ERRORS)
def test_large_frames_are_read_without_truncation(kind):
    frames = [
        (bytes(range(251)) * 20_000)[:length]
        for length in (1 << 20, (1 << 20) + 1, 0, 2 << 20, 5_000_000, 60)
    ]
    assert [
        frame for *_, frame in formats.read_packets(make_capture(kind, frames), (kind,))
    ] == frames


def test_task_keeps_at_most_two_capture_batches_in_memory():
    content = wire.pcap([FRAME] * 4)
    num_files = 160
    num_batches = 6
    chunks = [
        content[offset : offset + 1024] for offset in range(0, len(content), 1024)
    ]
    split = {"path": "chat.pcap", "problem": None, "start": None, "first_idx": 0}
    rows = [
        split | {"source": chunk, cells.IS_LAST_CHUNK: chunk is chunks[-1]}
        for chunk in chunks
    ]
    batch = pa.RecordBatch.from_pylist(rows * num_files)
    serialized = batch.serialize()
    input_batches = (
        pa.ipc.read_record_batch(serialized.to_pybytes(), batch.schema)
        for _ in range(num_batches)
    )
    with memory_below(3 * serialized.size):
        counts = [
            len(parsed["idx"].drop_null())
            for parsed in captures._parse_packets(
                input_batches, ["path"], ("pcap",), raw=False
            )
        ]
    assert sum(counts) == 4 * num_files * num_batches
