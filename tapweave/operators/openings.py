"""Extract payload samples: the initial application-layer bytes of each flow."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tapweave.functions import vectors
from tapweave.operators.decode import decode
from tapweave.settings import DEFAULTS, Settings
from tapweave.sources.captures import read_records


def _nullify_excess_payloads(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Set payloads to null once earlier packets of the same file in this task total at least ``width`` bytes."""
    last_path, last_idx, carry_bytes = None, 0, 0
    for batch in filter(len, batches):
        idx = batch["idx"].fill_null(-1).to_numpy()
        lengths = batch["payload_len"].to_numpy()
        same_file = np.append(
            batch["path"][0] == last_path,
            pc.equal(batch["path"][1:], batch["path"][:-1]),
        )
        is_continuation = same_file & (np.diff(idx, prepend=last_idx) > 0)
        offsets = carry_bytes + np.cumsum(lengths) - lengths
        offsets -= np.maximum.accumulate(np.where(is_continuation, 0, offsets))
        last_path = batch["path"][-1]
        last_idx = idx[-1]
        carry_bytes = offsets[-1] + lengths[-1]
        payloads = pc.if_else((offsets < width) & (lengths > 0), batch["payload"], None)
        yield batch.set_column(
            batch.schema.get_field_index("payload"), "payload", payloads
        )


def extract_initial_payloads(
    files: DataFrame, settings: Settings = DEFAULTS, keep: Sequence[str] = ()
) -> DataFrame:
    """Concatenate each capture's non-DNS TCP and UDP payloads into a fixed-width ``vector``.

    The vector is padded or truncated to ``payload_width``. ``full_len`` is the total payload length and ``num_used``
    is the number of packets that contribute to the vector. Each row also has the file's ``problem``, ``num_packets``
    and the columns in ``keep``. Only about one vector's worth of data is shuffled per file.
    """
    width = settings.payload_width
    keys = ["path", *keep, "problem"]
    packets = decode(read_records(files, settings, keep=keep), settings).selectExpr(
        *keys,
        "idx",
        "if(is_dns, 0, coalesce(payload_len, 0)) payload_len",
        f"substring(payload, 1, {width}) payload",
    )
    count_used = f"if(so_far.bytes < {width}, (so_far.bytes + length(part) AS bytes, so_far.used + 1 AS used), so_far)"
    return (
        packets.mapInArrow(
            partial(_nullify_excess_payloads, width=width), packets.schema
        )
        .groupBy(*keys)
        .agg(
            count("idx").alias("num_packets"),
            F.sum("payload_len").alias("full_len"),
            expr(
                "sort_array(collect_list((idx, payload)) FILTER (WHERE payload IS NOT NULL)).payload AS parts"
            ),
        )
        .selectExpr(
            "* EXCEPT (parts)",
            f"aggregate(parts, (0 AS bytes, 0 AS used), (so_far, part) -> {count_used}).used AS num_used",
            f"""aggregate(parts, x'', (so_far, part) -> substring(concat(so_far, part), 1, {width}),
                joined -> {vectors.fit("joined", width)}) AS vector""",
        )
    )
