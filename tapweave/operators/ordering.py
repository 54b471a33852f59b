"""Order-dependent operations on flows of any length.

A window over a whole flow would sort it in one task, and the data is skewed: one capture can hold a third of all
packets. Flows are therefore split by ``idx`` into *blocks* of at most 4096 packets. Each block is processed locally,
and state from preceding blocks is propagated as one summary row per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, sort_array

BLOCK_BITS = 12


def with_block(packets: DataFrame) -> DataFrame:
    """Add ``block``, the index of the packet's block within its capture."""
    return packets.selectExpr(
        "*", f"coalesce(shiftright(idx, {BLOCK_BITS}), 0) AS block"
    )


def _collect_by_block(
    packets: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    # Filter null paths up front so that later joins infer no extra filters and all branches reuse the same shuffle.
    keyed = with_block(packets).filter("path IS NOT NULL")
    return keyed.groupBy(*keys, "block").agg(
        expr(f"collect_set(struct({', '.join(['idx', *columns])})) AS packets"),
        expr("count(*) AS num_rows"),
    )


def packet_blocks(
    packets: DataFrame, columns: Sequence[str], keys: Sequence[str] = ("path",)
) -> DataFrame:
    """Collect each block's distinct packets into a ``packets`` array sorted by ``idx``.

    ``num_rows`` counts the input rows. Rows with the same path and ``idx`` must be duplicates. They are deduplicated
    before the shuffle, which includes only ``columns`` (SQL expressions; keep them narrow) and each key once per block.
    """
    return _collect_by_block(packets, columns, keys).withColumn(
        "packets", sort_array("packets")
    )


def deduplicate_packets(
    packets: DataFrame, columns: Sequence[str], keys: Sequence[str] = ("path",)
) -> DataFrame:
    """Return one row per packet, partitioned so that grouping or ordering within a block needs no extra shuffle."""
    return _collect_by_block(packets, columns, keys).selectExpr(
        *keys, "block", "inline_outer(packets)"
    )


def scan(
    df: DataFrame,
    keys: Sequence[str] = ("path",),
    *,
    first: Sequence[str] = (),
    previous: Sequence[str] = (),
    running: Sequence[str] = (),
    backward: bool = False,
) -> DataFrame:
    """Run a prefix scan over each flow in ``idx`` order. ``df`` must have ``block`` and no duplicate ``idx`` per flow.

    Adds a 1-based ``position``, and for each requested column ``c``:

    - ``first_c``: its value in the flow's first row, which must not be null;
    - ``previous_c``: its last non-null value before the current row;
    - ``running_c``: its cumulative sum, including the current row.
    """
    flow_keys = ", ".join(keys)
    sort_order = "DESC" if backward else "ASC"
    first_agg, last_agg = ("max_by", "min_by") if backward else ("min_by", "max_by")

    def window_sql(partition: str, order: str, end: str) -> str:
        return f"OVER (PARTITION BY {partition} ORDER BY {order} {sort_order} ROWS BETWEEN UNBOUNDED PRECEDING AND {end})"

    running_window = window_sql(f"{flow_keys}, block", "idx", "CURRENT ROW")
    preceding_window = window_sql(f"{flow_keys}, block", "idx", "1 PRECEDING")
    carry_window = window_sql(flow_keys, "block", "1 PRECEDING")
    sums = {"position": "1", **{f"running_{name}": name for name in running}}

    # SQL per output column: block-local value, block summary, carry from preceding blocks, and combined result.
    scan_exprs = {
        **{
            alias: (
                f"sum({name}) {running_window}",
                f"sum({name})",
                f"sum(_{alias})",
                f"{alias} + coalesce(_{alias}, 0)",
            )
            for alias, name in sums.items()
        },
        **{
            f"first_{name}": (
                f"first({name}) {running_window}",
                f"{first_agg}({name}, idx)",
                f"first(_first_{name})",
                f"coalesce(_first_{name}, first_{name})",
            )
            for name in first
        },
        **{
            f"previous_{name}": (
                f"last({name}, true) {preceding_window}",
                f"{last_agg}({name}, idx) FILTER (WHERE {name} IS NOT NULL)",
                f"last(_previous_{name}, true)",
                f"coalesce(previous_{name}, _previous_{name})",
            )
            for name in previous
        },
    }
    local, summary, carry, combined = (
        {alias: exprs[i] for alias, exprs in scan_exprs.items()} for i in range(4)
    )
    carry_df = (
        df.groupBy(*keys, "block")
        .agg(*(expr(f"{sql} AS _{alias}") for alias, sql in summary.items()))
        .selectExpr(
            *keys,
            "block",
            *(f"{sql} {carry_window} AS _{alias}" for alias, sql in carry.items()),
        )
        .filter("_position IS NOT NULL")
    )
    return (
        df.selectExpr("*", *(f"{sql} AS {alias}" for alias, sql in local.items()))
        .join(carry_df, [*keys, "block"], "left")
        .selectExpr(
            *df.columns, *(f"{sql} AS {alias}" for alias, sql in combined.items())
        )
    )


def first_packets(
    packets: DataFrame, count: int, keys: Sequence[str] = ("path",)
) -> DataFrame:
    """Keep each flow's first ``count`` distinct packets and number them in ``position``.

    The limit is applied per block first. Spark then applies it again within each task, so that a long flow sends
    at most ``count`` rows per task to the final ranking.
    """
    flow_keys = ", ".join(keys)
    for partition in (f"{flow_keys}, block", flow_keys):
        rank = expr(f"row_number() OVER (PARTITION BY {partition} ORDER BY idx)")
        packets = packets.withColumn("position", rank).filter(f"position <= {count}")
    return packets
