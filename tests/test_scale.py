"""Scalability tests for query plans, skewed keys and non-broadcast join fallbacks."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapweave import graphs, joins
from tapweave.arrays import sum_arrays
from tapweave.operators import handshakes, hosts
from tapweave.operators.ordering import (
    deduplicate_packets,
    packet_blocks,
    scan,
    with_block,
)
from tapweave.plans.catalog import find_query
from tapweave.storage import materialize, materialize_by, materialized, scratch_folder
from tests import wire
from tests.brute_force import datasets, packets
from tests.brute_force.frames import address_text
from tests.compare import assert_same_rows, collect_rows
from tests.rows import packet_table, table


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@pytest.mark.parametrize(
    "name",
    [
        "packet_headers",
        "packet_tls_flags",
        "masked_packet_bytes",
        "packet_sequence",
        "flow_features_from_packets",
        "connection_flow_features",
        "flow_payload_lengths",
        "alpn_negotiation",
        "top_endpoints_by_class",
        "filter_funnel_by_class",
    ],
)
def test_frames_are_decoded_in_the_jvm_and_never_shuffled(spark, recorded, name):
    plan = get_query_plan(find_query(name)(spark, recorded.folder))
    assert not re.search(
        "EvalPython|InArrow|Cartesian|NestedLoop|SinglePartition", plan
    )
    assert not re.search(r"ReadSchema: .*(attrs|exported_at)", plan)
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert shuffle_inputs and not any("frame#" in columns for columns in shuffle_inputs)


@pytest.mark.parametrize(
    "name",
    [
        "packet_headers",
        "flow_feature_columns",
        "flow_anomaly_scores",
        "flow_principal_components",
    ],
)
def test_codegen_methods_stay_within_jit_size_limit(spark, recorded, name):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    code = get_query_plan(find_query(name)(session, recorded.folder), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) <= 8000


def test_labelling_does_not_read_file_contents(spark, recorded):
    assert "content" not in get_query_plan(
        find_query("class_name_coverage")(spark, recorded.folder)
    )


def test_block_size_is_bounded_for_long_flows_and_duplicates(spark):
    packets_df = spark.range(300_000).selectExpr(
        "'gateway' AS path", "if(id % 3 = 0, 1, id) AS idx"
    )
    sizes_df = packet_blocks(packets_df, []).selectExpr("size(packets) AS size")
    max_block_size, total_packets = sizes_df.agg(F.max("size"), F.sum("size")).first()
    assert max_block_size <= 4096 and total_packets == 200_000


def test_scan_propagates_state_across_blocks(spark):
    df = with_block(
        spark.range(1, 50_001).selectExpr("'gateway' AS path", "id * 7 AS idx", "id")
    )
    scanned_df = scan(df, first=["id"], previous=["id"], running=["id"])
    expected_condition = "position = id AND first_id = 1 AND previous_id <=> nullif(id - 1, 0) AND 2 * running_id = id * (id + 1)"
    assert scanned_df.filter(expected_condition).count() == 50_000


def test_scan_of_partitioned_table_reads_selected_partition_once(spark):
    df = spark.range(100).selectExpr(
        "'probe' AS feed", "'gateway' AS path", "id AS idx", "id < 10 AS is_early"
    )
    early_df = materialize_by(df, "packets", "is_early").filter("is_early")
    scanned_df = scan(
        deduplicate_packets(early_df, [], ["feed", "path"]), ["feed", "path"]
    )
    pushed_filters = re.findall(
        r"PartitionFilters: .*is_early.*\n(PushedFilters: .*)",
        get_query_plan(scanned_df),
    )
    assert (
        len(pushed_filters) == 2
        and len(set(pushed_filters)) == 1
        and scanned_df.filter("position = idx + 1").count() == 10
    )


@pytest.mark.parametrize(
    "expected",
    [
        datasets.dataset_validation,
        datasets.class_sequence_profile,
        datasets.flow_anomaly_scores,
        packets.reassembled_server_hellos,
        packets.host_rank,
    ],
)
def test_results_are_unchanged_with_broadcast_disabled(
    spark, odd, monkeypatch, expected
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(hosts, "_LINKS_PER_SALT", 2)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    result_df = find_query(expected.__name__)(session, odd.folder)
    assert "Broadcast" not in get_query_plan(result_df)
    assert_same_rows(result_df, expected(odd))


def test_connected_components_of_chain_and_star_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(graphs, "EDGES_PER_RUN", 60)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    pairs = (
        [(node, node + 1) for node in range(300)]
        + [(1000, node) for node in range(1001, 1200)]
        + [(5000, 5000)]
    )
    edges = [(src.to_bytes(4, "big"), dst.to_bytes(4, "big")) for src, dst in pairs]
    components_df = hosts.components(
        table(session, edges, "src_address binary, dst_address binary")
    )
    assert_same_rows(
        components_df,
        packets.find_connected_components([map(address_text, edge) for edge in edges]),
    )


def test_hello_reassembly_filters_unrelated_payloads_before_shuffle(spark, monkeypatch):
    filtered_dfs, original_near = [], handshakes._near
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(
        handshakes,
        "_near",
        lambda *args: filtered_dfs.append(original_near(*args)) or filtered_dfs[-1],
    )
    hello = wire.hello(wire.alpn(b"h2"))
    hello_frames = [
        wire.tcp_frame(hello[:20], True),
        wire.tcp_frame(hello[20:], True, seq=21),
    ]
    unrelated_frames = [
        wire.tcp_frame(bytes(100), port=port) for port in range(1000, 6000)
    ]
    hellos_df = handshakes.reassemble_server_hellos(
        packet_table(spark, hello_frames + unrelated_frames)
    )
    assert (
        hellos_df.first().chosen == "h2"
        and filtered_dfs[0].count() == 2
        and "frame#" not in get_query_plan(hellos_df)
    )


def test_byte_profile_shuffles_vectors_once(spark, recorded):
    plan = get_query_plan(find_query("byte_position_profile")(spark, recorded.folder))
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert (
        sum(bool(re.search("aligned#|vector#", columns)) for columns in shuffle_inputs)
        == 1
    )


def test_host_rank_edges_are_computed_once(spark):
    traffic_df = table(
        spark,
        [(b"a", b"b", 1)],
        "src_address binary, dst_address binary, num_bytes bigint",
    )
    _, edges_df = hosts._build_rank_graph(traffic_df)
    assert get_query_plan(edges_df, "simple").count("Join") == 1


def test_sums_arrays_with_tree_aggregation(spark):
    def compute_partial_sums(batches):
        return (
            ("sum", np.full(300_000, batch["id"].to_numpy().sum())) for batch in batches
        )

    assert (
        sum_arrays(spark.range(100, numPartitions=12), compute_partial_sums, fan_in=2)[
            "sum"
        ]
        == np.full(300_000, 4950)
    ).all()


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in materialize(spark.range(3), "numbers").inputFiles()
    )
    with materialized(spark.range(1)) as df:
        assert collect_rows(df) == [(0,)] and checkpoint_dir in df.inputFiles()[0]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "numbers")
