from __future__ import annotations

import pytest

from tapweave import graphs
from tapweave.storage import (
    Location,
    materialize,
    materialize_with_cleanup,
    scratch_folder,
    scratch_scope,
)


def test_scratch_scope_deletes_only_its_own_folders_even_on_error(spark):
    unscoped_dir = Location(spark, scratch_folder(spark, "lasting"))
    with scratch_scope():
        outer_dir = Location(spark, scratch_folder(spark, "outer"))
        with pytest.raises(InterruptedError), scratch_scope():
            inner_dir = Location(spark, scratch_folder(spark, "inner"))
            raise InterruptedError
        assert outer_dir.exists() and not inner_dir.exists()
    assert unscoped_dir.exists() and not outer_dir.exists()


def test_result_is_readable_after_intermediate_tables_are_deleted(spark):
    checkpoint_dir = Location(spark, spark.conf.get("spark.checkpoint.dir"))
    names_before = set(checkpoint_dir.names())
    result_df = materialize_with_cleanup(
        spark, lambda: materialize(spark.range(10), "step").filter("id > 6"), "result"
    )
    assert sorted(row.id for row in result_df.collect()) == [7, 8, 9]
    assert len(set(checkpoint_dir.names()) - names_before) == 1


def test_iterative_graph_contraction_retains_only_result_table(spark, monkeypatch):
    monkeypatch.setattr(graphs, "EDGES_PER_RUN", 40)
    checkpoint_dir = Location(spark, spark.conf.get("spark.checkpoint.dir"))
    names_before = set(checkpoint_dir.names())
    components_df = graphs.connected_components(
        spark.range(100).selectExpr("id AS a", "id + 2 AS b")
    )
    assert dict(components_df.collect()) == {node: node % 2 for node in range(102)}
    assert len(set(checkpoint_dir.names()) - names_before) == 1
