"""Tests that the documentation stays in sync with the code."""

from __future__ import annotations

import re
from pathlib import Path

from tapweave.plans.catalog import all_queries

ROOT = Path(__file__).parents[1]


def test_docs_list_every_query():
    documented_queries = re.findall(
        r"(?m)^\| `(\w+)` \|", (ROOT / "docs/queries.md").read_text("utf-8")
    )
    assert sorted(documented_queries) == sorted(all_queries())


def test_readme_example_runs(spark, folder, tmp_path):
    [example] = re.findall(
        r"(?s)```python\n(.*?)```", (ROOT / "README.md").read_text("utf-8")
    )
    paths = {
        "captures": folder,
        "packets": f"{tmp_path}/packets",
        "connections": f"{tmp_path}/connections",
    }
    for name, path in paths.items():
        example = example.replace(f'"{name}"', repr(path))
    exec(example, {"spark": spark})
    assert spark.read.parquet(paths["connections"]).select("p_00050").count() == 3
