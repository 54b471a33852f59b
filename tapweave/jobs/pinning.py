"""Prevent an incrementally loaded table from mixing rows produced with different settings."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import SparkSession

from tapweave.operators.labels import Classes
from tapweave.settings import Settings
from tapweave.storage import Location, staging_folder

# These settings affect file selection and partitioning, but not row contents.
_MUTABLE_SETTINGS = (
    "formats",
    "strict",
    "retry_rejected",
    "single_file",
    "partitions",
    "split_bytes",
)


def pin_settings(
    spark: SparkSession,
    location: str,
    settings: Settings,
    classes: Classes | None = None,
) -> None:
    """Save the settings and class list fingerprint on a table's first run, and raise if a later run changes them."""
    current_settings = {
        name: value
        for name, value in asdict(settings).items()
        if name not in _MUTABLE_SETTINGS
    }
    settings_json = json.dumps(
        {**current_settings, "classes": classes and classes.fingerprint()}, indent=2
    )
    settings_file = Location(spark, f"{location}/settings.json")
    if not settings_file.exists():
        with staging_folder(settings_file.parent) as staging:
            (staging / "draft").create(settings_json.encode())
            (staging / "draft").move_to(settings_file)
        return
    pinned_settings = json.loads(settings_file.read())
    changed_keys = [
        name
        for name, value in json.loads(settings_json).items()
        if pinned_settings.get(name, value) != value
    ]
    if changed_keys:
        raise ValueError(
            f"{location} was begun with other {', '.join(changed_keys)}; keep those or use a new location"
        )
