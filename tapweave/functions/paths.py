"""SQL expressions for working with relative, ``/``-separated file paths."""

from __future__ import annotations

from tapweave.functions.binary import literal
from tapweave.settings import SKIPPED_EXTENSIONS


def file_name(path: str) -> str:
    return f"substring_index({path}, '/', -1)"


def folder(path: str) -> str:
    """Return the parent directory, or an empty string if the path has no ``/``."""
    return f"left({path}, length({path}) - length({file_name(path)}) - 1)"


def join_path(root: str, path: str) -> str:
    """Join the literal directory ``root`` and the ``path`` expression with a ``/``."""
    return f"concat({literal(root.rstrip('/') + '/')}, {path})" if root else path


def extension(path: str) -> str:
    """Return the file extension without the dot, or null if there is none."""
    return (
        f"if(contains({file_name(path)}, '.'), substring_index({path}, '.', -1), NULL)"
    )


def is_capture(path: str) -> str:
    """Check whether a file may be a capture. Only ``SKIPPED_EXTENSIONS`` are excluded (case-sensitive)."""
    has_skipped_extension = " OR ".join(
        f"endswith({path}, '.{ext}')" for ext in SKIPPED_EXTENSIONS
    )
    return f"NOT ({has_skipped_extension})"
