"""Intermediate tables and binary files in the cluster's shared folder.

Everything goes below ``spark.checkpoint.dir``, which the driver and all
executors see, so a lost executor loses no intermediate result.
"""

from __future__ import annotations

import pyarrow.fs

from kassenwerk.session import new_folder, stored

__all__ = ["new_folder", "open_folder", "stored"]


def open_folder(address: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """File system and path behind a folder address, for use inside tasks."""
    if "://" not in address and not address.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), address
    if address.startswith("file:") and not address.startswith("file://"):
        address = "file://" + address[len("file:"):]
    return pyarrow.fs.FileSystem.from_uri(address)
