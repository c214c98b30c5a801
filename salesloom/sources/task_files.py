"""File access from Spark tasks, for storage supported by ``pyarrow.fs``: local mounts, HDFS, S3, GCS and Azure."""

from __future__ import annotations

import os
import sys
from urllib.parse import quote, urlsplit

from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow file system and path. A URI without a scheme is treated as a local path."""
    if not urlsplit(uri).scheme:
        uri = f"file:{os.path.abspath(uri)}"
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))


def can_resolve_filesystem(uri: str) -> bool:
    try:
        resolve_filesystem(uri)
    except (OSError, ValueError, NotImplementedError):
        return False
    return True
