"""Intermediate tables in the folder that every executor and the driver share."""

from __future__ import annotations

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame

from carelens.session import scratch_path


def keep(df: DataFrame, name: str) -> DataFrame:
    """Writes a table once to the shared checkpoint folder and reads it back.

    What follows starts from the files, so a lost executor costs no earlier
    work and every reader sees the same rows.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(path: str) -> tuple[FileSystem, str]:
    """The store that holds a path or URI, and the path within it; works inside tasks."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return (LocalFileSystem(), path) if path.startswith("/") else FileSystem.from_uri(path)
