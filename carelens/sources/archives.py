"""Gzip-compressed tar archives of call records, read as one row per member.

Archives are not splittable, so each archive file is one task: Spark lists
and distributes the files, and each task unpacks its archive in memory with
the standard ``tarfile`` module, yielding Arrow batches as members are read.
"""

from __future__ import annotations

import io
import tarfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MEMBER_SCHEMA = "archive string, member_idx int, record string"
BATCH_ROWS = 4096


def _members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for archive, content in zip(pdf["archive"], pdf["content"]):
            rows = {"archive": [], "member_idx": [], "record": []}
            with tarfile.open(fileobj=io.BytesIO(content), mode="r:gz") as tar:
                idx = 0
                for member in tar:
                    if not member.isfile():
                        continue
                    data = tar.extractfile(member).read()
                    rows["archive"].append(archive)
                    rows["member_idx"].append(idx)
                    rows["record"].append(data.decode("utf-8", errors="replace"))
                    idx += 1
                    if len(rows["record"]) >= BATCH_ROWS:
                        yield pd.DataFrame(rows)
                        rows = {"archive": [], "member_idx": [], "record": []}
            if rows["record"]:
                yield pd.DataFrame(rows)


def read_archives(spark: SparkSession, root: str, last_n: int | None = None,
                  pattern: str = "*.tar.gz") -> DataFrame:
    """One row per member of every archive under ``root``, in archive order.

    ``archive`` is the file's path relative to ``root`` (starting with '/'),
    ``member_idx`` the 0-based member position. With ``last_n`` only the last
    N archives in path text order are read: paths are chosen from the file
    listing before any archive content is loaded.
    """
    root = root.rstrip("/")
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
               .option("recursiveFileLookup", "true").load(root))
    # Listed paths are URIs such as file:/<root>/...; keep the part below root.
    rel = F.regexp_replace(F.col("path"), r"^.*?\Q" + root + r"\E", "")
    files = listing.select(rel.alias("archive"), "content")
    if last_n is not None:
        # One row per archive file, at most last_n rows: a proven bound.
        names = listing.select(rel.alias("archive")).orderBy(F.col("archive").desc()).limit(int(last_n))
        files = files.join(F.broadcast(names), "archive", "left_semi")
    return files.mapInPandas(_members, MEMBER_SCHEMA)
