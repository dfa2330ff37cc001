"""Tables and files in shared storage.

Files outside Spark's own formats are written and read by tasks. A task writes each file under a new random name and reports the name when
the file is complete. The reported rows are checkpointed, and only files
named there are ever read, so retried or lost tasks leave nothing behind
that counts.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame

from threadscope.session import workspace


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """(file system, path on it) of a local path or a URI such as hdfs:// or s3a://."""
    if "://" not in path:
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def new_file(folder: str, suffix: str) -> str:
    """A name in `folder` that no other task or attempt uses; the folder is made if needed."""
    system, inside = file_system(folder)
    system.create_dir(inside, recursive=True)
    return f"{folder}/{uuid.uuid4().hex}{suffix}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written to the shared folder and read back: a checkpoint that is compressed column by column."""
    path = workspace(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
