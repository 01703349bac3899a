"""Files and intermediate tables in the session's shared folder.

Every call takes a new folder, so a rerun never meets files of an earlier run.
Tasks name their files with a fresh id and report the names in their rows;
only the rows of successful attempts are stored, so files that a lost or
repeated attempt leaves behind are never read.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from featurekit.session import storage_root


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder below the shared storage that no other run uses."""
    return f"{storage_root(spark)}/{name}-{uuid.uuid4().hex}"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write a table to shared storage once and return it as read back.

    Cuts the lineage: later stages read the files, whichever executors are lost.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_file(folder: str, stem: str, suffix: str, data: bytes) -> str:
    """Store bytes under a name of their own in a folder of any file system; return the path."""
    files, root = fs.FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    name = f"{stem}-{uuid.uuid4().hex}{suffix}"
    with files.open_output_stream(f"{root}/{name}", compression=None) as out:
        out.write(data)
    return f"{folder}/{name}"


def read_file(path: str) -> bytes:
    files, name = fs.FileSystem.from_uri(path)
    with files.open_input_stream(name, compression=None) as source:
        return source.read()
