"""Directory utilities for the cluster's shared file system."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from paystar.schema import to_ddl
from paystar.sources.buckets import BucketSpec


class Folder:
    """Access to small text files in a directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def holds(self, name: str) -> bool:
        """Return whether an entry with the given name exists in the directory."""
        return self._files.exists(self._new_path(self._path, name))

    def files(self, name: str) -> Iterator[tuple[str, int, int]]:
        """Recursively yield the path, size and modification time of files at or under ``name``."""
        pending_paths = [self._new_path(self._path, name)] if self.holds(name) else []
        while pending_paths:
            for status in self._files.listStatus(pending_paths.pop()):
                if status.isDirectory():
                    pending_paths.append(status.getPath())
                else:
                    yield status.getPath().toString(), status.getLen(), status.getModificationTime()

    def read_text(self, name: str) -> str:
        """Return the contents of a UTF-8 file."""
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing to a temporary file and renaming it.

        Raises:
            FileExistsError: An entry with this name already exists.
        """
        temp_path = self._new_path(self._path, f".pending-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(
            temp_path, self._new_path(self._path, name)
        ):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self._path.toString()}/{name}")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which outlives any executor.

    A local session without one uses the folder in ``PAYSTAR_LOCAL_DIR``, or else one inside its
    SQL warehouse. The session's settings are never changed.

    Raises:
        RuntimeError: The session runs on a cluster and names no folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    default_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/paystar"
    return os.environ.get("PAYSTAR_LOCAL_DIR", default_dir)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, bucket_spec: BucketSpec | None = None) -> DataFrame:
    """Write ``df`` to the shared directory and read it back, truncating its lineage.

    Unlike a checkpoint, a written table supports column pruning and has size statistics that Spark
    uses to choose join strategies. The files are deleted when the application exits.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "intermediate")
    if bucket_spec:
        bucket_spec.write(
            spark, bucket_spec.deal(df).write.option("compression", "zstd"), path
        )
    else:
        df.write.parquet(path)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(
        hadoop_path
    )
    if bucket_spec:
        return bucket_spec.read(spark, to_ddl(dict(df.dtypes)), path)
    return spark.read.schema(df.schema).parquet(path)
