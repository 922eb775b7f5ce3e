"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    lit,
    timestamp_micros,
    unix_micros,
    xxhash64,
)


class Folder:
    """A directory on a file system accessible to Spark. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._fs.exists(self._entry(name))

    def names_in(self, name: str) -> list[str]:
        """Return a subdirectory's sorted non-hidden entries, or an empty list if it is missing."""
        if not self.exists(name):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._entry(name))
        )
        return sorted(entry for entry in names if not entry.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raise `FileExistsError` if it already exists."""
        temp_path = self._entry(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._entry(name)):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory. Raise `FileExistsError` if the destination exists."""
        self._fs.mkdirs(self._entry(new_name).getParent())
        if self.exists(new_name) or not self._fs.rename(
            self._entry(name), self._entry(new_name)
        ):
            raise FileExistsError(
                f"{self.path}/{new_name} was created by another writer"
            )

    def _entry(self, name: str) -> JavaObject:
        return self._new_path(f"{self.path}/{name}")


class OwnedFolder(Folder):
    """A uniquely named subdirectory. Only this run writes to it, which makes it safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._fs.delete(self._new_path(self.path), True)

    def remove_at_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        self._fs.mkdirs(self._new_path(self.path))
        self._fs.deleteOnExit(self._new_path(self.path))


def fingerprint(spark: SparkSession, *paths: str, until: int | None = None) -> str:
    """Return a fingerprint that changes when a file under `paths` is added, deleted or modified.

    To exclude files written since an earlier fingerprint, set `until` to that fingerprint's
    `last_modified_micros`.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    mtime = unix_micros("modificationTime")
    if until is not None:
        files = files.filter(mtime <= until)
    n_files, digest, max_mtime = files.agg(
        count("*"), bit_xor(xxhash64("path", "length", mtime)), F.max(mtime)
    ).first()
    return f"{n_files}:{digest}:{max_mtime or 0}"


def last_modified_micros(tag: str) -> int:
    """Extract the latest file modification time from a `fingerprint`, in epoch microseconds."""
    return int(tag.rpartition(":")[2])


def modified_after(cutoff_micros: int) -> Column:
    """Build a filter for rows in files modified after the cutoff. Spark prunes all other files."""
    return col("_metadata.file_modification_time") > timestamp_micros(
        lit(cutoff_micros)
    )
