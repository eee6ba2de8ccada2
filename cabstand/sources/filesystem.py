"""Utilities for small metadata files on any Hadoop-compatible file system."""

import json
import uuid
from dataclasses import dataclass
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SharedPath:
    """A path on HDFS, an object store or local disk, resolved with Spark's Hadoop configuration."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def parent(self) -> "SharedPath":
        """Return the parent directory."""
        file_system, path = self._resolve()
        return SharedPath(
            self.spark, file_system.makeQualified(path).getParent().toString()
        )

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        """Return whether this path is a regular file."""
        file_system, path = self._resolve()
        return file_system.isFile(path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it is missing."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def first_data_file(self) -> str | None:
        """Return the name of the first data file in this directory or its partitions, if any."""
        file_system, path = self._resolve()
        for status in file_system.listStatus(path) if file_system.exists(path) else ():
            name = status.getPath().getName()
            if status.isFile():
                if not name.startswith(("_", ".")):
                    return name
            elif "=" in name and (data_file := (self / name).first_data_file()):
                return data_file
        return None

    def read_json(self) -> Any:
        """Read and parse a file written by :meth:`create_json`."""
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, content: Any) -> bool:
        """Write a new JSON file, or return False without overwriting if it already exists.

        The content is written to a hidden temporary file and then renamed, so an interrupted job
        never leaves a partial file at this path.
        """
        file_system, path = self._resolve()
        if file_system.exists(path):
            return False
        _, tmp_path = SharedPath(
            self.spark, f"{path.getParent()}/.{uuid.uuid4().hex}"
        )._resolve()
        stream = file_system.create(tmp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if file_system.rename(tmp_path, path):
            return True
        if file_system.exists(path):
            return False
        raise OSError(f"could not create {self.uri}")

    def move_to(self, target: "SharedPath") -> None:
        """Move this file or directory within its file system. ``target`` must not exist."""
        file_system, path = self._resolve()
        if target.exists() or not file_system.rename(path, target._resolve()[1]):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class ManagedFolder(SharedPath):
    """A uniquely named directory created by this run, and so the only kind it may delete."""

    def __init__(self, parent: SharedPath, prefix: str) -> None:
        super().__init__(parent.spark, (parent / f"{prefix}-{uuid.uuid4().hex}").uri)
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def hand_over(self, subfolder: str, target: SharedPath) -> None:
        """Move the contents of ``subfolder`` into ``target`` on the same file system."""
        for name in (self / subfolder).names():
            (self / subfolder / name).move_to(target / name)

    def remove(self) -> None:
        """Delete the directory recursively."""
        file_system, path = self._resolve()
        file_system.delete(path, True)

    def remove_on_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        file_system, path = self._resolve()
        file_system.deleteOnExit(path)
