"""Paths on any Hadoop-compatible file system: HDFS, an object store or local disk.

Used only for listings and small metadata files. Table data is read and written by Spark tasks.
"""

from __future__ import annotations

import json
import re
import uuid
from contextlib import closing
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

_created_in_this_run: set[str] = set()


class StoragePath:
    """A file or folder path with a minimal ``pathlib``-style API."""

    def __init__(self, spark: SparkSession, uri: object):
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __str__(self) -> str:
        return self.uri

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.uri}/{name}")

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, so that Spark readers treat it literally."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.uri)

    @cached_property
    def hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @property
    def qualified(self) -> str:
        """The fully qualified path, including its scheme."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    @property
    def scan_path(self) -> str:
        """The fully qualified path as a percent-encoded URI."""
        return StoragePath(self.spark, self.qualified).hadoop_path.toUri().toString()

    @cached_property
    def file_system(self):
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def make_folder(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def names(self) -> list[str]:
        """List sorted entry names, except those Spark hides. Empty if the folder is missing."""
        if not self.exists():
            return []
        statuses = self.file_system.listStatus(self.hadoop_path)
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last(self, glob_pattern: str) -> StoragePath | None:
        """Return the lexicographically last entry matching ``glob_pattern``, or ``None``."""
        glob_path = StoragePath(self.spark, f"{self.pattern}/{glob_pattern}")
        statuses = self.file_system.globStatus(glob_path.hadoop_path)
        return self / statuses[-1].getPath().getName() if statuses else None

    def claim(self) -> StoragePath:
        """Register this path as created by this run, which may then delete it and its contents."""
        _created_in_this_run.add(self.uri)
        return self

    def remove_if_own(self) -> bool:
        """Delete this path only if this run claimed it or its parent. Return whether it did."""
        is_owned = not _created_in_this_run.isdisjoint(
            [self.uri, self.uri.rpartition("/")[0]]
        )
        if is_owned:
            self.file_system.delete(self.hadoop_path, True)
            _created_in_this_run.discard(self.uri)
        return is_owned

    def rename(self, target: StoragePath) -> None:
        """Move this path to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.uri)
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"could not move {self} to {target}")

    def read_json(self) -> Any:
        with closing(self.file_system.open(self.hadoop_path)) as stream:
            return json.loads(stream.readAllBytes())

    def write_json(self, content: Any) -> None:
        """Atomically write ``content`` as JSON. Fail if the file already exists."""
        temp_path = (
            StoragePath(self.spark, self.uri.rpartition("/")[0])
            / f".{uuid.uuid4().hex}"
        )
        with closing(self.file_system.create(temp_path.hadoop_path, False)) as stream:
            stream.write(json.dumps(content, indent=1).encode())
        temp_path.rename(self)
