"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import json
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, concat_ws, count, xxhash64


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return jvm_path.getFileSystem(hadoop_conf), jvm_path


class Folder:
    """A directory on HDFS, an object store or a local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._files, self._root = hadoop_path(spark, path)

    def names(self, pattern: str) -> list[str]:
        """List the names of direct children that match a glob pattern."""
        statuses = self._files.globStatus(self._root.suffix(f"/{pattern}")) or []
        return [status.getPath().getName() for status in statuses]

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._files.exists(self._root.suffix(f"/{name}"))

    def read_text(self, name: str) -> str | None:
        """Read a small text file, or return None if it does not exist."""
        if not self.has(name):
            return None
        with closing(self._files.open(self._root.suffix(f"/{name}"))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, content: str) -> None:
        """Create or overwrite a small text file. Concurrent readers may see an empty file."""
        with closing(self._files.create(self._root.suffix(f"/{name}"))) as stream:
            stream.write(content.encode())

    def read_json(self, name: str) -> dict | None:
        """Read a small JSON file, or return None if it does not exist."""
        return json.loads(self.read_text(name) or "null")

    def write_json(self, name: str, content: dict) -> None:
        """Create a small JSON file atomically by renaming a temporary file."""
        temp_name = f"{name}.{uuid4().hex}"
        self.write_text(temp_name, json.dumps(content, sort_keys=True))
        if not self._files.rename(
            self._root.suffix(f"/{temp_name}"), self._root.suffix(f"/{name}")
        ):
            raise OSError(f"could not create {name} in {self._root}")


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of files under ``path`` without reading them.

    Jobs store this with their output to distinguish a restart from a run on changed input.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files_df.agg(concat_ws("-", count("*"), F.hex(digest))).first()[0]
