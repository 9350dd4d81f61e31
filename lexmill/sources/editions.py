"""Versioned output directories that are updated without deleting or overwriting data.

Each write goes to a new subdirectory (``edition-000001``, ...) and commits by adding a manifest.
Readers use the latest version with a manifest, so interrupted writes are invisible and the previous
output stays readable. This avoids directory renames, which are not atomic on object stores.
Concurrent writers are not supported. ``_CURRENT`` points external tools to the current version.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, lit, xxhash64
from pyspark.sql.types import StructType

from lexmill.sources.folders import Folder, fingerprint
from lexmill.sources.scratch import write_measured

MANIFEST_FILE = "_manifest.json"
CURRENT_POINTER_FILE = "_CURRENT"
_VERSION_DIR_PATTERN = re.compile(r"edition-(\d{6,})")


@dataclass(frozen=True)
class Version:
    """One version of an output directory. ``facts`` holds its metadata: provenance and metrics."""

    number: int
    path: str
    facts: dict


VersionWriter = Callable[[Version], dict | None]


class VersionStore:
    """Reads and publishes the versions of one output directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._folder = Folder(spark, self.path)

    def __iter__(self) -> Iterator[Version]:
        """Iterate over committed versions, newest first."""
        return self.up_to(self.last_number())

    def up_to(self, max_version: int) -> Iterator[Version]:
        """Lazily yield committed versions up to and including ``max_version``, newest first."""
        for version_no in range(max_version, 0, -1):
            metadata = self._folder.read_json(
                f"{_version_dir_name(version_no)}/{MANIFEST_FILE}"
            )
            if metadata is not None:
                yield Version(
                    version_no, f"{self.path}/{_version_dir_name(version_no)}", metadata
                )

    def find(self, **facts) -> Version | None:
        """Return the latest committed version whose metadata matches ``facts``, or None."""
        return next(
            (version for version in self if _matches_metadata(version, facts)), None
        )

    def current(self) -> Version:
        """Return the latest committed version."""
        version = self.find()
        if version is None:
            raise FileNotFoundError(f"no finished output in {self.path}")
        return version

    def current_if(self, **facts) -> Version | None:
        """Return the current version if its metadata matches ``facts``, otherwise None."""
        version = self.find()
        return version if version and _matches_metadata(version, facts) else None

    def publish(self, write_fn: VersionWriter, **facts) -> Version:
        """Write and commit a new version using ``write_fn``, which may return extra metadata."""
        version_no = self.last_number() + 1
        version = Version(
            version_no, f"{self.path}/{_version_dir_name(version_no)}", facts
        )
        version = replace(version, facts={**facts, **(write_fn(version) or {})})
        self._folder.write_json(
            f"{_version_dir_name(version_no)}/{MANIFEST_FILE}", version.facts
        )
        self._folder.write_text(CURRENT_POINTER_FILE, _version_dir_name(version_no))
        return version

    def publish_once(self, write_fn: VersionWriter, **facts) -> Version:
        """Publish a new version unless the current version's metadata already matches ``facts``."""
        return self.current_if(**facts) or self.publish(write_fn, **facts)

    def publish_table(
        self, df: DataFrame, metrics: dict[str, Column] | None = None, **facts
    ) -> Version:
        """Publish ``df`` as Parquet and record the aggregate ``metrics`` in the manifest."""
        return self.publish(
            lambda version: write_measured(df, version.path, **(metrics or {})),
            schema=df.schema.jsonValue(),
            **facts,
        )

    def read_table(self, version: Version | None = None) -> DataFrame:
        """Read a published table, defaulting to the current version."""
        version = version or self.current()
        schema = StructType.fromJson(version.facts["schema"])
        return self.spark.read.schema(schema).parquet(version.path)

    def last_number(self) -> int:
        """Return the highest version number, committed or not, or 0 if there are no versions.

        The pointer file avoids a directory listing, but may be stale or empty after a failed write.
        """
        pointer = self._folder.read_text(CURRENT_POINTER_FILE)
        dir_names = [pointer] if pointer else self._folder.names("edition-*")
        version_no = max(
            (int(m[1]) for m in map(_VERSION_DIR_PATTERN.fullmatch, dir_names) if m),
            default=0,
        )
        while self._folder.has(_version_dir_name(version_no + 1)):
            version_no += 1
        return version_no


def _version_dir_name(version_no: int) -> str:
    return f"edition-{version_no:06d}"


def _matches_metadata(version: Version, facts: dict) -> bool:
    return all(version.facts.get(key) == value for key, value in facts.items())


def resolve_data_path(spark: SparkSession, path: str) -> str:
    """Return the current version's path if ``path`` is versioned, otherwise ``path`` itself."""
    store = VersionStore(spark, path)
    return store.current().path if store.last_number() else path


def fingerprint_inputs(spark: SparkSession, *paths: str | None) -> str:
    """Fingerprint a job's inputs. Each may be a plain path, a versioned directory or None."""
    return "+".join(
        fingerprint(spark, resolve_data_path(spark, path)) for path in paths if path
    )


def fingerprint_content(df: DataFrame) -> str:
    """Hash the contents of ``df``, independent of row order, file names and modification times."""
    row_hashes = (
        xxhash64(lit(seed), *df.columns).cast("decimal(28)") for seed in (1, 2)
    )
    return df.agg(concat_ws(" ", count("*"), *map(F.sum, row_hashes))).first()[0]


def save_table(df: DataFrame, path: str, **facts) -> DataFrame:
    """Publish ``df`` as the current version of the table at ``path`` and read it back."""
    store = VersionStore(df.sparkSession, path)
    return store.read_table(store.publish_table(df, **facts))


def load_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of the table at ``path``."""
    return VersionStore(spark, path).read_table()
