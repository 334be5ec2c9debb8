"""Versioned output folders with atomic multi-table commits.

Each run writes its Parquet tables to a new ``v<number>`` folder and writes a manifest last. Readers
use the highest version that has a manifest, so they never see the output of an incomplete run.
Nothing is overwritten or deleted; the folder's owner is responsible for expiring old versions.
Concurrent writers to the same folder are not supported.
"""

import json
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from halfstar.session import run_concurrently
from halfstar.sources.files import FileSystem
from halfstar.sources.tables import table_path

MANIFEST = "_manifest.json"
_VERSION_NAME_PATTERN = re.compile(r"v\d{8}")


@dataclass
class Version:
    """The tables written by one run, with JSON-serializable metadata in ``notes``.

    ``published`` lists the version numbers committed so far as inclusive ``[first, last]`` ranges.
    """

    spark: SparkSession
    root: str
    name: str
    schemas: dict[str, str] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    published: list[list[int]] = field(default_factory=list)

    @property
    def path(self) -> str:
        """The folder that contains this version's tables."""
        return f"{self.root}/{self.name}"

    def read(self, table: str) -> DataFrame:
        """Read a table from this version."""
        return self.spark.read.schema(self.schemas[table]).parquet(
            table_path(self.path, table)
        )

    def read_appended(self, table: str) -> DataFrame:
        """Read an append-only table across this version and all earlier published versions."""
        numbers = (
            number
            for first, last in self.published
            for number in range(first, last + 1)
        )
        paths = [
            table_path(f"{self.root}/{_format_version_name(number)}", table)
            for number in numbers
        ]
        return self.spark.read.schema(self.schemas[table]).parquet(*paths)

    def size_of(self, table: str) -> int:
        """Return the size of a table in bytes."""
        return FileSystem(self.spark, self.root).contents(table_path(self.path, table))[
            1
        ]

    def write(self, tables: Mapping[str, DataFrame]) -> None:
        """Write tables concurrently to this version, which must not be published yet."""
        run_concurrently(
            self.spark, [partial(self._write, *item) for item in tables.items()]
        )

    def _write(self, name: str, df: DataFrame) -> None:
        df.write.parquet(table_path(self.path, name))
        self.schemas[name] = ", ".join(
            f"`{column}` {dtype}" for column, dtype in df.dtypes
        )


class VersionedFolder:
    """A folder of numbered versions, where the latest published version is the current one."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = FileSystem(spark, root)
        self._last = 0

    def current(self) -> Version | None:
        """Return the latest published version, or None if there is none."""
        for name in map(_format_version_name, range(self._last_number(), 0, -1)):
            manifest_path = f"{self.root}/{name}/{MANIFEST}"
            if self._files.exists(manifest_path):
                manifest = json.loads(self._files.read_text(manifest_path))
                return Version(self.spark, self.root, name, **manifest)
        return None

    def note(self, key: str) -> Any:
        """Return a metadata value of the current version, or None if there is no key or version."""
        current = self.current()
        return current.notes.get(key) if current else None

    def require_current(self) -> Version:
        """Return the latest published version, raising FileNotFoundError if there is none."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"Nothing has been published in {self.root}")
        return version

    @contextmanager
    def draft(self, **metadata: Any) -> Iterator[Version]:
        """Stage a new version and publish it only if the ``with`` block exits without an error."""
        number = self._last_number() + 1
        current = self.current()
        ranges = current.published if current else []
        first = ranges.pop()[0] if ranges and ranges[-1][1] == number - 1 else number
        version = Version(
            self.spark,
            self.root,
            _format_version_name(number),
            {},
            metadata,
            [*ranges, [first, number]],
        )
        yield version
        manifest = {
            name: getattr(version, name) for name in ("schemas", "notes", "published")
        }
        self._files.create_text(
            f"{version.path}/{MANIFEST}", json.dumps(manifest, indent=2)
        )

    def publish(self, tables: Mapping[str, DataFrame], **metadata: Any) -> Version:
        """Write the tables and publish them as the new current version."""
        with self.draft(**metadata) as version:
            version.write(tables)
        return version

    def _last_number(self) -> int:
        """Return the highest version number, whether published or not.

        Probes forward from the cached number to avoid a listing, unless that version has expired.
        """
        if not self._last or not self._files.exists(
            f"{self.root}/{_format_version_name(self._last)}"
        ):
            names = filter(
                _VERSION_NAME_PATTERN.fullmatch, self._files.children(self.root)
            )
            self._last = int(max(names, default="v0").removeprefix("v"))
        while self._files.exists(f"{self.root}/{_format_version_name(self._last + 1)}"):
            self._last += 1
        return self._last


def read_published(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table from the current version of a job's output folder."""
    return VersionedFolder(spark, folder).require_current().read(table)


def _format_version_name(number: int) -> str:
    return f"v{number:08d}"
