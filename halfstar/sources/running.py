"""A keyed Parquet table that supports exactly-once batch upserts."""

from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.lookup import Dimension, join_dimensions
from halfstar.sources.tables import table_path
from halfstar.sources.versions import Version, VersionedFolder

TABLE, FOLDED = "rows", "folded"
# Minimum number of parts that makes a compaction worthwhile.
COMPACTION_MIN_PARTS = 4
# Minimum size ratio of the base (oldest) part to all later parts for reads to skip merging its
# unchanged rows.
BASE_COMPACTION_RATIO = 4


class TablePart(NamedTuple):
    """A reference to one Parquet table in a version, with its size in bytes."""

    version: str
    table: str
    size: int


class UpsertTable:
    """Merge-on-read upserts on plain Parquet, with write cost driven by batch size, not table size.

    Each batch is committed as a new part, together with the caller's input progress metadata.
    ``merge`` reduces rows from any parts to one row per ``keys``, and must be commutative and
    associative. A part is compacted only once the later parts together reach its size, so both
    write amplification and the number of parts are logarithmic. With ``stays_small``, the table is
    instead rewritten as a single part on every upsert.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
        stays_small: bool = False,
    ):
        self.spark = spark
        self.folder = folder
        self._versions = VersionedFolder(spark, folder)
        self._schema = schema
        self._keys = keys
        self._merge = merge
        self._stays_small = stays_small

    def progress(self) -> Any:
        """Return the progress metadata of the latest batch, or None before the first commit."""
        return self._versions.note("progress")

    def parts(self) -> list[TablePart]:
        """Return the table's active parts, oldest first. All other parts are safe to expire."""
        return [TablePart(*part) for part in self._versions.note("parts") or []]

    def upsert(
        self,
        changes: DataFrame,
        progress: Any,
        metadata: dict | None = None,
        **extra_tables: DataFrame,
    ) -> Version:
        """Commit a batch (one row per key) with ``progress``, ``metadata`` and ``extra_tables``."""
        parts, tables = self.parts(), {TABLE: changes}
        if self._stays_small and parts:
            parts, tables = [], {
                TABLE: self._merge(self._read_parts(parts).unionByName(changes))
            }
        elif to_compact := _select_parts_to_compact(parts):
            parts, tables = (
                parts[: -len(to_compact)],
                {FOLDED: self._merge(self._read_parts(to_compact))} | tables,
            )
        with self._versions.draft(progress=progress, **metadata or {}) as version:
            version.write(tables | extra_tables)
            new_parts = (
                TablePart(version.name, table, version.size_of(table))
                for table in tables
            )
            version.notes["parts"] = [*parts, *new_parts]
        return version

    def read(self) -> DataFrame:
        """Return the current rows, merged to one per key."""
        if len(parts := self.parts()) <= 1:
            return self._read_parts(parts)
        unchanged, to_merge = self.read_apart()
        return unchanged.unionByName(self._merge(to_merge))

    def read_apart(self) -> tuple[DataFrame, DataFrame]:
        """Split the table into unchanged base rows and rows that still need merging.

        Unchanged rows are those in the oldest part whose keys appear in no later part, so they need
        no shuffle. The split applies only if the oldest part is large enough and the later keys can
        be broadcast; otherwise the first DataFrame is empty.
        """
        parts = self.parts()
        if len(parts) > 1 and parts[0].size >= BASE_COMPACTION_RATIO * sum(
            part.size for part in parts[1:]
        ):
            base = self._read_parts(parts[:1])
            deltas = self._read_parts(parts[1:])
            delta_keys = Dimension.measure(deltas.select(*self._keys), *self._keys)
            if delta_keys.is_small:
                to_merge = join_dimensions(
                    base, delta_keys, how="left_semi"
                ).unionByName(deltas)
                return join_dimensions(base, delta_keys, how="left_anti"), to_merge
        return self._read_parts([]).limit(0), self._read_parts(parts)

    def read_unmerged(self) -> DataFrame:
        """Return the rows of all parts without merging, for callers that aggregate them anyway."""
        return self._read_parts(self.parts())

    def _read_parts(self, parts: Sequence[TablePart]) -> DataFrame:
        paths = [
            table_path(f"{self.folder}/{part.version}", part.table) for part in parts
        ]
        return self.spark.read.schema(self._schema).parquet(*paths)


def _select_parts_to_compact(parts: list[TablePart]) -> list[TablePart]:
    """Return the oldest part no larger than all later parts combined, plus those later parts."""
    for start in range(len(parts) - COMPACTION_MIN_PARTS + 1):
        if parts[start].size <= sum(part.size for part in parts[start + 1 :]):
            return parts[start:]
    return []
