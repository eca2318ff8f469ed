"""A table kept by merging batches of rows, stored as Parquet folders.

A merge writes only its own batch, as ``v=<n>`` under the table's root, so it costs
as much as the batch, however large the table is. Readers merge what came since the
last compaction with ``full=<n>``, all rows up to version n. Only folders whose write
committed (with a _SUCCESS marker) count, and only the markers of folders since the
last compaction are looked up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boardlens.fs import child_dirs, is_complete_output


class MergedTable:
    """Subclasses say in :meth:`merge` how rows combine; it must not depend on their order or repetition."""

    def __init__(self, spark: SparkSession, root: str, compact_after: int = 50):
        self.spark = spark
        self.root = root.rstrip("/")
        self.compact_after = compact_after

    def merge(self, rows: DataFrame) -> DataFrame:
        """Combine the rows of several versions."""
        raise NotImplementedError

    def path(self, version: int, kind: str = "v") -> str:
        """The folder of one merge, or with kind "full" of a compaction."""
        return f"{self.root}/{kind}={version:010d}"

    def _complete(self, version: int, kind: str = "v") -> bool:
        return is_complete_output(self.spark, self.path(version, kind))

    def _numbers(self, kind: str) -> list[int]:
        """All versions with a folder, also of writes that failed, oldest first."""
        return sorted(int(n.partition("=")[2]) for n in child_dirs(self.spark, self.root) if n.startswith(f"{kind}="))

    def versions(self) -> list[int]:
        """Committed merges, oldest first."""
        return [v for v in self._numbers("v") if self._complete(v)]

    def _since_compaction(self, before: int | None = None) -> tuple[list[int], list[int]]:
        """The last compaction and the later merges, of the versions below ``before``."""
        known = lambda kind: [v for v in self._numbers(kind) if before is None or v < before]
        full = next(([v] for v in reversed(known("full")) if self._complete(v, "full")), [])
        return full, [v for v in known("v") if (not full or v > full[0]) and self._complete(v)]

    def current(self, before: int | None = None) -> DataFrame | None:
        """The merged rows (of the versions below ``before``), None if nothing was merged yet."""
        full, later = self._since_compaction(before)
        if not full and not later:
            return None
        rows = self.spark.read.parquet(*[self.path(v, "full") for v in full], *[self.path(v) for v in later])
        return self.merge(rows) if len(full + later) > 1 else rows

    def upsert(self, updates: DataFrame, version: int | None = None) -> int:
        """Merge rows; creates the table when absent. Returns the new version.

        A new version number follows every existing folder, so one left by a failed
        write is never reused. A caller that numbers its batches itself gives
        ``version``, and may repeat its latest.
        """
        full, later = self._since_compaction(version)
        if len(later) >= self.compact_after:
            self.compact(version)
        mode = "errorifexists" if version is None else "overwrite"
        version = version or max(self._numbers("v"), default=0) + 1
        self.merge(updates).write.mode(mode).parquet(self.path(version))
        return version

    def compact(self, before: int | None = None) -> None:
        """Write all rows (of the versions below ``before``) as one table, which later reads start from."""
        _, later = self._since_compaction(before)
        # Where a compaction died midway its folder stays, and the next merge's number is free again.
        if later and later[-1] not in self._numbers("full"):
            self.current(before).write.parquet(self.path(later[-1], "full"))
