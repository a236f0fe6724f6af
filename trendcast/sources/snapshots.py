"""Tables kept as numbered, complete Parquet snapshots.

``<path>/v=<n>`` holds snapshot ``n``.  A snapshot counts once the ``_COMMITTED``
marker stands in it, which is written last, so a writer that dies half-way
leaves the previous snapshot as the table.  Writers number snapshots
themselves (a streaming batch uses its batch id), which makes a replayed batch
overwrite its own snapshot instead of adding a second one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


MARKER = "_COMMITTED"


class Snapshots:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _jvm(self):
        return self.spark.sparkContext._jvm

    def versions(self) -> list[int]:
        """Committed snapshot numbers, oldest first."""
        jvm = self._jvm()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("v="):
                if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), MARKER)):
                    found.append(int(name[2:]))
        return sorted(found)

    def location(self, version: int) -> str:
        return f"{self.path}/v={version:012d}"

    def read(self, version: int | None = None) -> DataFrame | None:
        """Snapshot ``version``, or the newest one; None when nothing is committed."""
        if version is None:
            versions = self.versions()
            if not versions:
                return None
            version = versions[-1]
        return self.spark.read.schema(self.schema).parquet(self.location(version))

    def read_before(self, version: int) -> DataFrame | None:
        """The newest committed snapshot numbered below ``version``."""
        older = [v for v in self.versions() if v < version]
        return self.read(older[-1]) if older else None

    def next_version(self) -> int:
        versions = self.versions()
        return versions[-1] + 1 if versions else 0

    def write(self, df: DataFrame, version: int) -> DataFrame:
        """Write ``df`` as snapshot ``version`` (replacing an uncommitted or replayed one)."""
        df.write.mode("overwrite").parquet(self.location(version))
        marker = self._jvm().org.apache.hadoop.fs.Path(self.location(version), MARKER)
        marker.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).create(marker).close()
        return self.read(version)
