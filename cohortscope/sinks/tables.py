"""Writers: catalog tables, file exports, day-partitioned and versioned tables.

Write semantics follow what the jobs need:

* ``append_table`` inserts by column position into a table that must exist,
  so a rerun appends again (reports are an append-only history).
* ``replace_table`` creates or replaces a catalog table.
* ``export`` writes a new folder and fails if it exists (no silent overwrite).
* ``write_partitions`` replaces only the partitions present in the data or named
  by the caller (dynamic partition overwrite), so reloading a day is idempotent and a job
  stopped midway can simply be rerun.
* ``VersionedTable`` keeps a key-merged table as immutable versions; a merge
  writes version n+1 from version n plus the incoming rows and never rewrites
  the version it reads, so a stopped merge leaves the table at version n.
"""

from __future__ import annotations

import contextlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@contextlib.contextmanager
def cached(df: DataFrame):
    """Persist ``df`` for several consumers and always release it afterwards.

    Materialise whatever must outlive the block inside it: a lazy frame that
    runs after the block recomputes from source.
    """
    kept = df.persist()
    try:
        yield kept
    finally:
        kept.unpersist()


def append_table(df: DataFrame, table: str) -> None:
    """Append rows to an existing table, matching columns by position."""
    df.write.insertInto(table, overwrite=False)


def create_table_like(spark: SparkSession, table: str, schema: T.StructType, location: str) -> None:
    """Create an empty Parquet table with ``schema`` at ``location`` if it does not exist."""
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet LOCATION '{location}'")


def replace_table(df: DataFrame, table: str, location: str | None = None) -> None:
    """Create or replace a catalog table holding ``df``."""
    w = df.write.mode("overwrite").format("parquet")
    if location:
        w = w.option("path", location)
    w.saveAsTable(table)


def export(df: DataFrame, fmt: str, path: str) -> None:
    """Write ``df`` as ``json``, ``parquet`` or ``text`` to a new folder; fail if it exists."""
    df.write.mode("errorifexists").format(fmt).save(path)


def _files(spark: SparkSession, folder: str) -> set[str]:
    """Names of the files in a folder; empty if there is none."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return {status.getPath().getName() for status in fs.listStatus(path)} if fs.exists(path) else set()


def write_partitions(df: DataFrame, path: str, partition_by: list[str], replaced: Iterable[str] = ()) -> None:
    """Replace only the partitions that ``df`` holds rows for, and those listed; keep all others.

    ``replaced`` lists values of the single partition column that this write covers: a
    partition among them that gets no rows is emptied, so a rerun leaves no stale ones.

    Rows are rebalanced on the partition columns first: adaptive execution
    splits a large partition (one busy day) over several tasks and merges
    small ones, so each partition gets a few files of the advisory size
    instead of one file per task.
    """
    spark = df.sparkSession
    name = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
    folders = [f"{path.rstrip('/')}/{name(partition_by[0], value)}" for value in replaced]
    before = {folder: files for folder in folders if (files := _files(spark, folder))}
    (df.hint("rebalance", *partition_by).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .parquet(path))
    # Every write makes new file names: a partition with the old ones got no rows.
    nothing = spark.createDataFrame([], df.drop(*partition_by).schema)
    for folder, files in before.items():
        if _files(spark, folder) == files:
            nothing.write.mode("overwrite").parquet(folder)


class VersionedTable:
    """A table stored as immutable versions ``<root>/v=<n>``.

    ``current()`` reads the highest committed version.  A version folder only
    becomes visible when its write job commits, so readers never see a half
    written version, and a merge that is stopped and rerun writes the same
    version again from the same inputs.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _versions(self) -> list[int]:
        """Committed versions, from a listing of ``<root>`` (no data files are read).

        A version counts once its job has committed, which the output
        committer marks with a ``_SUCCESS`` file.
        """
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = root.getFileSystem(conf)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("v=") and name[2:].isdigit() \
                    and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name[2:]))
        return sorted(found)

    def version(self) -> int | None:
        versions = self._versions()
        return versions[-1] if versions else None

    def current(self) -> DataFrame:
        v = self.version()
        if v is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/v={v}")

    def commit(self, df: DataFrame, version: int) -> None:
        df.select(*[f.name for f in self.schema.fields]) \
          .write.mode("overwrite").parquet(f"{self.root}/v={version}")

    def merge(self, incoming: DataFrame, merge_fn) -> int:
        """Write version n+1 = ``merge_fn(current, incoming)``; returns the new version."""
        v = self.version()
        base = self.current()
        nxt = 0 if v is None else v + 1
        self.commit(merge_fn(base, incoming), nxt)
        return nxt
