"""Stored results: write a new version, then publish it.

Parquet folders cannot be updated in place, and Spark refuses to overwrite a
path it is reading.  A stored table is therefore a folder of versions::

    <root>/<name>/v<epoch-millis>-<random>/part-*.parquet, _SUCCESS, _COMMITTED

A version is first written in full by one Spark job.  Readers do not see it
until it has a ``_COMMITTED`` marker, which is set after the checks on the written
rows have passed.  A failed check or a lost writer leaves the table as it was.
Old versions stay for readers that are still scanning them; pruning them is a
retention policy of the storage, not of this library.

There are two kinds of stored tables.  A *replaced* table (:func:`publish`,
:func:`read_stored`) is its newest version.  An *appended* table
(:func:`append_rows`, :func:`read_appended`) is all of its versions together, each
holding the rows that one call added.

The root is taken from, in order: an explicit argument, the session setting
``martforge.storage.dir``, the cluster's ``spark.checkpoint.dir`` and finally
``spark.sql.warehouse.dir``.  All of these name shared storage on a cluster.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

STORAGE_CONF = "martforge.storage.dir"
#: Marks a version that readers may see.
COMMITTED = "_COMMITTED"


def storage_root(spark: SparkSession, root: str | None = None) -> str:
    """Folder under which stored tables live."""
    if root:
        return root.rstrip("/")
    for key in (STORAGE_CONF, "spark.checkpoint.dir", "spark.sql.warehouse.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/") + ("/martforge" if key != STORAGE_CONF else "")
    raise ValueError("no storage folder: set martforge.storage.dir or spark.checkpoint.dir")


def new_root(spark: SparkSession, purpose: str) -> str:
    """A folder of its own for the stored tables of one run."""
    return f"{storage_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def committed_versions(spark: SparkSession, name: str, root: str | None = None) -> list[str]:
    """Committed version folders of a stored table, oldest first."""
    base = f"{storage_root(spark, root)}/{name}"
    fs, jpath = _fs(spark, base)
    if not fs.exists(jpath):
        return []
    found = []
    for status in fs.listStatus(jpath):
        child = status.getPath()
        if status.isDirectory() and child.getName().startswith("v"):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(child, COMMITTED)):
                found.append(child.toString())
    return sorted(found, key=lambda p: p.rsplit("/", 1)[-1])


def stage(df: DataFrame, name: str, root: str | None = None, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of stored table ``name`` that readers do not see yet; return its path."""
    version = f"v{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:12]}"
    path = f"{storage_root(df.sparkSession, root)}/{name}/{version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def commit(spark: SparkSession, path: str) -> None:
    """Make a staged version visible."""
    fs, marker = _fs(spark, f"{path}/{COMMITTED}")
    fs.create(marker, True).close()


def read_stored(spark: SparkSession, name: str, root: str | None = None) -> DataFrame:
    """Read the newest committed version of stored table ``name``."""
    versions = committed_versions(spark, name, root)
    if not versions:
        raise FileNotFoundError(f"stored table {name!r} has no committed version")
    return spark.read.parquet(versions[-1])


def publish(df: DataFrame, name: str, root: str | None = None,
            partition_by: list[str] | None = None) -> DataFrame:
    """Write and commit a new version, then return a DataFrame over the stored rows.

    The session also gets a temporary view ``name`` over the new version, so
    SQL readers in this session switch atomically to the new result.
    """
    spark = df.sparkSession
    path = stage(df, name, root, partition_by)
    commit(spark, path)
    stored = spark.read.parquet(path)
    stored.createOrReplaceTempView(name)
    return stored


def publish_checked(tables: dict[str, DataFrame], check: Callable[[dict[str, DataFrame]], None],
                    root: str | None = None) -> dict[str, DataFrame]:
    """Write new versions of several tables, check them together and only then commit them.

    ``check`` gets the written rows by table name and raises if they must not
    be published; then no table changes.  Tables become visible one after the
    other in the given order, so name referenced tables first.
    """
    spark = next(iter(tables.values())).sparkSession
    paths = {name: stage(df, name, root) for name, df in tables.items()}
    written = {name: spark.read.parquet(path) for name, path in paths.items()}
    check(written)
    for name, path in paths.items():
        commit(spark, path)
        written[name].createOrReplaceTempView(name)
    return written


@contextmanager
def staging_table(df: DataFrame, name: str, root: str | None = None) -> Iterator[DataFrame]:
    """Store ``df`` for the duration of a ``with`` block; drop it when the block has succeeded.

    Store results that depend on the table inside the block.  If the block
    fails, the rows stay to be looked at.
    """
    spark, path = df.sparkSession, stage(df, name, root)
    yield spark.read.schema(df.schema).parquet(path)
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def read_appended(spark: SparkSession, name: str, schema: StructType, root: str | None = None) -> DataFrame:
    """All rows of an appended table; none if nothing has been appended yet."""
    versions = committed_versions(spark, name, root)
    return spark.read.schema(schema).parquet(*versions) if versions else spark.createDataFrame([], schema)


def append_rows(df: DataFrame, name: str, root: str | None = None, keys: list[str] | None = None,
                check: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Append the rows of ``df`` that the table does not hold yet; return the table with them.

    Rows are the same if they agree in ``keys`` (by default in all columns), NULLs
    included.  So a repeated run adds nothing twice, also after a run that was
    lost before its commit.  ``check`` gets the new rows as written, together with
    those stored earlier, and raises if they must not be appended.  A table has
    one writer at a time.
    """
    spark, schema = df.sparkSession, df.schema
    earlier = read_appended(spark, name, schema, root)
    same = None
    for c in keys or df.columns:
        term = df[c].eqNullSafe(earlier[c])
        same = term if same is None else same & term
    path = stage(df.join(earlier, same, "left_anti"), name, root)
    table = earlier.unionByName(spark.read.schema(schema).parquet(path))
    if check is not None:
        check(table)
    commit(spark, path)
    return table


class StoredView:
    """A stored query result that stays as it is until refreshed.

    ``define`` builds the defining query from the current inputs.  ``refresh``
    recomputes it and publishes a new version as a whole; ``read`` serves the
    newest committed version, unchanged however the inputs change meanwhile.
    """

    def __init__(self, spark: SparkSession, name: str, define, root: str | None = None):
        self.spark = spark
        self.name = name
        self.define = define
        self.root = root

    def refresh(self) -> DataFrame:
        return publish(self.define(), self.name, self.root)

    def rebuild(self, define) -> tuple[DataFrame | None, DataFrame]:
        """Replace the definition, which may have other columns, and the stored result with it.

        The new result is written in full before readers see it, so each of
        them reads one whole version, under the old or the new definition.  If
        it cannot be computed, definition and result stay.  Returns the version
        that was replaced (None if there was none) and the new one.
        """
        before = self.read() if self.exists() else None
        after = publish(define(), self.name, self.root)
        self.define = define
        return before, after

    def read(self) -> DataFrame:
        return read_stored(self.spark, self.name, self.root)

    def exists(self) -> bool:
        return bool(committed_versions(self.spark, self.name, self.root))
