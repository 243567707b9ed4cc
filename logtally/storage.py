"""Folder operations and scratch space on the cluster's shared file system."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_DROP_SHUFFLE_FILES_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_log = logging.getLogger(__name__)

_materialized: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()


class Folder:
    """A path on any Hadoop-compatible file system. ``folder / "name"`` returns a child path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        if not self.path.strip():
            raise ValueError(f"{path!r} is not a usable folder")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, with the scheme and authority that non-Hadoop libraries need."""
        fs, path = _resolve(self)
        return fs.makeQualified(path).toUri().toASCIIString()

    def sibling(self, name: str) -> Folder:
        """Return the path ``name`` in the same parent folder."""
        return Folder(self.spark, self.path.removesuffix(self.name) + name)

    def exists(self) -> bool:
        """Return whether this path exists."""
        fs, path = _resolve(self)
        return fs.exists(path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        fs, path = _resolve(self)
        return fs.getFileStatus(path).isFile()

    def create(self) -> Folder:
        """Create the folder if it does not exist, and return it."""
        fs, path = _resolve(self)
        fs.mkdirs(path)
        return self

    def names(self, prefix: str) -> list[str]:
        """Return the sorted names of the direct children that start with ``prefix``."""
        fs, path = _resolve(self)
        if not fs.exists(path):
            return []
        # Concatenate the paths in the JVM, since each Py4J call costs more than the listing.
        statuses = fs.listStatus(path)
        children = _java_class(self.spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        listing = (
            _java_class(self.spark, "scala.Predef")
            .genericWrapArray(children)
            .mkString("\n")
        )
        names = (child.rpartition("/")[2] for child in listing.splitlines())
        return sorted(name for name in names if name.startswith(prefix))

    def numbers(self, prefix: str) -> list[int]:
        """Return the sorted numeric suffixes of the children named ``<prefix><number>``."""
        suffixes = (name.removeprefix(prefix) for name in self.names(prefix))
        return sorted(int(suffix) for suffix in suffixes if suffix.isdecimal())

    def publish_as(self, target: Folder) -> None:
        """Publish this staged folder as ``target`` with one rename. ``target`` must not exist."""
        fs, path = _resolve(self)
        _, target_path = _resolve(target)
        if fs.exists(target_path):
            raise FileExistsError(target.path)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(path, target_path):
            raise OSError(f"could not publish {self.path} as {target.path}")
        # If the target was created concurrently, the rename succeeds but nests this folder in it.
        if (target / self.name).exists():
            raise FileExistsError(target.path)
        _log.info("published %s", target.path)

    def write_text(self, name: str, text: str) -> None:
        """Write ``text`` to the small file ``name``, which must not already exist."""
        fs, path = _resolve(self / name)
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Return the contents of the small file ``name``."""
        fs, path = _resolve(self / name)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


@contextmanager
def staging_folder(target: Folder) -> Iterator[Folder]:
    """Yield a new staging folder next to ``target`` that Spark's readers ignore.

    Anything left unpublished is deleted when the context exits.
    """
    staging = target.sibling(f"_staging-{uuid.uuid4().hex}")
    try:
        yield staging
    finally:
        discard(staging)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="logtally-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, output: str | None, prefix: str) -> Folder:
    """Return the ``output`` folder if given, otherwise a new one under the shared folder."""
    return (
        _new_shared_folder(spark, prefix) if output is None else Folder(spark, output)
    )


def scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Create a temporary folder under the shared folder, deleted when the application exits."""
    folder = _new_shared_folder(spark, prefix).create()
    fs, path = _resolve(folder)
    fs.deleteOnExit(path)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and return a DataFrame that reads it back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate
    size statistics. Upstream shuffle files are cleaned up immediately.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, "stage")
    with _temporary_conf(spark, _DROP_SHUFFLE_FILES_SETTING, "true"):
        df.write.mode("append").parquet(folder.path)
    materialized_df = spark.read.schema(df.schema).parquet(folder.path)
    _materialized[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results that will not be read again."""
    for df in dfs:
        discard(_materialized.pop(df))


def discard(folder: Folder) -> None:
    """Recursively delete a folder created by this run. Never pass any other folder."""
    fs, path = _resolve(folder)
    fs.delete(path, True)
    fs.cancelDeleteOnExit(path)


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def _new_shared_folder(spark: SparkSession, prefix: str) -> Folder:
    return (
        Folder(spark, shared_root(spark)) / "logtally" / f"{prefix}-{uuid.uuid4().hex}"
    )


def _resolve(folder: Folder) -> tuple[JavaObject, JavaObject]:
    """Return a folder's Hadoop ``FileSystem`` and ``Path``; PySpark has no API for these."""
    path = _java_class(folder.spark, "org.apache.hadoop.fs.Path")(folder.path)
    return path.getFileSystem(folder.spark._jsc.hadoopConfiguration()), path


def _java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)
