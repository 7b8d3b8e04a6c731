"""Hadoop FileSystem helpers and scratch directories on shared storage."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"

_HIDDEN_PREFIXES = ("_", ".")
_scoped_scratch_dirs: ContextVar[list[str]] = ContextVar(
    "scratch folders of the innermost scope"
)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def require_path(spark: SparkSession, path: str, what: str) -> str:
    """Return ``path`` if it exists; otherwise raise a descriptive ``FileNotFoundError``."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{what} not found: {path}")
    return path


def make_dir(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def entries(spark: SparkSession, folder: str) -> list[str]:
    """List a directory's entry names, sorted, excluding those Spark treats as hidden. Empty if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
    return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))


def last_glob_match(spark: SparkSession, pattern: str) -> str:
    """Return the last name in sort order that matches a glob pattern, or an empty string if none does."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().getName() if matches else ""


def is_csv_path(spark: SparkSession, path: str) -> bool:
    """Check whether the path is a CSV file or a directory of CSV files, optionally compressed."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        name = statuses.next().getPath().getName().lower()
        formats = {"csv", "parquet"}.intersection(name.split(".")[1:])
        if formats and not name.startswith(_HIDDEN_PREFIXES):
            return "parquet" not in formats
    return False


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file from the driver. Fails if the file already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as file:
        file.write(content)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory with a single rename. The target must not exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardhouse-"))
    return sc.getCheckpointDir()


def get_application_dir(spark: SparkSession) -> str:
    """Return this application's subdirectory of the cluster's shared checkpoint directory."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/wardhouse-{spark.sparkContext.applicationId}"


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the application directory."""
    scratch_dir = f"{get_application_dir(spark)}/{unique_name(purpose)}"
    _scoped_scratch_dirs.get([]).append(scratch_dir)
    return scratch_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch directories created within this scope.

    DataFrames that read from them become invalid, so a job must publish its results before the scope exits.
    """
    scratch_dirs: list[str] = []
    token = _scoped_scratch_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for scratch_dir in scratch_dirs:
            fs, hadoop_path = _get_fs_and_path(spark, scratch_dir)
            fs.delete(hadoop_path, True)


def materialize(
    rows: DataFrame, purpose: str, session: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, optionally in a different session.

    This truncates the lineage in a way that survives executor loss. It also enables column pruning
    downstream and gives Spark accurate size statistics for choosing broadcast joins.
    """
    scratch_dir = new_scratch_dir(rows.sparkSession, purpose)
    rows.write.parquet(scratch_dir)
    return (session or rows.sparkSession).read.schema(rows.schema).parquet(scratch_dir)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Like ``materialize``, but immediately delete any intermediate scratch tables created by ``compute``."""
    scratch_dir = new_scratch_dir(spark, purpose)
    with scratch_scope(spark):
        df = compute()
        df.write.parquet(scratch_dir)
    return spark.read.schema(df.schema).parquet(scratch_dir)
