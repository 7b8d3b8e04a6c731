"""Spark session setup required for Python workers to run this package's UDFs."""

import io
import threading
import zipfile
from collections.abc import Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from importlib.util import find_spec

from pyspark.sql import SparkSession

from wardhouse.sources import storage

_PACKAGE = "wardhouse"
_ARCHIVE = "wardhouse-tasks.zip"
_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20

_ship_lock = threading.Lock()
_shipped_apps: set[str] = set()


def _iter_source_files(
    directory: Traversable, path: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def _build_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, source in _iter_source_files(files(_PACKAGE), _PACKAGE):
            archive.writestr(path, source)
    return buffer.getvalue()


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the workers unless it is already installed there.

    The archive is left in the shared directory for executors that start later.
    """

    def yield_if_installed(batches: Iterator) -> Iterator:
        return (batch for batch in batches if find_spec(_PACKAGE))

    if (
        spark.range(1, numPartitions=1)
        .mapInArrow(yield_if_installed, "id long")
        .count()
        == 0
    ):
        path = storage.qualify_path(
            spark, f"{storage.get_application_dir(spark)}/{_ARCHIVE}"
        )
        storage.write_bytes(spark, path, _build_archive())
        spark.sparkContext.addPyFile(path)


def prepare_workers(spark: SparkSession) -> None:
    """Ensure executors can import this package, and set a byte limit for Arrow batches unless one is configured."""
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, _BATCH_BYTES)
    with _ship_lock:
        if spark.sparkContext.applicationId not in _shipped_apps:
            _ship_package(spark)
            _shipped_apps.add(spark.sparkContext.applicationId)
