"""Distribute this package so that the cluster's Python workers can import it."""

import io
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

from pyspark.sql import SparkSession

import amberline
from amberline.sources.files import FileSystemClient
from amberline.sources.scratch import new_scratch_path

_ARCHIVE_NAME = "amberline-library.zip"
_DISTRIBUTION_LOCK = Lock()


def distribute_package(spark: SparkSession) -> None:
    """Distribute the package to the executors through shared storage, once per application."""
    package_dir = Path(amberline.__file__).parent
    with _DISTRIBUTION_LOCK:
        is_distributed = any(
            name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
        )
        # If the package is not a directory, it came from an archive that Spark already distributed.
        if package_dir.is_dir() and not is_distributed:
            archive_path = f"{new_scratch_path(spark, 'library')}/{_ARCHIVE_NAME}"
            FileSystemClient(spark).create(archive_path, _zip_package(package_dir))
            spark.sparkContext.addPyFile(archive_path)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    return buffer.getvalue()
