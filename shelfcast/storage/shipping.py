"""Distribute this package to the executors through the shared directory."""

import io
import threading
import zipfile
from collections.abc import Iterator
from importlib.resources import files

from pyspark.sql import SparkSession

from shelfcast.storage.scratch import get_shared_folder

PACKAGE = __package__.partition(".")[0]

_shipping_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Zip this package and add it to the Python workers' import path, once per application."""
    sc = spark.sparkContext
    with _shipping_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for archive_path, source in _iter_source_files(files(PACKAGE), PACKAGE):
                archive.writestr(archive_path, source)
        zip_location = get_shared_folder(spark) / f"{PACKAGE}-workers.zip"
        zip_location.create_bytes(zip_buffer.getvalue())
        sc.addPyFile(zip_location.path)
        _shipped_app_ids.add(sc.applicationId)


def _iter_source_files(package_dir, archive_path: str) -> Iterator[tuple[str, bytes]]:
    for entry in package_dir.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{archive_path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{archive_path}/{entry.name}", entry.read_bytes()
