"""Distribute this package to the executors so that their Python workers can import it."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from stakemap.sources.folders import Folder
from stakemap.sources.scratch import create_scratch_folder

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = "stakemap-for-workers.zip"
_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package's source files and ship them to the executors, once per application.

    Skipped if the package was imported from an archive, since ``--py-files`` already shipped it.
    """
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                name = source.relative_to(_PACKAGE_DIR.parent).as_posix()
                archive.writestr(name, source.read_bytes())
        folder = create_scratch_folder(spark)
        Folder(spark, folder).touch(_ARCHIVE_NAME, buffer.getvalue())
        sc.addPyFile(f"{folder}/{_ARCHIVE_NAME}")
        _shipped_app_ids.add(sc.applicationId)
