"""Distribute this library to executors so that their Python workers can import it."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from stowline.sources.files import HadoopPath
from stowline.sources.scratch import get_application_folder

_PACKAGE_DIR = Path(__file__).parents[1]

_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip and ship the package to executors once per application, so they need no installation.

    No-op if the package was loaded from an archive (e.g. ``--py-files``), as executors have it.
    """
    context = spark.sparkContext
    with _lock:
        if context.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
        zip_path = HadoopPath(
            spark, f"{get_application_folder(spark)}/{_PACKAGE_DIR.name}.zip"
        )
        zip_path.write_bytes(buffer.getvalue())
        context.addPyFile(zip_path.absolute())
        _shipped_app_ids.add(context.applicationId)
