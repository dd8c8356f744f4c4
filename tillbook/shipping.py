"""Distribute this package to the Python workers on Spark executors."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tillbook.sources.scratch import create_temp_folder
from tillbook.sources.storage import Storage

_shipped_to: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Ship this package as a zip so tasks can import it on nodes where it is not installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    if sc.applicationId in _shipped_to or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    zip_path = f"{create_temp_folder(spark, 'code', scoped=False)}/tillbook-library.zip"
    Storage(spark).create_file(zip_path, buffer.getvalue())
    sc.addPyFile(zip_path)
    _shipped_to.add(sc.applicationId)
