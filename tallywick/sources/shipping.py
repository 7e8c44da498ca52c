"""Distribute this package to the executors for jobs that run Python code on them."""

from __future__ import annotations

import io
import zipfile
from functools import cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tallywick.sources.folder import Folder
from tallywick.sources.scratch import resolve_working_folder


@cache
def ship_package(context: SparkContext) -> None:
    """Zip and ship the package once per context, unless it was already submitted as an archive."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    spark = SparkSession.active()
    folder = Folder(spark, resolve_working_folder(spark))
    archive_name = f"{package_dir.name}-{folder.path.rpartition('-')[2]}.zip"
    folder.create(archive_name, buffer.getvalue())
    context.addPyFile(f"{folder.path}/{archive_name}")
