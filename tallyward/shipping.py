"""Distribute this package to the Python workers of a session that was started without it."""

import io
import zipfile
from functools import cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tallyward.storage.files import Files, generate_unique_name
from tallyward.storage.workspace import get_working_folder

_PACKAGE_DIR = Path(__file__).parent


def ship_library(spark: SparkSession) -> None:
    """Distribute the package to the executors once. No-op if it was already supplied as a `--py-files` archive."""
    if _PACKAGE_DIR.is_dir():
        _add_package_archive(spark.sparkContext, get_working_folder(spark))


@cache
def _add_package_archive(context: SparkContext, folder: str) -> None:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module_path in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(_PACKAGE_DIR.parent))
    archive_path = f"{folder}/{_PACKAGE_DIR.name}-{generate_unique_name()}.zip"
    Files(context).create(archive_path, buffer.getvalue())
    context.addPyFile(archive_path)
