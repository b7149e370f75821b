"""Distribute the package to executors for the few operators that run code in Python workers."""

import io
import uuid
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from isotherm.sources.files import Files
from isotherm.sources.scratch import create_scratch_folder

_PACKAGE_DIR = Path(__file__).resolve().parent.parent
_shipped_contexts = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on the executors, once per SparkContext.

    Skip this if the package was loaded from an archive, as ``--py-files`` already distributed it.
    """
    sc = spark.sparkContext
    if sc in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
    path = f"{create_scratch_folder(spark, 'code')}/{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
    Files(spark).write_bytes(path, zip_buffer.getvalue())
    sc.addPyFile(path)
    _shipped_contexts.add(sc)
