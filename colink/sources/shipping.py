"""Distribute this package to the Python workers, for operators that run numpy in tasks."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from colink.sources.filesystem import FileSystem
from colink.sources.scratch import scratch_path

_PACKAGE_DIR = Path(__file__).resolve().parents[1]

_shipped_applications: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and distribute it to the executors via scratch space, once per application.

    Skipped if the package was loaded from an archive (e.g. ``--py-files``), as they already have it.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped_applications or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    path = scratch_path(spark, _PACKAGE_DIR.name) + ".zip"
    FileSystem(spark, path).make_file(path, buffer.getvalue())
    sc.addPyFile(path)
    _shipped_applications.add(sc.applicationId)
