"""Makes this package importable in tasks."""

from __future__ import annotations

import shutil
import tempfile
from functools import cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

PACKAGE = Path(__file__).resolve().parents[1]


@cache
def _ship(application: str, context: SparkContext) -> None:
    folder = Path(tempfile.mkdtemp(prefix="code-"))
    skip = shutil.ignore_patterns("__pycache__", "*.sql")
    shutil.copytree(PACKAGE, folder / "src" / PACKAGE.name, ignore=skip)
    context.addPyFile(shutil.make_archive(str(folder / PACKAGE.name), "zip", folder / "src"))


def ship_package(spark: SparkSession) -> None:
    """Send the package's source to all executors, once per application, as ``--py-files`` would.

    Tasks then import its modules, so what a module caches (tokenizers, encoded words) lasts
    from one task of a worker to the next.
    """
    _ship(spark.sparkContext.applicationId, spark.sparkContext)
