"""Distribute this library to executors so that Python workers can import it."""

import io
import threading
import zipfile
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from adtally.scratch import new_scratch_path
from adtally.sources import files

_PACKAGE = Path(__file__).parent

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_shipped_contexts_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library's modules to all current and future executors, once per application.

    Does nothing if the library was loaded from an archive, since ``--py-files`` already shipped it.
    """
    sc = spark.sparkContext
    with _shipped_contexts_lock:
        if sc in _shipped_contexts or not _PACKAGE.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module_path in _PACKAGE.rglob("*.py"):
                archive.writestr(
                    str(module_path.relative_to(_PACKAGE.parent)),
                    module_path.read_bytes(),
                )
        zip_path = f"{new_scratch_path(spark, 'library')}.zip"
        files.create_file(spark, zip_path, zip_buffer.getvalue())
        # Use a separate thread: files added from a streaming query's thread are dropped when it ends.
        with ThreadPoolExecutor(1) as pool:
            pool.submit(sc.addPyFile, zip_path).result()
        _shipped_contexts.add(sc)
