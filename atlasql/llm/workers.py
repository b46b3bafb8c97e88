"""What the library needs in Spark's Python workers."""

from __future__ import annotations

import gc
import os
import tempfile
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import wraps

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import SparkSession

import atlasql

_served: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def share_library(spark: SparkSession) -> None:
    """Send the package to the executors, once per application, so that tasks
    run also where it is only installed on the submitting machine."""
    sc = spark.sparkContext
    if sc in _served:
        return
    root = os.path.dirname(os.path.abspath(atlasql.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="atlasql-code-"), "atlasql.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as package:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    package.write(path, os.path.relpath(path, os.path.dirname(root)))
    sc.addPyFile(archive)
    _served.add(sc)


@contextmanager
def without_collections() -> Iterator[None]:
    """For tasks that fill large tables without cycles: collections would only
    walk through them, again and again."""
    collects = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if collects:
            gc.enable()


def gives_memory_back(task: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``task`` over record batches, after which Arrow returns the memory it no
    longer uses: Spark keeps the worker, and other tasks of the executor need it."""

    @wraps(task)
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from task(batches)
        finally:
            pa.default_memory_pool().release_unused()

    return run
