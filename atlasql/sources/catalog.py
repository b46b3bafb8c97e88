"""Named tables under a catalog root, and the shared work folder.

A catalog is a folder on any Hadoop-compatible file system; the table
``name`` is the Parquet dataset ``<root>/<name>.parquet`` or ``<root>/<name>``.
Tables are read with their stored schema, never inferred from text.

Jobs that must write (layouts, exports, streaming state) put their output
under the folder the cluster names in ``spark.checkpoint.dir``, which is
shared by every executor.  Only a local-mode session without that setting
gets a fresh private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """A Hadoop ``Path`` and its ``FileSystem`` for ``path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_path(spark, path)
    return bool(fs.exists(p))


def table_path(spark: SparkSession, catalog: str, name: str) -> str:
    """Location of table ``name`` in the catalog root ``catalog``."""
    root = catalog.rstrip("/")
    candidate = f"{root}/{name}.parquet"
    return candidate if path_exists(spark, candidate) else f"{root}/{name}"


def load_table(spark: SparkSession, catalog: str, name: str) -> DataFrame:
    """Open a named table with its stored schema."""
    return spark.read.parquet(table_path(spark, catalog, name))


def load_features(spark: SparkSession, catalog: str, name: str = "geo_events") -> DataFrame:
    """Open a feature table (point ``geom``, instant ``dtg``, any other
    attributes) with its stored schema."""
    return load_table(spark, catalog, name)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a fresh folder is
    created and registered as the checkpoint folder; on a cluster the setting
    is required, because a machine-local folder is not visible to executors."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="atlasql-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def work_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    return f"{checkpoint_root(spark)}/atlasql/{job}/{uuid.uuid4().hex}"
