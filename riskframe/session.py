"""Where jobs put their output tables.

Jobs that write (ingest, reports, model state, streams) write under the folder the
cluster names in ``spark.checkpoint.dir``: a shared file system every executor and the
driver can reach.  The setting is read from the session and never overridden here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; riskframe jobs that write tables need a shared folder"
        )
    return root.rstrip("/")


def output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/riskframe/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.setCheckpointDir`` at the configured root (needed by ``DataFrame.checkpoint``)."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark) + "/rdd")


def stream_location(spark: SparkSession, path: str) -> tuple[str, dict]:
    """A file-stream source for ``path``: a folder as is, or a single file as its folder plus a name filter."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isFile():
        return str(hpath.getParent().toString()), {"pathGlobFilter": hpath.getName()}
    return path, {}


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a table stands at ``path`` whole, as its writer marks it."""
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(mark)


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per Spark context).

    Steps that run NumPy/pandas code inside tasks reference functions of this package; when
    the package is not installed on the executors, a zip of it is added with ``addPyFile``
    (the same mechanism as ``--py-files``).
    """
    import os
    import tempfile
    import zipfile

    import riskframe

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(riskframe.__file__))
    handle, archive = tempfile.mkstemp(prefix="riskframe-", suffix=".zip")
    os.close(handle)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
