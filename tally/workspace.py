"""Where jobs keep intermediate data: the session's shared checkpoint folder.

On a cluster the checkpoint folder must be shared storage that every executor can reach,
named by ``spark.checkpoint.dir``. Only a local-mode session without one gets a private
folder, created here on first use.
"""

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a private one only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tally-checkpoint-"))
    return sc.getCheckpointDir()


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the checkpoint folder (not created yet)."""
    return f"{checkpoint_dir(spark).rstrip('/')}/tally-{purpose}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, purpose: str, source: str) -> str:
    """Where a report over the folder ``source`` puts its output: the same path each time in a
    session, so that a rerun replaces what the earlier run wrote."""
    name = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_dir(spark).rstrip('/')}/tally-{purpose}-{name}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Jobs that run Python on executors (pandas UDFs, ``mapInPandas``, stateful stream
    operators) pickle functions by reference to their module. When the package is not
    installed on the executors, it is zipped in memory, written to the shared checkpoint
    folder and shipped with ``addPyFile``, the same as ``--py-files`` would do.
    """
    import io
    import os
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    target = f"{fresh_folder(spark, 'code')}/tally.zip"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path, True)
    try:
        stream.write(bytearray(buffer.getvalue()))
    finally:
        stream.close()
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
