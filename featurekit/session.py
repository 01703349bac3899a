"""Spark session defaults and the shared storage folder used for stored tables.

Jobs that store intermediate tables (feature checkpoints, quarantines, result
files, streaming progress) write below the folder the cluster names in
``spark.checkpoint.dir``.  On a cluster that folder must be shared storage
(HDFS, S3, ...); the library never invents a machine-local folder there.
Only a local-mode session without the setting gets a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
#: Raised whenever a job stores its tables differently, so that old ones aren't read.
STORED_LAYOUT = 3


def build_session(app_name: str = "featurekit", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Return a session with the settings these jobs are written for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time, skew-join splitting handles hot keys, timestamps are read without a
    time zone shift, and the web UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if driver_memory:
        # only takes effect when this call starts the JVM (local mode: the driver runs the tasks)
        conf["spark.driver.memory"] = driver_memory
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def storage_root(spark: SparkSession) -> str:
    """The shared folder for stored tables: the session's checkpoint folder.

    A local-mode session without a checkpoint folder gets a new temporary
    one; any other session without the setting is an error, because a
    machine-local folder is not visible to every executor.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder before running jobs that store tables")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="featurekit-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def _input_state(spark: SparkSession, path: str) -> str:
    """Names, sizes and modification times of a table's files."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(at):
        return ""
    return "\n".join(sorted(f"{f.getPath().getName()} {f.getLen()} {f.getModificationTime()}"
                            for f in files.listStatus(at)))


def job_folder(spark: SparkSession, job: str, *inputs: str, follow_changes: bool = True) -> str:
    """A stable folder for one job over given inputs.

    A rerun after a stop finds what the first run already stored and resumes
    from there; once a table's files or the layout of stored tables change, the
    folder is another one.  With ``follow_changes`` off only the paths count, as
    a stream needs whose source keeps getting files.
    """
    parts = [os.path.abspath(p) if "://" not in p else p for p in inputs]
    if follow_changes:
        parts += [str(STORED_LAYOUT), *[_input_state(spark, p) for p in inputs]]
    digest = hashlib.sha1("\n".join(parts).encode()).hexdigest()[:16]
    return f"{storage_root(spark)}/{job}/{digest}"
