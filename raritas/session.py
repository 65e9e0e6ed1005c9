"""Session helpers: a tuned SparkSession and the shared work folder.

Jobs that persist results (models, reports, split tables, streaming state)
write below the folder the cluster names in ``spark.checkpoint.dir``; that
folder is shared by all executors, so written tables survive the loss of any
one of them.  A run gets its own fresh sub-folder, so nothing is ever deleted.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import SparkSession

#: Settings every raritas session wants: adaptive execution (runtime
#: re-planning, partition coalescing and skew-join splitting), UTC time and
#: Arrow transfer for the few pandas-backed steps.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Call-site capture on every Column call costs milliseconds each; wide
    # profiling plans build thousands of expressions.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "raritas",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster, from the session settings.

    Raises ``RuntimeError`` when neither ``spark.checkpoint.dir`` nor a
    SparkContext checkpoint folder is set: a machine-local fallback would not
    survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/raritas/{job}/{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, job: str, tables_dir: str) -> str:
    """The lasting folder of ``job`` for one set of tables; each run adds a folder to it."""
    tables = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/raritas/{job}/{tables}"


def new_run(spark: SparkSession, job: str, tables_dir: str) -> str:
    """A fresh folder for a run whose results later runs will look up."""
    return f"{job_folder(spark, job, tables_dir)}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def finish_run(spark: SparkSession, folder: str) -> None:
    """Mark a run's results as complete, which makes them the current ones."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/FINISHED")
    path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path).close()


def current_run(spark: SparkSession, job: str, tables_dir: str) -> str | None:
    """The folder of the newest complete run of ``job`` over these tables."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{job_folder(spark, job, tables_dir)}/*/FINISHED")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return max((f.getPath().getParent().toString() for f in found or []), default=None)


def ensure_checkpoint_dir(spark: SparkSession, folder: str) -> str:
    """Use ``folder`` as checkpoint root only when the session names none."""
    current = spark.conf.get("spark.checkpoint.dir", None) or \
        spark.sparkContext.getCheckpointDir()
    if current:
        return current
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()
